"""DataFrame operators: cleaning, features, statistics, comparison, filters, storage and page jobs."""
