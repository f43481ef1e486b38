SELECT count(DISTINCT category) AS unique_categories, count(DISTINCT source) AS unique_sources FROM clean_store
