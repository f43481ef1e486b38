"""Spark-native analytics for product listings gathered from online shops.

The package turns stored search-result pages or raw listing records into
clean, deduplicated listings and computes quality reports, price features,
descriptive statistics, distributions and cross-shop comparisons.  Every
operator is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function so that Catalyst can prune, push down and pipeline the work.
"""

__version__ = "0.1.0"
