"""Ready-to-run jobs over a folder of listing tables.

Each function takes a session and the folder that holds the tables
(``shop_catalog``, ``shop_pages``, ``card_fields``, ``listing_records``,
``raw_store``, ``clean_store``, one ``<name>.parquet`` each), runs one
operator or composed job over the whole tables with the parameters a report
uses by default, and returns the result as a DataFrame.  Jobs that write files
or tables put them in a fresh folder under the session's shared checkpoint
folder.
"""

from __future__ import annotations

from datetime import datetime
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import numeric as num
from shoplens.functions import text as txt
from shoplens.operators import alternatives, categories, cleaning, compare, distributions, features, filters, history, price_index as index, profile, stats, storage, table_function, trace
from shoplens.operators import pages as pages_ops
from shoplens.operators.storage import ListingTable
from shoplens.plans import crawl, ingest, reports, reset
from shoplens.schema import LISTING_SCHEMA
from shoplens.session import cut_lineage, new_run_dir
from shoplens.sources import sinks
from shoplens.sources.tables import read_table, scan_listings as _scan

# Default run parameters of the batch jobs.
DEFAULT_RUN_TS = datetime(2026, 9, 1, 0, 0, 0)
CRAWL_YIELD = files("shoplens.operators") / "crawl_yield.sql"
DEFAULT_RUN_ID = "00000000-0000-4000-8000-000000000001"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_records")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan(spark, f"{data_dir}/clean_store.parquet")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan(spark, f"{data_dir}/raw_store.parquet")


def _cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_fields")


# ---- cleaning -------------------------------------------------------------

def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_incomplete(_records(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.coerce_numeric(_records(spark, data_dir)).select("id", "price", "rating")


def fill_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_review_count(_records(spark, data_dir)).select("id", "review_count")


def lowercase_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.lowercase_dimensions(_records(spark, data_dir)).select("id", "source", "category")


def dedupe_first_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_first_url(_records(spark, data_dir))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_listing_table(_records(spark, data_dir))


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.conform_records(_records(spark, data_dir), DEFAULT_RUN_TS)


def mask_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.mask_negative(_clean(spark, data_dir))


def mask_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.mask_sentinel(_clean(spark, data_dir))


def scan_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir)


# ---- price features ---------------------------------------------------------

def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.price_features(_clean(spark, data_dir))


def price_features_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.price_features_by_source(_clean(spark, data_dir))


def approx_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.approx_price_features(_clean(spark, data_dir))


def flag_expensive(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.flag_expensive(_clean(spark, data_dir))


def flag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.flag_quantiles(_clean(spark, data_dir))


def price_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.price_group(_clean(spark, data_dir))


def flag_iqr_outlier(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.flag_iqr_outlier(_clean(spark, data_dir))


def price_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).select("id", "price", features.price_flag("price").alias("price_flag"))


# ---- comparison -------------------------------------------------------------

def mutual_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.mutual_category_rows(_clean(spark, data_dir))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.compare_sources(_clean(spark, data_dir))


def mutual_category_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """From a raw batch: clean it, then compare shops within mutual categories."""
    return compare.compare_sources(cleaning.clean_listing_table(_records(spark, data_dir)))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.top_categories(compare.compare_sources(_clean(spark, data_dir)))


def top_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.top_category_rows(compare.compare_sources(_clean(spark, data_dir)))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.box_stats(_clean(spark, data_dir))


# ---- filters and previews ---------------------------------------------------

def filter_numeric_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_rows(_clean(spark, data_dir), "price", "==", "49.99")


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_rows(_clean(spark, data_dir), "price", ">=", "5000")


def filter_text_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_rows(_clean(spark, data_dir), "category", "!=", "laptops")


def filter_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_rows(_clean(spark, data_dir), "title", "contains", "ssd|nvme")


def filter_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_price_range(_clean(spark, data_dir), 100, 500)


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.head_rows(_clean(spark, data_dir), 10)


def tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.tail_rows(_clean(spark, data_dir), 10)


# ---- statistics -------------------------------------------------------------

def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.summary_stats(_clean(spark, data_dir))


def describe_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.describe_fields(_clean(spark, data_dir))


def stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.stats_by_category(_clean(spark, data_dir))


def stats_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.stats_by_source(_clean(spark, data_dir))


def grouped_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.grouped_summary(_clean(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.null_counts(_clean(spark, data_dir))


def unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.unique_counts(_clean(spark, data_dir))


def approx_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_unique_counts(_records(spark, data_dir))


def approx_category_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_category_quantiles(_clean(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.quality_report(_raw(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.price_trend(_clean(spark, data_dir))


def review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.review_trend(_clean(spark, data_dir))


def business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.business_summary(_clean(spark, data_dir))


def scoped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.scoped_stats(profile.ListingProfile(_clean(spark, data_dir)))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.histogram(_clean(spark, data_dir), "price")


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.density_curve(_clean(spark, data_dir), "price")


# ---- column functions over card fields --------------------------------------

def price_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cards(spark, data_dir).select("card_id", num.price_from_text("price_text").alias("price"))


def price_first_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cards(spark, data_dir).select("card_id", num.price_first_number("price_text").alias("price"))


def price_from_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cards(spark, data_dir).select(
        "card_id", num.price_from_parts("price_whole", "price_cents").alias("price"))


def price_pick_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cards(spark, data_dir).select(
        "card_id", num.price_pick_candidate("price_candidates", "price_whole", "price_cents").alias("price_text"))


def rating_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cards(spark, data_dir).select("card_id", num.rating_from_text("rating_text").alias("rating"))


def rating_from_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cards(spark, data_dir).select("card_id", num.rating_from_class("rating_class").alias("rating"))


def reviews_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cards(spark, data_dir).select("card_id", num.reviews_lenient("reviews_text").alias("review_count"))


def reviews_in_parens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cards(spark, data_dir).select("card_id", num.reviews_in_parens("reviews_text").alias("review_count"))


def absolute_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cards(spark, data_dir).select("card_id", txt.absolute_url("source", "href").alias("url"))


# ---- display and serialisation ----------------------------------------------

def format_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).select(
        "id",
        txt.format_decimal("price", 2).alias("price_text"),
        txt.format_decimal("rating", 2).alias("rating_text"),
        txt.format_decimal("review_count", 0).alias("review_count_text"),
    )


def link_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).select("id", txt.link_label("url").alias("link"))


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return txt.rows_to_json(_clean(spark, data_dir))


# ---- storage ------------------------------------------------------------------

def unseen_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.unseen_urls(_records(spark, data_dir), _raw(spark, data_dir))


def append_new_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batch's unseen URLs to the raw table; returns the appended rows."""
    raw, _ = _tables(spark, data_dir, new_run_dir(spark, "append_new_raw"))
    _, written = ingest.ingest_records(_records(spark, data_dir), raw, DEFAULT_RUN_TS)
    return spark.read.parquet(written)


def append_new_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a cleaned batch's new valid rows to the clean table and set the others aside; returns the former."""
    run_dir = new_run_dir(spark, "append_new_clean")
    _, clean = _tables(spark, data_dir, run_dir)
    appended, _ = ingest.clean_and_store(_records(spark, data_dir), clean, f"{run_dir}/quarantine")
    return appended


# ---- exports ------------------------------------------------------------------

def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    path = sinks.export(_clean(spark, data_dir), new_run_dir(spark, "export_csv"), "csv")
    return sinks.read_csv_export(spark, path, LISTING_SCHEMA)


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    path = sinks.export(_clean(spark, data_dir), new_run_dir(spark, "export_json"), "json")
    return sinks.read_json_export(spark, path, LISTING_SCHEMA)


EXPORT_FILTERS = {"source": "marketa", "category": "laptops", "brand": "x", "rating": ""}


def export_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = filters.equality_filters(_clean(spark, data_dir), EXPORT_FILTERS)
    sinks.export(kept, new_run_dir(spark, "export_filtered"), "csv")
    return kept


# ---- pages ------------------------------------------------------------------------

def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_pages")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_catalog")


def page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages_ops.page_status(_pages(spark, data_dir))


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages_ops.page_urls(_catalog(spark, data_dir))


def _extract_shop(spark: SparkSession, data_dir: str, shop: str) -> DataFrame:
    pages = _pages(spark, data_dir)
    return pages_ops.extract_cards(pages.filter(pages["source"] == shop), [shop])


def extract_marketa(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extract_shop(spark, data_dir, "marketa")


def extract_bidlane(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extract_shop(spark, data_dir, "bidlane")


def extract_circuitdepot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extract_shop(spark, data_dir, "circuitdepot")


def extract_nestegg(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extract_shop(spark, data_dir, "nestegg")


def extract_registered(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages_ops.extract_registered(_pages(spark, data_dir))


def sql_crawl_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each crawl brought in, by a SQL statement that extracts the listings itself."""
    table_function.register(spark)
    for name in ("shop_pages", "layout_pages"):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return spark.sql(CRAWL_YIELD.read_text())


def tag_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = pages_ops.tag_listings(_pages(spark, data_dir), _catalog(spark, data_dir))
    return tagged.select("page_id", "card_pos", "source", "category")


def next_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages_ops.next_page_links(_pages(spark, data_dir), _catalog(spark, data_dir))


def pages_until_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages_ops.pages_until_empty(_pages(spark, data_dir), _catalog(spark, data_dir))


def pages_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    report = f"{new_run_dir(spark, 'pages_to_records')}/parse_report"
    return pages_ops.pages_to_records(_pages(spark, data_dir), _catalog(spark, data_dir), report_path=report)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    failures = f"{new_run_dir(spark, 'union_sources')}/failed_shops"
    return pages_ops.union_sources(_pages(spark, data_dir), _catalog(spark, data_dir), failures)


def harvest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    records = pages_ops.pages_to_records(_pages(spark, data_dir), _catalog(spark, data_dir), keep_columns=["page_num"])
    return pages_ops.harvest_counts(records)


def crawl_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages_ops.crawl_reach(_pages(spark, data_dir), _catalog(spark, data_dir))


def infer_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages_ops.infer_category(_records(spark, data_dir), _catalog(spark, data_dir))


# ---- composed batch jobs ----------------------------------------------------------------

def _tables(spark: SparkSession, data_dir: str, run_dir: str) -> tuple[ListingTable, ListingTable]:
    raw = ListingTable(spark, f"{run_dir}/products_raw", seeds=[f"{data_dir}/raw_store.parquet"])
    clean = ListingTable(spark, f"{run_dir}/products", seeds=[f"{data_dir}/clean_store.parquet"])
    return raw, clean


def ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after appending the batch's unseen URLs."""
    run_dir = new_run_dir(spark, "ingest_records")
    raw, _ = _tables(spark, data_dir, run_dir)
    ingest.ingest_records(_records(spark, data_dir), raw, DEFAULT_RUN_TS)
    return raw.read()


def clean_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table after appending the batch's new valid rows."""
    run_dir = new_run_dir(spark, "clean_and_store")
    _, clean = _tables(spark, data_dir, run_dir)
    ingest.clean_and_store(_records(spark, data_dir), clean, f"{run_dir}/quarantine")
    return clean.read()


def ingest_and_analyse(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "ingest_and_analyse")
    raw, clean = _tables(spark, data_dir, run_dir)
    cleaned, _ = ingest.ingest_and_analyse(_records(spark, data_dir), raw, clean, run_dir,
                                           DEFAULT_RUN_ID, DEFAULT_RUN_TS)
    return cleaned


def pages_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "pages_to_reports")
    raw, clean = _tables(spark, data_dir, run_dir)
    cleaned, _ = crawl.pages_to_reports(_pages(spark, data_dir), _catalog(spark, data_dir), raw, clean, run_dir,
                                        DEFAULT_RUN_ID, DEFAULT_RUN_TS)
    return cleaned


# ---- reports -----------------------------------------------------------------------------

def overall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.write_overall_report(_clean(spark, data_dir), new_run_dir(spark, "overall_report"))


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    # Stored once, so that the file and the result hold the same text.
    report = cut_lineage(reports.whole_report(profile.ListingProfile(_clean(spark, data_dir))))
    sinks.write_text_document(report, "report", new_run_dir(spark, "export_report"))
    return report


def _stored_results(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Store a run's summaries, group statistics and trends together, and read one of the tables back."""
    tables = reports.persist_run_results(_clean(spark, data_dir), new_run_dir(spark, "run-results"), DEFAULT_RUN_ID, DEFAULT_RUN_TS)
    return tables[table].read()


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_results(spark, data_dir, "analysis_summary")


def store_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_results(spark, data_dir, "analysis_group_stats")


def store_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_results(spark, data_dir, "analysis_trends")


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored listings to a folder of this run and reset the tables there."""
    folder = new_run_dir(spark, "reset_tables")
    tables = reset.stored_tables(spark, folder)
    tables["products_raw"].append(_raw(spark, data_dir))
    tables["products"].append(_clean(spark, data_dir))
    return reset.reset_tables(spark, folder)


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dashboard_tables(_clean(spark, data_dir), new_run_dir(spark, "dashboard_tables"))


# ---- history ---------------------------------------------------------------------------------

def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = [_raw(spark, data_dir), _clean(spark, data_dir)]
    return history.price_history(_records(spark, data_dir), stored, DEFAULT_RUN_TS)


def rescrape_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.rescrape_summary(_records(spark, data_dir), _raw(spark, data_dir), DEFAULT_RUN_TS)


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.weekly_trends(_records(spark, data_dir), _raw(spark, data_dir), DEFAULT_RUN_TS)


def cheaper_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return alternatives.cheaper_alternatives(_clean(spark, data_dir))


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.predict_category(_clean(spark, data_dir))


def refresh_clean_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table brought up to date as a new snapshot and return it."""
    path = f"{new_run_dir(spark, 'refresh_clean_store')}/products"
    history.refresh_listings(_clean(spark, data_dir), _records(spark, data_dir), DEFAULT_RUN_TS).write.parquet(path)
    return spark.read.parquet(path)


def listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all versions of the listings as a table and return it."""
    path = f"{new_run_dir(spark, 'listing_versions')}/versions"
    history.listing_versions(_clean(spark, data_dir), _records(spark, data_dir), DEFAULT_RUN_TS).write.parquet(path)
    return spark.read.parquet(path)


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return index.price_index(_records(spark, data_dir), _raw(spark, data_dir), DEFAULT_RUN_TS)


def trace_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a batch in copies of the raw and clean tables, then trace its records there."""
    run_dir, records = new_run_dir(spark, "trace_records"), _records(spark, data_dir)
    raw, clean = _tables(spark, data_dir, run_dir)
    ingest.ingest_records(records, raw, DEFAULT_RUN_TS)
    ingest.clean_and_store(records, clean, f"{run_dir}/quarantine")
    return trace.trace_records(records, raw.read(), clean.read(), _clean(spark, data_dir))


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    both = _pages(spark, data_dir).unionByName(read_table(spark, data_dir, "layout_pages"))
    return pages_ops.parse_failures(both)


def stamp_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean rows with the id of this run, under a name made from its time."""
    name = f"products_clean_{reports.run_stamp(DEFAULT_RUN_TS)}"
    path = f"{new_run_dir(spark, 'stamp_run')}/{name}"
    _clean(spark, data_dir).withColumn("run_id", F.lit(reports.new_run_id())).write.parquet(path)
    return spark.read.parquet(path).select("id", "run_id", F.lit(name).alias("output_name"))
