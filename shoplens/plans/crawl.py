"""The crawl-side job: from stored pages to clean listings, stored tables and reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import cleaning, pages as page_ops, storage
from shoplens.operators.storage import ListingTable
from shoplens.plans.ingest import RunOutputs, analyse_and_export
from shoplens.schema import LISTING_SCHEMA, conform_to
from shoplens.session import cut_lineage

ARRIVAL_ORDER = ("page_id", "card_pos")


def pages_to_reports(pages: DataFrame, catalog: DataFrame, raw: ListingTable, clean: ListingTable,
                     out_dir: str, run_id: str, run_ts: datetime) -> tuple[DataFrame, RunOutputs]:
    """Extract records from usable pages, store them, analyse and export.

    Arrival order is (page_id, card_pos).  Rows the raw and clean tables gain
    get ids after the largest id each table holds, in arrival order, so a page
    stored twice adds nothing the second time.  Returns the cleaned batch.
    """
    records = cut_lineage(page_ops.pages_to_records(pages, catalog, report_path=f"{out_dir}/parse_report"))
    typed = records.withColumn("scraped_at", F.coalesce("scraped_at", cleaning.wall_time(run_ts)))

    # Raw table: first row per URL in arrival order, URL not stored yet.
    raw_new = storage.append_new_raw(typed, raw.read(), ARRIVAL_ORDER)
    raw_rows = storage.assign_ids(raw_new, ARRIVAL_ORDER, storage.max_id(raw.read()))
    raw_batch = raw.append(conform_to(raw_rows, LISTING_SCHEMA))

    # Clean table: the cleaned batch, new URLs only, invalid rows set aside.
    cleaned = cut_lineage(cleaning.clean_listings(typed, ARRIVAL_ORDER))
    appended, held = storage.split_new_clean(cleaned, clean.read())
    clean_rows = storage.assign_ids(appended, ARRIVAL_ORDER, storage.max_id(clean.read()))
    clean.append(conform_to(clean_rows, LISTING_SCHEMA))
    quarantine_path = f"{out_dir}/quarantine"
    held.write.mode("overwrite").parquet(quarantine_path)

    out = analyse_and_export(cleaned, out_dir, run_id, run_ts)
    out.raw_batch, out.quarantine = raw_batch, quarantine_path
    result = cleaned.select("page_id", "card_pos", "source", "category", "title", "price", "rating",
                            "review_count", "url", "img_url", "scraped_at")
    return result, out

