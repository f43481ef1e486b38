"""Analysis reports: the overall report, its stored per-scope form, and the
tables behind the dashboard.

A report scope is either one source's rows or all rows ('all').  All sections
of all scopes come from one ``ListingProfile``, which scans the listings once.
Sections are small; each is folded into a JSON array per scope with
``collect_list``, whose size is bounded by the number of groups, not rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numeric import finite_or_null
from shoplens.operators.cleaning import wall_time
from shoplens.operators import compare, distributions, features, filters, stats
from shoplens.operators.profile import ALL_SCOPE, ListingProfile, scoped_stats
from shoplens.operators.storage import StoredTable
from shoplens.schema import RESULT_SCHEMAS
from shoplens.sources import sinks

SECTIONS = ("summary", "nulls", "uniques", "by_source", "by_category", "trends")
RUN_STAMP_FORMAT = "yyyy-MM-dd_HH-mm-ss"


def new_run_id() -> str:
    """A random id that tells one run from all others."""
    return str(uuid.uuid4())


def run_stamp(run_ts: datetime) -> str:
    """Output name suffix of a run, e.g. '2026-09-01_00-00-00'."""
    return run_ts.strftime("%Y-%m-%d_%H-%M-%S")


def _json_safe_struct(df: DataFrame, exclude: Sequence[str]) -> Column:
    cols = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            c = finite_or_null(c)
        cols.append(c.alias(f.name))
    return F.struct(*cols)


def _json_array_by(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Fold a result into one JSON array text per ``keys`` value, rows sorted."""
    row = _json_safe_struct(df, keys)
    return df.groupBy(*keys).agg(
        F.to_json(F.array_sort(F.collect_list(row)), {"ignoreNullFields": "false"}).alias(name))


def report_sections(profile: ListingProfile) -> DataFrame:
    """One row per scope with a JSON text for each section.

    Each is an array of row objects, except ``trends``, an object with two of
    them; NULL and non-finite numbers are null.
    """
    parts = {
        "summary": profile.summary(), "nulls": profile.missing(), "uniques": profile.distinct(),
        "by_source": profile.by("source"), "by_category": profile.by("category"),
        "price_trend": profile.trend("price"), "review_trend": profile.trend("review_count"),
    }
    rows = None
    for name, frame in parts.items():
        folded = _json_array_by(frame, ["scope"], "content").select("scope", F.lit(name).alias("part"), "content")
        rows = folded if rows is None else rows.union(folded)
    arrays = rows.groupBy("scope").agg(
        *[F.coalesce(F.max(F.when(F.col("part") == name, F.col("content"))), F.lit("[]")).alias(name) for name in parts])
    trends = F.concat(F.lit('{"price_trend":'), "price_trend", F.lit(',"review_trend":'), "review_trend", F.lit("}"))
    return arrays.select("scope", *SECTIONS[:-1], trends.alias("trends"))


def report_json(profile: ListingProfile) -> DataFrame:
    """One JSON object per scope, as ``report``, with the sections as members."""
    members = [part for i, name in enumerate(SECTIONS) for part in (F.lit(f'{"," if i else "{"}"{name}":'), F.col(name))]
    return report_sections(profile).select("scope", F.concat(*members, F.lit("}")).alias("report"))


def overall_report(profile: ListingProfile) -> DataFrame:
    """One row per section of the report on all rows: ``section`` and its JSON ``content``."""
    pairs = F.array(*[F.struct(F.lit(name).alias("section"), F.col(name).alias("content")) for name in SECTIONS])
    return report_sections(profile).where(F.col("scope") == ALL_SCOPE).select(F.inline(pairs))


def whole_report(profile: ListingProfile) -> DataFrame:
    """The report on all rows, as one JSON object."""
    return report_json(profile).where(F.col("scope") == ALL_SCOPE).select("report")


def write_overall_report(df: DataFrame, out_dir: str) -> DataFrame:
    """Write the report as one JSON document and the priced rows as CSV."""
    profile = ListingProfile(df)
    sinks.write_text_document(whole_report(profile), "report", f"{out_dir}/full_report.json")
    sinks.export_csv(features.price_features(df), f"{out_dir}/enriched_products.csv")
    return overall_report(profile)


def store_summary(profile: ListingProfile, run_id: str, run_ts: datetime) -> DataFrame:
    """One report document per scope: each source's rows, then all rows."""
    return report_json(profile).select(
        F.lit(run_id).alias("run_id"), F.col("scope").alias("source"), wall_time(run_ts).alias("analysis_time"),
        F.col("report").alias("summary_json"))


def store_group_stats(profile: ListingProfile, run_id: str) -> DataFrame:
    """Scoped group statistics, one row per scope, group type, group, field and stat."""
    return scoped_stats(profile).withColumnRenamed("scope", "source").select(F.lit(run_id).alias("run_id"), "*")


def store_trends(profile: ListingProfile, run_id: str) -> DataFrame:
    """Price and review trends per scope, as sorted JSON arrays of {category, source, value}.

    Every scope has both; one without categories has empty arrays.
    """
    fields = {"price_trend": "price", "review_trend": "review_count"}
    rows = None
    for name, field in fields.items():
        trend = profile.trend(field).select("scope", F.lit(name).alias("trend_type"), "category", "source", F.col(field).alias("value"))
        rows = trend if rows is None else rows.union(trend)
    docs = _json_array_by(rows, ["scope", "trend_type"], "trend_json")
    every = profile.distinct().select("scope", F.explode(F.array(*map(F.lit, fields))).alias("trend_type"))
    return every.join(docs, ["scope", "trend_type"], "left").select(
        F.lit(run_id).alias("run_id"), F.col("scope").alias("source"), "trend_type",
        F.coalesce("trend_json", F.lit("[]")).alias("trend_json"))


def persist_run_results(df: DataFrame, out_dir: str, run_id: str, run_ts: datetime) -> dict[str, StoredTable]:
    """Store summary, group statistics and trends, each as the run's batch of its table.

    Repeating a run replaces its rows.
    """
    profile = ListingProfile(df)
    results = {
        "analysis_summary": store_summary(profile, run_id, run_ts),
        "analysis_group_stats": store_group_stats(profile, run_id),
        "analysis_trends": store_trends(profile, run_id),
    }
    tables = {name: StoredTable(df.sparkSession, f"{out_dir}/{name}", RESULT_SCHEMAS[name]) for name in results}
    for name, rows in results.items():
        tables[name].append(rows, batch=run_id)
    return tables


def dashboard_panels(df: DataFrame) -> dict[str, DataFrame]:
    """The result behind each panel of the HTML report."""
    return {
        "sample": filters.head_rows(df, 20),
        "summary": stats.summary_stats(df),
        "nulls": stats.null_counts(df),
        "uniques": stats.unique_counts(df),
        "business": stats.business_summary(df),
        "price_trend": stats.price_trend(df),
        "review_trend": stats.review_trend(df),
        "comparison": compare.compare_sources(df),
        "price_histogram": distributions.histogram(df, "price"),
        "price_density": distributions.density_curve(df, "price"),
        "box": compare.box_stats(df),
    }


def dashboard_tables(df: DataFrame, out_dir: str) -> DataFrame:
    """Write one Parquet table per panel; return each panel's written row count.

    Each panel reads only the columns it needs from the (columnar) input, so
    re-scanning per panel costs less than caching the whole table.
    """
    spark = df.sparkSession
    out = None
    for panel, frame in dashboard_panels(df).items():
        path = f"{out_dir}/{panel}"
        frame.write.mode("overwrite").parquet(path)
        counted = (spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(panel).alias("panel"), "row_count"))
        out = counted if out is None else out.unionByName(counted)
    return out
