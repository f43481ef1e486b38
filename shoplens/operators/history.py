"""How listings develop over time: price history and versions per URL, rescrapes, weekly trends, and updates of a stored table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.cleaning import (
    coerce_numeric, conform_records, drop_incomplete, fill_review_count, lowercase_dimensions, wall_time,
)
from shoplens.schema import LISTING_SCHEMA, conform_to

# What makes up a version of a listing.
STATE = ["source", "category", "title", "price", "rating", "review_count", "img_url"]


def stored_price(price: str | Column = "price") -> Column:
    """The price as stored tables hold it: rounded to single precision."""
    return (F.col(price) if isinstance(price, str) else price).cast("float").cast("double")


def price_history(records: DataFrame, stored: list[DataFrame], run_ts: datetime) -> DataFrame:
    """Per URL its first, last, smallest and largest price and how often the price changed.

    Observations are incoming and stored rows with a URL and a price, in order
    of time, id and price.  Each day of a URL is reduced to one row first, so a
    URL with very many observations is spread over tasks.
    """
    frames = [conform_records(records, run_ts), *stored]
    seen = None
    for frame in frames:
        rows = frame.where("url IS NOT NULL AND price IS NOT NULL").select(
            "url", "id", stored_price().alias("price"), F.coalesce("scraped_at", wall_time(run_ts)).alias("at"))
        seen = rows if seen is None else seen.unionByName(rows)
    seen = seen.withColumn("day", F.to_date("at")).withColumn("place", F.struct("at", "id", "price"))
    within = Window.partitionBy("url", "day").orderBy("at", "id", "price")
    changed = (F.lag("price").over(within) != F.col("price")).cast("long")
    days = seen.withColumn("changed", F.coalesce(changed, F.lit(0))).groupBy("url", "day").agg(
        F.count(F.lit(1)).alias("observations"), F.min("place").alias("first"), F.max("place").alias("last"),
        F.min("price").alias("low"), F.max("price").alias("high"), F.sum("changed").alias("changes"))
    overnight = F.lag("last.price").over(Window.partitionBy("url").orderBy("day")) != F.col("first.price")
    days = days.withColumn("overnight", F.coalesce(overnight.cast("long"), F.lit(0)))
    totals = days.groupBy("url").agg(
        F.sum("observations").alias("observations"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.min("low").alias("min_price"), F.max("high").alias("max_price"),
        F.sum(F.col("changes") + F.col("overnight")).alias("changes"))
    return totals.select(
        "url", "observations", F.col("first.at").alias("first_seen"), F.col("last.at").alias("last_seen"),
        F.col("first.price").alias("first_price"), F.col("last.price").alias("last_price"), "min_price", "max_price",
        "changes")


def rescrape_summary(records: DataFrame, stored: DataFrame, run_ts: datetime) -> DataFrame:
    """Per shop and category, how many incoming records repeat a stored URL and how many changed its price.

    Equal records are counted before the join, so a URL that holds a large
    share of them moves as a few rows.
    """
    incoming = lowercase_dimensions(conform_records(records, run_ts)).groupBy(
        "source", "category", "url", stored_price().alias("new_price")).agg(F.count(F.lit(1)).alias("n"))
    known = stored.where("url IS NOT NULL").groupBy("url").agg(F.max_by(stored_price(), "id").alias("old_price"),
                                                               F.lit(True).alias("known"))
    changed = F.col("known") & (F.col("new_price") != F.col("old_price"))
    return incoming.join(known, "url", "left").groupBy("source", "category").agg(
        F.sum("n").alias("records"), F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).alias("repeated"),
        F.coalesce(F.sum(F.when(changed, F.col("n"))), F.lit(0)).alias("price_changed"))


def weekly_trends(records: DataFrame, stored: DataFrame, run_ts: datetime) -> DataFrame:
    """Prices and review counts per week, category and shop, with the median of the week before.

    In each week (from Monday) a URL counts once, by its latest observation.
    """
    rows = conform_to(stored, LISTING_SCHEMA).unionByName(conform_records(records, run_ts))
    rows = lowercase_dimensions(rows).withColumn("at", F.coalesce("scraped_at", wall_time(run_ts)))
    rows = rows.dropna(subset=["url", "source", "category", "price"]).withColumn("week", F.to_date(F.date_trunc("week", "at")))
    newest = rows.groupBy("week", "url").agg(
        F.max(F.struct("at", "id", "source", "category", "price", "review_count")).alias("latest")).select("week", "latest.*")
    reviews = F.when(F.col("review_count") >= 0, F.col("review_count"))
    weeks = newest.groupBy("week", "category", "source").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price"), F.median("price").alias("median_price"),
        F.avg(reviews).alias("mean_review_count"))
    order = Window.partitionBy("category", "source").orderBy("week")
    before = F.when(F.lag("week").over(order) == F.date_sub("week", 7), F.lag("median_price").over(order))
    return weeks.withColumn("previous_median_price", before)


def typed_records(records: DataFrame, run_ts: datetime) -> DataFrame:
    """Complete incoming records with a readable price, typed as stored ones; repeated URLs stay."""
    cleaned = drop_incomplete(records).transform(coerce_numeric).transform(fill_review_count).transform(lowercase_dimensions)
    cleaned = conform_to(cleaned, LISTING_SCHEMA).where("price IS NOT NULL")
    return cleaned.withColumn("scraped_at", F.coalesce("scraped_at", wall_time(run_ts)))


def _changed(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows whose state differs from the one before, in order of time; the first ones stay."""
    before = F.lag("state").over(Window.partitionBy(*keys).orderBy("at"))
    return rows.withColumn("same", before.eqNullSafe(F.col("state"))).where("NOT same").drop("same")


def listing_versions(stored: DataFrame, records: DataFrame, run_ts: datetime) -> DataFrame:
    """Every state a listing has had, with the time from which it held and that of the next one (NULL: still valid).

    At one moment an incoming record counts rather than a stored row, then the
    largest id.  Unchanged observations go within each day first, so a URL seen
    very often is spread over tasks.
    """
    both = conform_to(stored, LISTING_SCHEMA).withColumn("incoming", F.lit(False)).unionByName(
        typed_records(records, run_ts).withColumn("incoming", F.lit(True)))
    state = F.struct(*[stored_price(c).alias(c) if c in ("price", "rating") else F.col(c) for c in STATE])
    seen = both.where("url IS NOT NULL").groupBy("url", F.coalesce("scraped_at", wall_time(run_ts)).alias("at")).agg(
        F.max(F.struct("incoming", "id", state.alias("state"))).alias("row"))
    seen = seen.select("url", "at", F.to_date("at").alias("day"), "row.state")
    versions = _changed(_changed(seen, "url", "day"), "url")
    until = F.lead("at").over(Window.partitionBy("url").orderBy("at"))
    return versions.select("url", F.col("at").alias("valid_from"), until.alias("valid_to"), "state.*")


def refresh_listings(stored: DataFrame, records: DataFrame, run_ts: datetime) -> DataFrame:
    """The stored clean listings after a batch: known URLs take newer values, unseen URLs are added.

    Of a URL's records the latest counts.  It replaces price, rating, reviews
    and time of stored rows that are older, so a second run changes nothing.
    """
    cleaned = typed_records(records, run_ts)
    columns = LISTING_SCHEMA.fieldNames()
    order = F.struct("scraped_at", "id", *[c for c in columns if c not in ("scraped_at", "id", "url")])
    newest = cleaned.groupBy("url").agg(F.max(order).alias("new"))
    both = stored.join(newest, "url", "left")
    later = F.col("new").isNotNull() & (F.col("scraped_at").isNull() | (F.col("new.scraped_at") > F.col("scraped_at")))
    updated = ("price", "rating", "review_count", "scraped_at")
    kept = both.select(*[F.when(later, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) if c in updated else F.col(c) for c in columns])
    unseen = newest.join(stored.select("url").distinct(), "url", "left_anti")
    return kept.unionByName(unseen.select(*[F.col("url") if c == "url" else F.col(f"new.{c}") for c in columns]))
