"""Watches arriving listing records for falling prices.

Each micro-batch compares a record's price with the one before it, first within
the batch, then with the last price that earlier batches or the stored table
had for the URL.  The last prices and the drops of a batch go to folders named
after its number.  A batch that is repeated after a stop reads only what came
before it and rewrites its own folders, so nothing is lost or reported twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.cleaning import coerce_numeric
from shoplens.sources.folders import finished

DROPS = "id long, url string, previous_price double, price double"


def _usable(df: DataFrame) -> DataFrame:
    return df.where("url is not null and price > 0 and not isnan(price)").select("id", "url", "price")


def _last_prices(rows: DataFrame, *order: str) -> DataFrame:
    return rows.groupBy("url").agg(F.max_by("price", F.struct(*order)).alias("last_price"))


def _watch(stored: DataFrame, work_dir: str):
    spark = stored.sparkSession

    def run(batch: DataFrame, number: int) -> None:
        # Stored tables hold prices in single precision.
        typed = coerce_numeric(batch, ["price"]).withColumn("price", F.col("price").cast("float").cast("double"))
        records = _usable(typed)
        known = _usable(stored).withColumn("batch", F.lit(-1))
        folders = [f for f in finished(spark, f"{work_dir}/prices/batch=*") if int(f.rpartition("=")[2]) < number]
        if folders:
            seen = spark.read.option("basePath", f"{work_dir}/prices").parquet(*folders)
            known = known.unionByName(seen.select("id", "url", "price", F.col("batch").cast("int").alias("batch")))
        last = _last_prices(known.join(records.select("url").distinct(), "url", "left_semi"), "batch", "id")
        before = F.lag("price").over(Window.partitionBy("url").orderBy("id"))
        compared = records.withColumn("before", before).join(last, "url", "left").withColumn("previous_price", F.coalesce("before", "last_price"))
        drops = compared.where(F.col("price") * 10 <= F.col("previous_price") * 9)
        drops.select("id", "url", "previous_price", "price").write.mode("overwrite").parquet(f"{work_dir}/drops/batch={number}")
        newest = records.groupBy("url").agg(F.max(F.struct("id", "price")).alias("last")).select("last.id", "url", "last.price")
        newest.write.mode("overwrite").parquet(f"{work_dir}/prices/batch={number}")

    return run


def watch_price_drops(spark: SparkSession, input_dir: str, input_schema: T.StructType, stored: DataFrame,
                      work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Process the Parquet files that are there now and return all drops by a tenth or more so far.

    Files arrive in order of ``id``.  ``work_dir`` holds the progress; a later
    call with the same folder goes on where the last one stopped.
    """
    stream = spark.readStream.schema(input_schema).option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)
    query = stream.writeStream.foreachBatch(_watch(stored, work_dir)).option("checkpointLocation", f"{work_dir}/progress")
    query.trigger(availableNow=True).start().awaitTermination()
    folders = finished(spark, f"{work_dir}/drops/batch=*")
    return spark.read.schema(DROPS).parquet(*folders) if folders else spark.createDataFrame([], DROPS)
