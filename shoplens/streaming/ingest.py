"""Continuous ingestion: append unseen URLs to the raw table as record files arrive.

A file-source stream over a folder of Parquet (or JSON) record files feeds
``foreachBatch``.  Each micro-batch is conformed and deduplicated exactly as
the batch job does, then anti-joined against the raw table *as it stood before
this micro-batch*, and written to the table's folder ``batch=<feed>-<number>``
with overwrite.  Batch numbers start again at 0 with every new checkpoint, so
each checkpoint folder holds the name of its own feed.  Progress lives in the checkpoint folder, so after a stop or
an executor loss the stream replays at most the unfinished micro-batch, and
replaying it rewrites the same folder: nothing is lost or appended twice.

Files must arrive in id order (later files hold larger ids), which is what
makes "seen in an earlier batch" the same as "smaller id".
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from shoplens.operators import cleaning, storage
from shoplens.operators.storage import ListingTable
from shoplens.sources.folders import finished


def feed_of(spark: SparkSession, checkpoint_dir: str) -> str:
    """The unique name of the feed that a checkpoint folder belongs to, given at the first call."""
    folder = f"{checkpoint_dir.rstrip('/')}/feed"
    if not finished(spark, folder):
        spark.createDataFrame([(uuid.uuid4().hex,)], "feed string").coalesce(1).write.mode("overwrite").text(folder)
    return spark.read.text(folder).first()[0]


def _process(raw: ListingTable, feed: str, run_ts: datetime):
    def run(batch: DataFrame, batch_id: int) -> None:
        conformed = cleaning.conform_records(batch, run_ts)
        new = storage.append_new_raw(conformed, raw.read(feed, before=batch_id))
        raw.append(new, batch=f"{feed}-{batch_id}")
    return run


def start_records_ingest(spark: SparkSession, input_dir: str, input_schema: T.StructType, raw: ListingTable,
                         checkpoint_dir: str, run_ts: datetime, files_per_batch: int = 1,
                         input_format: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once caught up."""
    stream = (spark.readStream.schema(input_schema).format(input_format)
              .option("maxFilesPerTrigger", files_per_batch).load(input_dir))
    writer = (stream.writeStream.foreachBatch(_process(raw, feed_of(spark, checkpoint_dir), run_ts))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_records_ingest(spark: SparkSession, input_dir: str, input_schema: T.StructType, raw: ListingTable,
                       checkpoint_dir: str, run_ts: datetime, files_per_batch: int = 1,
                       input_format: str = "parquet") -> DataFrame:
    """Process every file present now (resuming from the checkpoint) and return the raw table."""
    query = start_records_ingest(spark, input_dir, input_schema, raw, checkpoint_dir, run_ts,
                                 files_per_batch, input_format, available_now=True)
    query.awaitTermination()
    return raw.read()
