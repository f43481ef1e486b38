"""Web archives: write pages as WARC records, read them back, and merge the files' indexes.

Every archive file is sorted by URL key and capture time, so its index is a
sorted run.  The index is divided by ranges of keys; each task merges its part
of all runs with a loser tree.  Together the tasks yield the captures of every
URL in order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.rows import table
from shoplens.session import cut_lineage, new_run_dir, ship_package

RECORDS_PER_FILE = 20_000
# Used where pages have no capture time.
NO_TIME = "1970-01-01T00:00:00Z"
RECORD_ID = "urn:page:"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
INDEX = (
    "run string, place long, url string, captured_at string, page_id long, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string"
)
ORDER = ("url_key", "captured_at", "page_id")


def url_key(url: Column) -> Column:
    """Host labels from the top domain down, then path and query, so that a site's pages sort together."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rest = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in base 32, four characters from every five hexadecimal digits."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_time(pages: DataFrame) -> Column:
    """``captured_at`` as archives write it: in UTC, as in 2024-01-31T09:30:00Z; text is taken as it is."""
    if "captured_at" not in pages.columns:
        return F.lit(NO_TIME)
    time, kind = F.col("captured_at"), pages.schema["captured_at"].dataType
    if isinstance(kind, T.TimestampType):
        time = F.to_utc_timestamp(time, F.current_timezone())
    if not isinstance(kind, T.StringType):
        time = F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return F.coalesce(time, F.lit(NO_TIME))


def _records(pages: DataFrame) -> DataFrame:
    """The text of each page's record, without the blank lines that end it."""
    payload = F.coalesce("html", F.lit(""))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = pages.select(
        "page_id", url.alias("url"), _record_time(pages).alias("captured_at"),
        payload.alias("payload"), base32_sha1(payload).alias("digest"),
    )
    newest = rows.groupBy("digest").agg(F.max("page_id").alias("newest"), F.count("*").alias("copies")).where("copies > 1")
    rows = rows.join(newest.drop("copies"), "digest", "left")
    again = F.coalesce(~F.col("page_id").eqNullSafe(F.col("newest")) & F.col("newest").isNotNull(), F.lit(False))
    http = F.concat(F.lit(HTTP_HEADER), F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(again, http).otherwise(F.concat(http, "payload"))
    name = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{RECORD_ID}"), name, F.lit(">\r\nWARC-Date: "), "captured_at",
        F.lit("\r\nWARC-Target-URI: "), "url", F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(again, F.concat(
            F.lit(f"\r\nWARC-Refers-To: <{RECORD_ID}"), F.col("newest").cast("string"),
            F.lit(">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"), F.lit("\r\n\r\n"),
    )
    rows = rows.withColumn("block", block).withColumn("url_key", url_key(F.col("url")))
    return rows.select(*ORDER, F.concat(head, "block").alias("value"))


def write_archives(pages: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write a WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to files under ``path``.

    Of rows with equal payloads the one with the largest ``page_id`` is a
    response and the others revisit it; NULL markup is an empty payload.  Rows
    that share that id are all responses.  ``captured_at``, if there is such a
    column, dates the records.  Spark's own writer commits the files, so a
    repeated task leaves no half-written archive.
    """
    ordered = _records(pages).sortWithinPartitions(*ORDER).select("value")
    ordered.write.option("lineSep", "\r\n\r\n").option("compression", compression).option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(path)


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8").rstrip("\r\n").partition(": ")
        found[name.lower()] = value
    return found


def _page_of(name: str) -> int | None:
    number = name.strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def read_records(stream) -> Iterator[dict]:
    """The index entry of each record in one archive; sizes and digests come from the payload itself."""
    place = 0
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {version[:40]!r}")
        head = _headers(stream)
        block = io.BytesIO(stream.read(int(head["content-length"])))
        block.readline()
        http = _headers(block)
        entry = {
            "place": place, "url": head["warc-target-uri"], "captured_at": head["warc-date"],
            "page_id": _page_of(head["warc-record-id"]), "record_type": head["warc-type"], "refers_to": None,
        }
        if head["warc-type"] == "revisit":
            digest = head["warc-payload-digest"].removeprefix("sha1:")
            entry |= {"refers_to": _page_of(head["warc-refers-to"]), "payload_bytes": int(http["content-length"])}
        else:
            payload = block.read()
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            entry["payload_bytes"] = len(payload)
        yield entry | {"payload_digest": digest}
        place += 1


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The index of all archives under ``path``: one row per record, with its file and place in it."""

    def read(batches):
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                raw = io.BytesIO(content.as_buffer())
                stream = gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else raw
                rows = [{"run": name} | entry for entry in read_records(io.BufferedReader(stream))]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    types = {"string": pa.string(), "long": pa.int64()}
    schema = pa.schema([(name, types[kind]) for name, kind in map(str.split, INDEX.split(", "))])
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInArrow(read, INDEX).withColumn("url_key", url_key(F.col("url")))


def merge_runs(runs: list[list]) -> Iterator:
    """All items of sorted runs in order, by a tree that keeps the loser of each match.

    A new item only plays against the losers on its way up, one per level.
    """
    width = 1
    while width < len(runs):
        width *= 2
    places = [iter(run) for run in runs] + [iter(())] * (width - len(runs))
    last = (1,)

    def following(run: int) -> tuple:
        item = next(places[run], None)
        return last if item is None else (0, item, run)

    losers: list[tuple] = [last] * width
    winners = [last] * width + [following(run) for run in range(width)]
    for at in range(width - 1, 0, -1):
        winners[at], losers[at] = sorted(winners[2 * at : 2 * at + 2])
    best = winners[1]
    while best != last:
        yield best[1]
        at, best = (best[2] + width) // 2, following(best[2])
        while at:
            if losers[at] < best:
                best, losers[at] = losers[at], best
            at //= 2


def capture_histories(index: DataFrame) -> DataFrame:
    """The index in order of URL key, capture time and page, across tasks as within them.

    Ranges are cut over all three columns, so one URL with very many captures
    is divided as well.  NULL ids come first.
    """
    names = index.columns

    def merge(batches):
        table_ = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table_ is None:
            return
        runs: dict[str, list] = {}
        keys = zip(*(table_.column(c).to_pylist() for c in ("run", *ORDER)), strict=True)
        for row, (run, key, time, page) in enumerate(keys):
            runs.setdefault(run, []).append((key, time, page is not None, page or 0, row))
        order = [item[-1] for item in merge_runs(list(runs.values()))]
        yield from table_.take(order).combine_chunks().to_batches()

    dealt = cut_lineage(index).repartitionByRange(*ORDER).sortWithinPartitions("run", "place")
    return dealt.mapInArrow(merge, index.schema).select(*names)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page of a data folder, then return the merged index of the archives."""
    path = new_run_dir(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), path)
    merged = capture_histories(read_archives(spark, path))
    return merged.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
