"""Document quality: counted rules, then a likelihood ratio between trusted and raw text.

The ratio compares two multinomials over hashed runs of bytes: one counted in
documents labelled as good, one in the whole corpus.  A document's score is
the mean log-ratio of its runs, so it doesn't depend on the length, and one
fixed threshold decides for every document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.batches import prepare_python, small_steps
from shoplens.llm.rows import add_columns, table, texts

RUN_BYTES = 4
BUCKETS = 2**16
TRUSTED_DOCUMENTS = 50_000
THRESHOLD = -0.5
WINDOW = 5
SYMBOLS = b"#*$%&|<>"
SPACE = " \t\n\r\x0b\x0c"
STEP_BYTES = 4_000_000
# Odd 64-bit factors that mix the words of a window.
FACTORS = np.array([2 * 0x4F2C_91B3_7A6D_E805 + 1, 0x9E37_79B9_7F4A_7C15, 0xC2B2_AE3D_27D4_EB4F,
                    0x1656_67B1_9E37_79F9, 0x27D4_EB2F_1656_67C5], dtype=np.uint64)

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in windows of five words that occur twice or more in the text."""
    n = len(words)
    if n <= WINDOW:
        return 0
    hashed = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    mixed = hashed ^ (hashed >> np.uint64(29))
    windows = sum(mixed[i : n - WINDOW + 1 + i] * FACTORS[i] for i in range(WINDOW))
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + WINDOW, minlength=n + 1)
    return int(np.count_nonzero(np.cumsum(edges)))


def rule_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbol characters, repeated lines and repeated words of one text."""
    data = text.encode("utf-8")
    words = data.split()
    seen: set[str] = set()
    repeated = 0
    lines = text.split("\n")
    if len(lines) > 1:
        for line in lines:
            if line in seen:
                repeated += bool(line.strip(SPACE))
            else:
                seen.add(line)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACE)),
        len(data) - len(data.translate(None, SYMBOLS)),
        repeated,
        repeated_words(words),
    )


def _steps(documents: list[bytes]):
    """Runs of documents of a few megabytes each: (first, after last)."""
    first, size = 0, 0
    for i, d in enumerate(documents):
        size += len(d)
        if size >= STEP_BYTES:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(documents):
        yield first, len(documents)


def run_buckets(data: bytes) -> np.ndarray:
    """The bucket of each run of four bytes."""
    b = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    runs = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16) | b[3:] << np.uint32(24)
    return (runs * np.uint32(2654435761)) >> np.uint32(16)


def _padded(text: str) -> bytes:
    return b" " + text.encode("utf-8") + b" \n\n\n"


def count_runs(documents: list[bytes]) -> np.ndarray:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for a, b in _steps(documents):
        total += np.bincount(run_buckets(b"".join(documents[a:b])), minlength=BUCKETS)
    return total


def mean_ratios(documents: list[bytes], ratios: np.ndarray) -> np.ndarray:
    """Each document's mean log-ratio over its runs."""
    found = []
    for a, b in _steps(documents):
        part = documents[a:b]
        values = ratios[run_buckets(b"".join(part) + b"\n\n\n")]
        starts = np.concatenate([[0], np.cumsum([len(d) for d in part])])
        found.append(np.add.reduceat(values, starts[:-1]) / np.diff(starts))
    return np.concatenate(found) if found else np.empty(0)


def log_ratios(trusted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """log P(bucket | trusted) - log P(bucket | raw), both smoothed by one count; zero without trusted text."""
    if not trusted.sum():
        return np.zeros(BUCKETS)
    return np.log((trusted + 1) / (trusted.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))


def fit_ratios(docs: DataFrame, labels: DataFrame, most: int = TRUSTED_DOCUMENTS) -> Broadcast:
    """Log-ratios by bucket, from all of ``docs`` and those labelled as good.

    At most ``most`` good labels are used, chosen by a hash of their id; the
    raw counts cover every document.
    """
    spark = docs.sparkSession
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    ids = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).toPandas()["doc_id"].to_numpy(dtype=np.int64)
    trusted_ids = spark.sparkContext.broadcast(np.sort(ids))

    def count(batches):
        trusted, raw = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
        for batch in small_steps(batches):
            documents = [_padded(t) for t in texts(batch)]
            known = np.isin(np.array([-1 if i is None else i for i in batch.column("doc_id").to_pylist()]), trusted_ids.value)
            known &= batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            raw += count_runs(documents)
            trusted += count_runs([d for d, k in zip(documents, known, strict=True) if k])
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(trusted[used]), pa.array(raw[used])], names=["bucket", "trusted", "raw"]
        )

    prepare_python(spark)
    counted = docs.select("doc_id", "text").mapInArrow(count, "bucket int, trusted long, raw long")
    sums = counted.groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw")).toPandas()
    trusted, raw = np.zeros(BUCKETS), np.zeros(BUCKETS)
    trusted[sums["bucket"]], raw[sums["bucket"]] = sums["trusted"], sums["raw"]
    return spark.sparkContext.broadcast(log_ratios(trusted, raw))


def score_quality(
    docs: DataFrame, ratios: Broadcast, threshold: float = THRESHOLD, keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with the rule counts, ``base_failed``, ``log_ratio`` and ``kept``.

    A document fails the rules with under ten words, or with more than a fifth
    of its words in repeated windows.  Others are kept if their mean log-ratio
    reaches the threshold.  NULL texts count as empty and fail.
    """

    def make(batch):
        found = texts(batch)
        counts = np.array([rule_counts(t) for t in found], dtype=np.int64).reshape(-1, 5)
        return [*map(pa.array, np.ascontiguousarray(counts.T)), pa.array(mean_ratios([_padded(t) for t in found], ratios.value))]

    scored = add_columns(docs, make, f"{COUNTS}, log_ratio double", keep)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("log_ratio") >= threshold))


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and the verdict for every document of a data folder."""
    docs = table(spark, data_dir, "documents")
    ratios = fit_ratios(docs, table(spark, data_dir, "labels"))
    return score_quality(docs.select("doc_id", "text"), ratios, keep=["doc_id"])
