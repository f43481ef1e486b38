"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes is reduced to one row per group and stored under its name.
Totals are sums over batches, so documents that came earlier are never read
again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.bpe import built
from shoplens.llm.rows import add_columns, table, texts
from shoplens.llm.tokens import RANK_FILE, RankEncoder, rank_file
from shoplens.session import new_run_dir
from shoplens.sources.folders import finished

GROUP = ["source", "lang", "tokenizer"]


def signed(changes: DataFrame) -> DataFrame:
    """What each group gains: ``documents`` and ``tokens``, negative if it loses.

    ``changes`` has the group's columns, ``change`` (``insert``, ``delete`` or
    ``revise``), ``n_tokens`` and, for revisions, ``old_tokens``.  A NULL count
    is 0; a NULL source or language is a group of its own.  Any other change
    fails the job.
    """
    new, old = F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    change = F.col("change")
    unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(change, F.lit("NULL"))))
    documents = F.when(change == "insert", 1).when(change == "delete", -1).when(change == "revise", 0).otherwise(unknown.cast("int"))
    tokens = F.when(change == "insert", new).when(change == "delete", -new).otherwise(new - old)
    return changes.groupBy(*GROUP).agg(F.sum(documents).alias("documents"), F.sum(tokens).alias("tokens"))


class TokenTotals:
    """Totals stored under ``path``, one folder per batch and attempt to write it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _attempts(self, batch: str) -> list[str]:
        return finished(self.spark, f"{self.path}/batch={batch}/attempt=*")

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch once; False if one of that name was added before.

        An attempt that broke off leaves no success marker and is never read.
        Of attempts that ended at the same time, the first by name counts.
        """
        if not batch.replace("-", "").replace("_", "").isalnum():
            raise ValueError("a batch name has letters, digits, hyphens and underscores")
        if self._attempts(batch):
            return False
        signed(changes).write.parquet(f"{self.path}/batch={batch}/attempt={uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per group over all batches; groups that were emptied stay with zeros."""
        first: dict[str, str] = {}
        for folder in self._attempts("*"):
            first.setdefault(folder.rpartition("/")[0], folder)
        if not first:
            return self.spark.createDataFrame([], "source string, lang string, tokenizer string, documents long, tokens long")
        stored = self.spark.read.parquet(*first.values())
        return stored.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def count_tokens(
    docs: DataFrame, ranks, keep: list[str] | None = None, column: str = "text", count: str = "n_tokens"
) -> DataFrame:
    """``docs`` with the number of tokens of each whole text in ``column`` (NULL or empty: 0), named ``count``."""

    def make(batch):
        encoder = built(RankEncoder, ranks)
        return [[len(encoder.encode_plain(t)) // 4 for t in texts(batch, column)]]

    return add_columns(docs, make, f"{count} long", keep)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enter every document of a data folder into new totals and return them."""
    docs = table(spark, data_dir, "documents").select("source", "lang", "text")
    counted = count_tokens(docs, rank_file(spark), keep=["source", "lang"])
    changes = counted.select(
        "source", "lang", F.lit(RANK_FILE).alias("tokenizer"), F.lit("insert").alias("change"), "n_tokens",
        F.lit(0).alias("old_tokens"),
    )
    totals = TokenTotals(spark, new_run_dir(spark, "token-totals"))
    totals.commit("documents", changes)
    return totals.totals()
