"""Learns listing categories from titles and shops."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.alternatives import title_words

FOLDS = 3
FEATURES = 2**16


def predict_category(listings: DataFrame, folds: int = FOLDS, features: int = FEATURES) -> DataFrame:
    """``id``, ``category`` and a ``predicted_category`` for each listing.

    Rows are dealt into folds by URL, and each fold's model learns from the
    others, so a prediction never rests on the row's own category or on that of
    the same URL.  Where no other fold has a category, the prediction is NULL.
    """
    words = F.concat(title_words(F.coalesce("title", F.lit(""))), F.array(F.concat(F.lit("shop:"), F.coalesce("source", F.lit("")))))
    fold = F.pmod(F.xxhash64("url"), F.lit(folds)).alias("fold")
    rows = HashingTF(numFeatures=features, inputCol="words", outputCol="features").transform(
        listings.select("id", "category", fold, words.alias("words"))).drop("words")
    known = rows.where("category is not null")

    def predicted(fold: int) -> DataFrame:
        others, own = known.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        if others.isEmpty():
            return own.select("id", "category", F.lit(None).cast("string").alias("predicted_category"))
        labels = StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc").fit(others)
        model = NaiveBayes(modelType="complement", smoothing=0.5).fit(labels.transform(others))
        names = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels.labels)
        return names.transform(model.transform(own)).select("id", "category", "predicted_category")

    return reduce(DataFrame.unionByName, map(predicted, range(folds)))
