"""Distribution summaries behind the report's charts, as data.

Both operators first reduce the column to its minimum, maximum, count and
standard deviation (one global aggregate, exactly one row, safe to broadcast)
and sum up the values in cells from there; nothing is collected to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, column: str = "price", bins: int = 40) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the column's min and max.

    Bin i covers [a + i w, a + (i+1) w); the last bin also holds the maximum.
    A constant column is widened to [a - 0.5, a + 0.5].  Empty bins appear
    with count 0; no values give no rows.
    """
    spark = df.sparkSession
    v = F.col(column).cast("double")
    values = df.select(v.alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    raw = values.agg(F.min("v").alias("_a"), F.max("v").alias("_b"), F.count(F.lit(1)).alias("_n"))
    bounds = raw.filter(F.col("_n") > 0).select(
        F.when(F.col("_a") == F.col("_b"), F.col("_a") - 0.5).otherwise(F.col("_a")).alias("_a"),
        F.when(F.col("_a") == F.col("_b"), F.col("_b") + 0.5).otherwise(F.col("_b")).alias("_b"),
    ).withColumn("_w", (F.col("_b") - F.col("_a")) / bins)

    def lower(i):
        return F.col("_a") + i * F.col("_w")

    guess = F.floor((F.col("v") - F.col("_a")) / F.col("_w")).cast("int")
    # Correct the guess against the bin edges as they are computed, so that a
    # value's bin always agrees with the reported lower and upper bounds.
    fixed = (F.when(F.col("v") < lower(guess), guess - 1)
             .when(F.col("v") >= lower(guess + 1), guess + 1).otherwise(guess))
    binned = (values.crossJoin(F.broadcast(bounds))
              .select(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = (spark.range(bins).select(F.col("id").cast("int").alias("bin"))
            .crossJoin(F.broadcast(bounds))
            .select("bin", lower(F.col("bin")).alias("lower"), lower(F.col("bin") + 1).alias("upper")))
    return (grid.join(binned, on="bin", how="left")
            .select("bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def _hermite(order: int) -> list[list[float]]:
    """Coefficients, by rising power, of the polynomials He_0 to He_(order - 1), each over its factorial."""
    rows = [[1.0], [0.0, 1.0]]
    for p in range(1, order - 1):
        longer = [0.0, *rows[p]]
        rows.append([c - (p * rows[p - 1][k] if k < p else 0.0) for k, c in enumerate(longer)])
    return [[c / math.factorial(p) for c in row] for p, row in enumerate(rows[:order])]


def density_curve(df: DataFrame, column: str = "price", points: int = 200, bins: int = 40) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points, in counts per bin.

    Bandwidth follows Scott's rule, h = s n^(-1/5).  Values are summed up in
    cells of an eighth of h: their number and the first powers of their
    distances from the middle.  A series in Hermite polynomials gives the
    density that a cell adds at any point, to about ten digits, so the work
    after the first aggregation doesn't grow with the number of values.  Points
    further than 8 h from a cell get nothing from it.
    """
    order, reach, cells = 8, 8, 8
    v, h = F.col("v"), F.col("_h")
    values = df.select(F.col(column).cast("double").alias("v")).filter(v.isNotNull() & ~F.isnan("v"))
    stats = values.agg(F.min("v").alias("_a"), F.max("v").alias("_b"), F.count(F.lit(1)).alias("_n"), F.stddev_samp("v").alias("_s"))
    stats = F.broadcast(
        stats.filter((F.col("_n") >= 2) & (F.col("_s") > 0))
        .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
        .withColumn("_step", (F.col("_b") - F.col("_a")) / (points - 1)))

    middle = F.col("_a") + (F.col("cell") + 0.5) * h / cells
    placed = values.crossJoin(stats).withColumn("cell", F.floor((v - F.col("_a")) / h * cells))
    apart = placed.select("cell", ((v - middle) / h).alias("d"))
    summed = apart.groupBy("cell").agg(*[F.sum(F.pow("d", F.lit(p))).alias(f"m{p}") for p in range(order)]).crossJoin(stats)

    place = (middle - F.col("_a")) / F.col("_step")
    near = F.sequence(
        F.greatest(F.lit(0), F.ceil(place - reach * h / F.col("_step"))).cast("int"),
        F.least(F.lit(points - 1), F.floor(place + reach * h / F.col("_step"))).cast("int"))
    near = F.when(F.ceil(place - reach * h / F.col("_step")) <= F.floor(place + reach * h / F.col("_step")), near)
    met = summed.withColumn("point", F.explode(near)).withColumn("t", (F.col("_a") + F.col("point") * F.col("_step") - middle) / h)
    series, terms = _hermite(order), F.lit(0.0)
    for power in reversed(range(order)):
        factor = sum((F.col(f"m{p}") * series[p][power] for p in range(power, order) if series[p][power]), F.lit(0.0))
        terms = terms * F.col("t") + factor
    added = met.groupBy("point").agg(F.sum(terms * F.exp(-F.col("t") * F.col("t") / 2)).alias("_k"))

    grid = df.sparkSession.range(points).select(F.col("id").cast("int").alias("point")).crossJoin(stats)
    scale = (F.col("_b") - F.col("_a")) / bins / (h * math.sqrt(2 * math.pi))
    density = F.greatest(F.coalesce("_k", F.lit(0.0)), F.lit(0.0)) * scale
    return (grid.join(added, "point", "left")
            .select("point", (F.col("_a") + F.col("point") * F.col("_step")).alias("x"), density.alias("density")).orderBy("point"))
