"""Column statistics: exact and approximate medians, means and deviations.

Exact medians never buffer a whole column in one task. An approximate quantile sketch
(mergeable, built map-side) brackets the median; only values inside the bracket are
pre-aggregated by value and ranked, so a value repeated in a third of all rows is one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabml.functions.vectors import missing_to_null

# Rows of one feature that may be ranked in full without bracketing.
SMALL_COLUMN_ROWS = 200_000
# Target number of bracketed rows per feature.
BRACKET_ROWS = 1_000_000


def long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(f, v): feature position and present value, NaN and NULL dropped."""
    structs = [F.struct(F.lit(i).alias("f"), missing_to_null(c).alias("v")) for i, c in enumerate(cols)]
    return df.select(F.inline(F.array(*structs))).filter(F.col("v").isNotNull())


def present_counts(df: DataFrame, cols: Sequence[str]) -> list[int]:
    """Number of present (non-NULL, non-NaN) values per column, in one aggregate."""
    row = df.agg(*[F.count(missing_to_null(c)).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    return [int(row[f"n{i}"]) for i in range(len(cols))]


def exact_medians(df: DataFrame, cols: Sequence[str], default: float = 0.0) -> list[float]:
    """Median of the present values of each column: mean of the middle two for an even
    count, `default` when a column has no present value."""
    cols = list(cols)
    if not cols:
        return []
    counts = present_counts(df, cols)
    values = long_values(df, cols)
    spark = df.sparkSession
    biggest = max(counts)
    if biggest > SMALL_COLUMN_ROWS:
        accuracy = int(max(10_000, min(2**30, 8 * biggest // BRACKET_ROWS)))
        delta = 3.0 / accuracy
        q = values.groupBy("f").agg(
            F.percentile_approx("v", [max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)], accuracy).alias("q")
        )
        bounds = {r["f"]: (r["q"][0], r["q"][1]) for r in q.collect()}
    else:
        bounds = {}
    lows = [bounds.get(i, (None, None))[0] for i in range(len(cols))]
    highs = [bounds.get(i, (None, None))[1] for i in range(len(cols))]

    def bracket_rows(lo_list, hi_list):
        limits = spark.createDataFrame(
            [(i, lo_list[i], hi_list[i]) for i in range(len(cols))], "f int, lo double, hi double"
        )
        tagged = values.join(F.broadcast(limits), "f")
        below = F.col("lo").isNotNull() & (F.col("v") < F.col("lo"))
        inside = (F.col("lo").isNull() | (F.col("v") >= F.col("lo"))) & (
            F.col("hi").isNull() | (F.col("v") <= F.col("hi"))
        )
        return tagged, below, inside

    below_counts: dict[int, tuple[int, int]] = {}
    if bounds:
        tagged, below, inside = bracket_rows(lows, highs)
        below_counts = {
            r["f"]: (int(r["below"]), int(r["inside"]))
            for r in tagged.groupBy("f").agg(F.count_if(below).alias("below"), F.count_if(inside).alias("inside")).collect()
        }
        # widen any bracket that missed the middle ranks
        for i, n in enumerate(counts):
            if n == 0:
                continue
            b, ins = below_counts.get(i, (0, 0))
            k_lo, k_hi = (n - 1) // 2, n // 2
            if not (b <= k_lo and b + ins > k_hi):
                lows[i], highs[i] = None, None
    tagged, below, inside = bracket_rows(lows, highs)
    offsets = {i: (below_counts.get(i, (0, 0))[0] if lows[i] is not None else 0) for i in range(len(cols))}

    distinct = tagged.filter(inside).groupBy("f", "v").agg(F.count("*").alias("c"))
    w = Window.partitionBy("f").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = distinct.withColumn("before", F.coalesce(F.sum("c").over(w), F.lit(0)))
    targets = spark.createDataFrame(
        [
            (i, offsets[i], (n - 1) // 2, n // 2)
            for i, n in enumerate(counts)
            if n > 0
        ],
        "f int, off long, k_lo long, k_hi long",
    )
    picked = (
        ranked.join(F.broadcast(targets), "f")
        .withColumn("first", F.col("before") + F.col("off"))
        .withColumn("last", F.col("first") + F.col("c") - 1)
        .select(
            "f",
            F.when((F.col("first") <= F.col("k_lo")) & (F.col("last") >= F.col("k_lo")), F.col("v")).alias("lo_v"),
            F.when((F.col("first") <= F.col("k_hi")) & (F.col("last") >= F.col("k_hi")), F.col("v")).alias("hi_v"),
        )
        .groupBy("f")
        .agg(F.max("lo_v").alias("lo_v"), F.max("hi_v").alias("hi_v"))
    )
    found = {r["f"]: (r["lo_v"] + r["hi_v"]) / 2.0 for r in picked.collect()}
    return [float(found[i]) if counts[i] > 0 else float(default) for i in range(len(cols))]


def approx_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """(feature, n_present, approx_median) per column from a mergeable quantile sketch.

    The returned value's rank is within n/accuracy of the median's rank; 0 when a column
    has no present value.
    """
    values = long_values(df, cols)
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "f int, feature string")
    agg = values.groupBy("f").agg(
        F.count("*").alias("n_present"), F.percentile_approx("v", 0.5, accuracy).alias("approx_median")
    )
    return (
        F.broadcast(names)
        .join(agg, "f", "left")
        .select(
            "feature",
            F.coalesce(F.col("n_present"), F.lit(0)).cast("long").alias("n_present"),
            F.coalesce(F.col("approx_median"), F.lit(0.0)).cast("double").alias("approx_median"),
        )
    )


def mean_std(df: DataFrame, cols: Sequence[str], zero_to_one: bool = True) -> tuple[list[float], list[float]]:
    """Mean and population standard deviation per column (a zero deviation read as 1)."""
    row = df.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(cols))]
    stds = []
    for i in range(len(cols)):
        s = row[f"s{i}"]
        s = float(s) if s is not None else 0.0
        stds.append(1.0 if (zero_to_one and s == 0.0) else s)
    return means, stds
