"""Resampling intervals of means over tables of any size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Width of a bin in standard deviations. Taking a value for its bin's mean lowers the variance by
# at most a quarter of this width squared.
BIN_WIDTH = 0.1
# Binomial draws held in memory at a time.
DRAWS = 4_000_000


def mean_intervals(df: DataFrame, group: str, value: str, resamples: int, seed: int, level: float = 0.95) -> dict[object, tuple[int, float, float, float]]:
    """For each group (n, mean, low, high): the mean of its values and the interval that holds
    `level` of the means of random resamples of n values with replacement.

    A resample only needs how often each value is drawn, so values are first counted in narrow
    bins. At most n / k^2 of n values lie k deviations or more from their mean, so the bins that
    are used grow no faster than the cube root of n. Tasks resample them, each group for itself. Nulls
    are left out; a group with a value that is not finite has no interval.
    """
    values = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where("v IS NOT NULL")
    moments = {
        r["g"]: r for r in values.groupBy("g").agg(F.count("*").alias("n"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("sd"), F.min("v").alias("min"), F.max("v").alias("max")).collect()
    }
    out, wanted = {}, []
    for g, m in moments.items():
        if m["min"] == m["max"]:
            out[g] = (m["n"], m["min"], m["min"], m["min"])
        elif np.isfinite(m["sd"]) and m["sd"] > 0:
            wanted.append(g)
        else:
            out[g] = (m["n"], m["mean"], None, None)
    if not wanted:
        return out
    scale = values.sparkSession.createDataFrame([(g, moments[g]["mean"], moments[g]["sd"] * BIN_WIDTH) for g in wanted], f"g {values.schema['g'].dataType.simpleString()}, mean double, step double")
    spread = values.join(F.broadcast(scale), "g").withColumn("bin", F.round((F.col("v") - F.col("mean")) / F.col("step")))
    bins = spread.groupBy("g", "bin").agg(F.count("*").alias("n"), F.avg(F.col("v") - F.col("mean")).alias("offset"))

    def resample(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bin")
        counts, offsets, n = rows["n"].to_numpy(), rows["offset"].to_numpy(), int(rows["n"].sum())
        rng, step = np.random.default_rng(seed), max(1, DRAWS // len(rows))
        means = [rng.multinomial(n, counts / n, min(step, resamples - i)) @ offsets / n for i in range(0, resamples, step)]
        low, high = np.quantile(np.concatenate(means), [(1 - level) / 2, (1 + level) / 2])
        return pd.DataFrame({"g": rows["g"].iloc[:1], "low": [low], "high": [high]})

    # resampling takes far longer than its few rows suggest, so each group may have a task of its own
    kind = values.schema["g"].dataType.simpleString()
    for r in bins.repartition(2 * len(wanted), "g").groupBy("g").applyInPandas(resample, f"g {kind}, low double, high double").collect():
        m = moments[r["g"]]
        out[r["g"]] = (m["n"], m["mean"], m["mean"] + r["low"], m["mean"] + r["high"])
    return out
