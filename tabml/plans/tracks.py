"""Track jobs on wide tables: audio features, and an indicator for every genre and artist."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.timeutil import utc_date
from tabml.functions.vectors import sigmoid
from tabml.operators.indicators import category_values, fit_logistic_wide, leading_components, look_up, pack_wide_rows, with_results
from tabml.operators.metrics import classification_report, one_row
from tabml.operators.preprocess import prepare_supervised, prepared_columns
from tabml.operators.split import ordered_split
from tabml.operators.supervised import FittedModel
from tabml.session import output_path, scratch_path
from tabml.sources.model_store import load_wide_model, save_wide_model
from tabml.sources.tables import distinct_tracks

NUMBERS = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "duration_ms",
    "mode",
    "explicit",
    "release_year",
)
CATEGORIES = ("musical_key", "time_signature", "genre", "artist_id")


def _wide_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    tracks = distinct_tracks(spark, data_dir).withColumn("release_year", F.year(utc_date("released_at")))
    numbers = [F.col(c).cast("double").alias(c) for c in NUMBERS]
    return tracks.select("track_id", (F.col("popularity") >= 50).cast("int").alias("popular"), *numbers, *CATEGORIES)


def track_popularity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a track is popular (50 or more) from its audio features, genre and artist.

    The first 20 % by track_id are the test set. Every category value seen in training has an
    indicator; others count as none. The penalised logistic model is stored with its medians,
    scaling and category weights, and the test tracks are scored with what was stored. One row:
    sizes, and test metrics.
    """
    tracks = _wide_tracks(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    n = tracks.count()
    train, test, n_test = ordered_split(tracks, ["track_id"], 0.2, n)
    imputer, scaler = prepare_supervised(train, NUMBERS)
    values = category_values(train, CATEGORIES)
    n_indicators = values.count()
    blocks = pack_wide_rows(train, [F.lit(1.0), *prepared_columns(imputer, scaler)], CATEGORIES, values, F.col("popular"))
    weights = fit_logistic_wide(blocks, len(NUMBERS) + 1, n_indicators)
    blocks.unpersist()
    own, others = weights[: len(NUMBERS) + 1], weights[len(NUMBERS) + 1 :]
    fitted = FittedModel("logistic", "popular", NUMBERS, tuple(own.tolist()), scaler.mean, scaler.std, imputer.medians)
    store = output_path(spark, "model_store")
    model_id = save_wide_model(spark, store, "track_popularity", fitted, with_results(values, "weight", others))

    scored = score_wide(test, *load_wide_model(spark, store, model_id), CATEGORIES)
    path = scratch_path(spark, "track-scores")
    scored.select("track_id", "popular", "p").write.parquet(path)
    tracks.unpersist()
    report = classification_report(spark.read.parquet(path), "popular", "p").first()
    sizes = {"n_train": n - n_test, "n_test": n_test, "n_features": len(NUMBERS) + n_indicators}
    return one_row(spark, sizes | {c: report[c] for c in ("accuracy", "precision", "recall", "f1", "roc_auc", "log_loss")})


def score_wide(df: DataFrame, model: FittedModel, weights: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    """df with the probability `p` by a stored wide model; values without a weight add nothing."""
    df, found = look_up(df, categories, weights, "weight")
    return df.withColumn("p", sigmoid(sum((F.coalesce(w, F.lit(0.0)) for w in found), model.score()))).drop(*[f"_weight_{i}" for i in range(len(found))])


def track_components_export(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Principal components of all tracks over their standardised numbers and an unscaled indicator
    for every category value: variance, share and running share of each.

    Scores PC1 to PCk per track and loadings per component and column are written beside it.
    """
    tracks = _wide_tracks(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    imputer, scaler = prepare_supervised(tracks, NUMBERS)
    numbers = prepared_columns(imputer, scaler)
    values = category_values(tracks, CATEGORIES)
    blocks = pack_wide_rows(tracks, numbers, CATEGORIES, values)
    mean, components, variances, total = leading_components(blocks, len(NUMBERS), values.count(), k)
    blocks.unpersist()

    of_values = with_results(values, "loadings", components[len(NUMBERS) :])
    of_numbers = spark.createDataFrame([(c, None, row.tolist()) for c, row in zip(NUMBERS, components)], "column_name string, value string, loadings array<double>")
    loadings = of_numbers.unionByName(of_values.drop("position")).select("column_name", "value", F.posexplode("loadings").alias("component", "loading"))
    loadings.withColumn("component", F.col("component") + 1).write.mode("overwrite").parquet(output_path(spark, "track_component_loadings"))
    found, parts = look_up(tracks, CATEGORIES, of_values, "loadings")
    scores = []
    for j, shift in enumerate(mean @ components):
        terms = [x * float(v) for x, v in zip(numbers, components[:, j])] + [F.coalesce(p[j], F.lit(0.0)) for p in parts]
        scores.append(sum(terms, F.lit(-float(shift))).alias(f"PC{j + 1}"))
    found.select("track_id", *scores).write.mode("overwrite").parquet(output_path(spark, "track_component_scores"))
    tracks.unpersist()

    shares = variances / total if total > 0 else np.zeros(len(variances))
    rows = [(j + 1, float(v), float(s), float(c)) for j, (v, s, c) in enumerate(zip(variances, shares, np.cumsum(shares)))]
    return spark.createDataFrame(rows, "component int, explained_variance double, explained_variance_ratio double, cumulative_variance double")
