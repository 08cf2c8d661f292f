"""The model store: a table of stored linear and logistic models.

Columns: model_id, model_name, version, model_kind, target, feature_names, coef (intercept
first), mean, std, medians (optional), saved_at. Validation runs as one projection over
the store; choosing the latest valid version is a window per model name over that small
table; a chosen model (a few vectors) is the only thing that reaches the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tabml.operators.supervised import FittedModel

STORE_SCHEMA = (
    "model_id long, model_name string, version int, model_kind string, target string, "
    "feature_names array<string>, coef array<double>, mean array<double>, std array<double>, "
    "medians array<double>, saved_at timestamp"
)
KINDS = ("linear", "logistic")


def validate(models: DataFrame) -> DataFrame:
    """status, reason, can_impute and is_latest for every stored model row.

    malformed 'coef_length' when coef does not hold d+1 entries, else 'stats_length' when
    mean or std does not hold d entries, else 'bad_kind'; otherwise valid. can_impute when
    medians holds d entries. is_latest marks the valid row with the highest version per name.
    """
    d = F.size("feature_names")
    reason = (
        F.when(F.coalesce(F.size("coef"), F.lit(-1)) != d + 1, F.lit("coef_length"))
        .when(
            (F.coalesce(F.size("mean"), F.lit(-1)) != d) | (F.coalesce(F.size("std"), F.lit(-1)) != d),
            F.lit("stats_length"),
        )
        .when(~F.coalesce(F.col("model_kind").isin(*KINDS), F.lit(False)), F.lit("bad_kind"))
    )
    checked = models.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("malformed"))
    )
    checked = checked.withColumn(
        "can_impute", F.coalesce(F.col("medians").isNotNull() & (F.size("medians") == d), F.lit(False))
    )
    latest_first = Window.partitionBy("model_name", "status").orderBy(
        F.col("version").desc(), F.col("model_id").desc()
    )
    valid_rank = F.when(F.col("status") == "valid", F.row_number().over(latest_first))
    return checked.withColumn("is_latest", F.coalesce(valid_rank == 1, F.lit(False)))


def latest_valid(models: DataFrame, name: str, kind: str | None = None) -> DataFrame:
    """The valid row with the highest version for a model name (and kind, when given)."""
    rows = validate(models.filter(F.col("model_name") == name))
    rows = rows.filter(F.col("status") == "valid")
    if kind is not None:
        rows = rows.filter(F.col("model_kind") == kind)
    return rows.orderBy(F.col("version").desc(), F.col("model_id").desc()).limit(1)


def load_model(models: DataFrame, name: str, kind: str | None = None) -> tuple[int, FittedModel]:
    """(model_id, model) of the latest valid version; raises if none is valid."""
    row = latest_valid(models, name, kind).first()
    if row is None:
        raise LookupError(f"no valid stored model named {name!r}")
    return int(row["model_id"]), as_model(row)


def as_model(row: Row) -> FittedModel:
    """The model that a valid row of the store holds."""
    medians = row["medians"]
    return FittedModel(
        kind=row["model_kind"],
        target=row["target"],
        features=tuple(row["feature_names"]),
        coef=tuple(float(v) for v in row["coef"]),
        mean=tuple(float(v) for v in row["mean"]),
        std=tuple(float(v) for v in row["std"]),
        medians=tuple(float(v) for v in medians) if medians is not None and len(medians) == len(row["feature_names"]) else None,
    )


def rejected_versions(models: DataFrame, name: str) -> DataFrame:
    """Malformed versions of a model name, with the reason each was rejected."""
    return validate(models.filter(F.col("model_name") == name)).filter(F.col("status") == "malformed").select(
        "model_id", "model_name", "version", "reason"
    )


def new_model_id() -> int:
    return uuid.uuid4().int >> 65


def save_wide_model(spark: SparkSession, store_path: str, name: str, model: FittedModel, weights: DataFrame) -> int:
    """Store a logistic model whose categories have a weight for each value (column_name, value,
    weight). The weights are written first, in a folder of their own beside the store, so a model
    that can be seen is whole. Its kind keeps jobs that score by numbers alone from choosing it."""
    model_id = new_model_id()
    weights.write.parquet(f"{store_path}_weights/{model_id}")
    return save_model(spark, store_path, name, replace(model, kind="logistic_wide"), model_id=model_id)


def load_wide_model(spark: SparkSession, store_path: str, model_id: int) -> tuple[FittedModel, DataFrame]:
    """A model stored by `save_wide_model` and its table of weights."""
    row = read_store(spark, store_path).where(F.col("model_id") == model_id).first()
    if row is None or row["model_kind"] != "logistic_wide":
        raise LookupError(f"no stored wide model {model_id}")
    return as_model(row), spark.read.parquet(f"{store_path}_weights/{model_id}")


def save_model(spark: SparkSession, store_path: str, name: str, model: FittedModel, after_version: int = 0, model_id: int | None = None) -> int:
    """Append a model as the next version of its name, above `after_version`; returns the new
    model_id. Ids are random, so jobs that store models at the same time do not share one.

    The store is an append-only parquet folder; a version is written by one small job
    and becomes visible atomically with its file commit.
    """
    try:
        existing = spark.read.schema(STORE_SCHEMA).parquet(store_path)
        stats = existing.agg(
            F.max(F.when(F.col("model_name") == name, F.col("version"))).alias("max_version"),
        ).first()
        version = max(int(stats["max_version"] or 0), after_version) + 1
    except Exception as err:  # a store that does not exist yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        version = after_version + 1
    model_id = new_model_id() if model_id is None else model_id
    row = (
        model_id,
        name,
        version,
        model.kind,
        model.target,
        list(model.features),
        [float(v) for v in model.coef],
        [float(v) for v in model.mean],
        [float(v) for v in model.std],
        [float(v) for v in model.medians] if model.medians is not None else None,
        dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
    )
    spark.createDataFrame([row], STORE_SCHEMA).coalesce(1).write.mode("append").parquet(store_path)
    return model_id


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(store_path)
