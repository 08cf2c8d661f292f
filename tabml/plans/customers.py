"""Bank-customer and ad-user jobs: encodings, exact-size splits and neighbour classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.timeutil import utc_instant
from tabml.operators import neighbors
from tabml.operators.encoding import collect_vocabularies, one_hot_block, vocabulary
from tabml.operators.metrics import confusion_counts, with_classification_rates
from tabml.operators.preprocess import prepare_supervised, prepared_columns
from tabml.operators.split import split_assignments as assign_split
from tabml.session import output_path
from tabml.sources.tables import read_table

CHURN_KNN_FEATURES = ("credit_score", "age", "tenure", "balance", "num_products", "is_active", "estimated_salary")
BANK_NUMERIC = ("credit_score", "age", "tenure", "balance", "num_products", "has_card", "is_active", "estimated_salary")


# DuckDB statement of what split_assignments returns: seeded order by the first 15 hex
# digits of md5('42:<customer_id>'), the first floor(0.2n + 0.5) rows (within 1..n-1)
# form the test side, and positions count within each side.
SPLIT_ASSIGNMENTS_SQL = """
WITH hashed AS (
    SELECT customer_id,
           ('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 15))::BIGINT AS h
    FROM bank_customers
), ranked AS (
    SELECT customer_id,
           row_number() OVER (ORDER BY h, customer_id) - 1 AS rk,
           greatest(1, least(count(*) OVER () - 1, CAST(floor(count(*) OVER () * 0.2 + 0.5) AS BIGINT))) AS m
    FROM hashed
)
SELECT customer_id,
       CASE WHEN rk < m THEN 'test' ELSE 'train' END AS split,
       CAST(CASE WHEN rk < m THEN rk ELSE rk - m END AS BIGINT) AS position
FROM ranked
"""

# DuckDB statement of the geography and gender vocabularies: distinct stored values,
# indexed in order of the lowest customer_id holding them.
ONE_HOT_VOCABULARY_SQL = """
WITH pairs AS (
    SELECT 'geography' AS column_name, geography AS value, customer_id FROM bank_customers
    UNION ALL
    SELECT 'gender', gender, customer_id FROM bank_customers
), distinct_values AS (
    SELECT column_name, value, min(customer_id) AS first_key, count(*) AS n_rows
    FROM pairs WHERE value IS NOT NULL GROUP BY column_name, value
)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY first_key, value) - 1 AS INTEGER) AS idx,
       column_name || '__' || value AS feature_name,
       CAST(n_rows AS BIGINT) AS n_rows
FROM distinct_values
"""


def split_assignments(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Every bank customer assigned to train or test with exact sizes by a seeded shuffle,
    with its position within its side."""
    customers = read_table(spark, data_dir, "bank_customers").select("customer_id")
    return assign_split(customers, "customer_id", seed, test_size)


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabularies of geography and gender: stored values in order of the lowest
    customer_id holding them, with feature names and row counts."""
    customers = read_table(spark, data_dir, "bank_customers")
    vocab = vocabulary(customers, ["geography", "gender"], "customer_id", order="first")
    return vocab.select(
        "column_name", "value", "idx", "feature_name", F.col("n_rows").cast("long").alias("n_rows")
    )


def one_hot_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geography block then gender block per customer (first-appearance vocabularies);
    feature names are written in vector order."""
    customers = read_table(spark, data_dir, "bank_customers")
    cols = ["geography", "gender"]
    vocabs = collect_vocabularies(vocabulary(customers, cols, "customer_id", order="first"), cols)
    names = [f"{c}__{v}" for c in cols for v in vocabs[c]]
    spark.createDataFrame([(i, n) for i, n in enumerate(names)], "position int, feature_name string").coalesce(1).write.mode(
        "overwrite"
    ).parquet(output_path(spark, "bank_one_hot_feature_names"))
    blocks = [one_hot_block(F.col(c), vocabs[c]) for c in cols if vocabs[c]]
    return customers.select("customer_id", F.concat(*blocks).alias("features"))


def one_hot_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad users' gender one-hot encoded with a vocabulary fitted on users who signed up
    before 2024: one row per user and vocabulary value; unseen or missing values give
    zeros everywhere."""
    users = read_table(spark, data_dir, "ad_campaign_users")
    fit_rows = users.filter(F.col("signed_up_at") < utc_instant(2024))
    vocab = collect_vocabularies(vocabulary(fit_rows, ["gender"], "user_id", order="first"), ["gender"])["gender"]
    entries = [
        F.struct(
            F.lit(f"gender__{v}").alias("feature_name"),
            F.lit(i).alias("idx"),
            F.when(F.col("gender") == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)).alias("indicator"),
        )
        for i, v in enumerate(vocab)
    ]
    if not entries:
        return spark.createDataFrame([], "user_id long, feature_name string, idx int, indicator double")
    return users.select("user_id", F.inline(F.array(*entries)))


def preprocess_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route columns by type in one projection: numeric columns z-scored over all rows (a
    missing credit score becomes 0 after scaling); geography and gender trimmed, upper-cased
    and one-hot encoded in ascending value order; label exited."""
    customers = read_table(spark, data_dir, "bank_customers")
    stats = customers.agg(
        *[F.avg(c).alias(f"m_{c}") for c in BANK_NUMERIC], *[F.stddev_pop(c).alias(f"s_{c}") for c in BANK_NUMERIC]
    ).first()
    numeric = []
    for c in BANK_NUMERIC:
        s = stats[f"s_{c}"] or 0.0
        s = 1.0 if s == 0 else s
        numeric.append(F.coalesce((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(s), F.lit(0.0)))
    text = {c: F.upper(F.trim(F.col(c))) for c in ("geography", "gender")}
    normalised = customers.select(*[t.alias(c) for c, t in text.items()], "customer_id")
    vocabs = collect_vocabularies(vocabulary(normalised, list(text), "customer_id", order="value"), list(text))
    blocks = [one_hot_block(text[c], vocabs[c]) for c in text if vocabs[c]]
    return customers.select(
        "customer_id", F.concat(F.array(*numeric), *blocks).alias("features"), F.col("exited").cast("int").alias("label")
    )


def _churn_neighbours(spark: SparkSession, data_dir: str, k: int, metric: str = "euclidean"):
    customers = read_table(spark, data_dir, "bank_customers")
    in_2025 = (F.col("snapshot_at") >= utc_instant(2025)) & (F.col("snapshot_at") < utc_instant(2026))
    train, query = customers.filter(~in_2025), customers.filter(in_2025)
    imputer, scaler = prepare_supervised(train, CHURN_KNN_FEATURES)
    feats = prepared_columns(imputer, scaler)
    nn = neighbors.knn_join(train, query, "customer_id", "customer_id", feats, k, metric, train_value=F.col("exited"))
    return query, nn


def _binary_decision(nn: DataFrame, weighted: bool) -> DataFrame:
    w = neighbors.inverse_distance(F.col("distance")) if weighted else F.lit(1.0)
    agg = nn.groupBy("query_id").agg(
        F.sum(F.when(F.col("value") == 1, w).otherwise(F.lit(0.0))).alias("w1"), F.sum(w).alias("w")
    )
    return agg.select(
        "query_id",
        (F.col("w1") >= F.col("w") - F.col("w1")).cast("int").alias("predicted"),
        (F.col("w1") / F.col("w")).alias("score_one"),
    )


def knn_classify_weighted(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Churn of customers in the 2025 snapshot from their 7 nearest earlier customers,
    votes weighted by inverse distance; a tie goes to 1."""
    _, nn = _churn_neighbours(spark, data_dir, k)
    return _binary_decision(nn, True).select(F.col("query_id").alias("customer_id"), "predicted", "score_one")


GRID_K = (1, 3, 5, 7, 9, 11, 15, 21)


def knn_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-neighbour churn classifiers over k, distance and weighting on the fixed
    split. One neighbour search per distance at the largest k serves every smaller k."""
    results = []
    kmax = max(GRID_K)
    for metric in ("euclidean", "manhattan"):
        query, nn = _churn_neighbours(spark, data_dir, kmax, metric)
        nn = nn.cache()
        truth = query.select(F.col("customer_id").alias("query_id"), F.col("exited").alias("y"))
        for k in GRID_K:
            for weighting in ("uniform", "distance"):
                pred = _binary_decision(nn.filter(F.col("rank") <= k), weighting == "distance")
                scored = truth.join(pred, "query_id")
                row = with_classification_rates(confusion_counts(scored, "y", "predicted")).first()
                results.append((k, metric, weighting, row["accuracy"], row["precision"], row["recall"], row["f1"]))
        nn.unpersist()
    order = {"euclidean": 0, "manhattan": 1, "uniform": 0, "distance": 1}
    best = min(results, key=lambda r: (-r[6], r[0], order[r[1]], order[r[2]]))
    rows = [(*r, r is best) for r in results]
    return spark.createDataFrame(
        rows,
        "k int, distance string, weighting string, accuracy double, precision double, recall double, f1 double, is_best boolean",
    )
