"""Country-indicator jobs: auto-encoded clustering and reduction, reconstruction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators import clustering, pca
from tabml.operators.encoding import collect_vocabularies, vocabulary
from tabml.operators.metrics import cluster_indices
from tabml.operators.preprocess import MedianImputer
from tabml.session import output_path
from tabml.sources.tables import read_table

NUMERIC = ("child_mort", "exports", "health", "imports", "income", "inflation", "life_expec", "total_fer", "gdpp")


def _encoded(spark: SparkSession, data_dir: str):
    """Country one-hot block (values ordered by name) followed by the numeric columns with
    the median filling gaps, in table order. Returns (rows, feature columns, names)."""
    countries = read_table(spark, data_dir, "country_indicators")
    imputer = MedianImputer.fit(countries, NUMERIC)
    vocab = collect_vocabularies(vocabulary(countries, ["country"], "country", order="value"), ["country"])["country"]
    indicators = [F.when(F.col("country") == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in vocab]
    features = [*indicators, *imputer.columns()]
    names = [*[f"country__{v}" for v in vocab], *NUMERIC]
    rows = countries.select("country", *[c.alias(f"f{i}") for i, c in enumerate(features)])
    return rows, [f"f{i}" for i in range(len(features))], names


def country_kmeans_report(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 42) -> DataFrame:
    """Unscaled k-means (k = 2) of auto-encoded country indicators; per country its cluster,
    with inertia, silhouette, Davies-Bouldin and Calinski-Harabasz repeated on every row."""
    rows, cols, _ = _encoded(spark, data_dir)
    rows = rows.cache()
    start = [x for _, x in clustering.kmeans_plus_plus(rows, "country", cols, k, seed)]
    centres, _ = clustering.lloyd(rows, cols, start, key="country", seed=seed)
    idx, _ = clustering.assign(rows, cols, centres)
    labelled = rows.withColumn("cluster", idx.cast("int")).cache()
    quality = cluster_indices(labelled, "cluster", cols, {i: centres[i] for i in range(len(centres))})
    sil = clustering.silhouette(labelled.withColumn("_id", F.xxhash64("country")), "_id", F.col("cluster"), cols)
    out = labelled.select(
        "country",
        "cluster",
        F.lit(quality["inertia"]).cast("double").alias("inertia"),
        F.lit(sil["silhouette"]).cast("double").alias("silhouette"),
        F.lit(quality["davies_bouldin"]).cast("double").alias("davies_bouldin"),
        F.lit(quality["calinski_harabasz"]).cast("double").alias("calinski_harabasz"),
    )
    return out


def country_pca_export(spark: SparkSession, data_dir: str, threshold: float = 0.95) -> DataFrame:
    """Components of the auto-encoded, centred (unscaled) indicators keeping the smallest k
    that reaches the variance threshold; scores PC1..PCk per country and loadings (one row
    per component, one column per feature) are written as CSV."""
    rows, cols, names = _encoded(spark, data_dir)
    model = pca.fit_pca(rows, [F.col(c) for c in cols])
    k = pca.select_k(model, threshold)
    model = model.truncate(k)
    scores = rows.select("country", *[s.alias(f"PC{j + 1}") for j, s in enumerate(model.scores([F.col(c) for c in cols]))])
    scores.write.mode("overwrite").option("header", True).csv(output_path(spark, "country_pca_scores"))
    loadings = spark.createDataFrame(
        [(f"PC{j + 1}", *[float(v) for v in model.components[j]]) for j in range(k)],
        ", ".join(["Component string", *[f"`{n}` double" for n in names]]),
    )
    loadings.coalesce(1).write.mode("overwrite").option("header", True).csv(output_path(spark, "country_pca_loadings"))
    table = pca.explained_table(model)
    return spark.createDataFrame(
        table, "component int, explained_variance double, explained_variance_ratio double, cumulative_variance double"
    )


def pca_inverse(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Each country's nine indicators reconstructed from its first two component scores."""
    countries = read_table(spark, data_dir, "country_indicators")
    imputer = MedianImputer.fit(countries, NUMERIC)
    cols = imputer.columns()
    model = pca.fit_pca(countries, cols, k)
    return countries.select("country", F.array(*model.reconstruction(cols)).alias("reconstructed"))
