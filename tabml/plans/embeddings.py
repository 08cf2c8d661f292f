"""Jobs over the shared embedding vectors: clustering agreement and neighbour labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators import clustering, neighbors
from tabml.operators.metrics import one_row, purity_and_ari
from tabml.session import output_path
from tabml.sources.tables import read_table


def _vectors(spark: SparkSession, data_dir: str):
    emb = read_table(spark, data_dir, "embeddings")
    width = emb.select(F.max(F.size("embedding")).alias("d")).first()["d"] or 0
    cols = [F.col("embedding")[j].cast("double") for j in range(width)]
    return emb, cols


def embedding_kmeans_agreement(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """k-means (k = 10) of the embeddings, then purity and adjusted Rand index of the
    clusters against the labels; the assignment (vec_id, cluster) is written. Vectors with a missing
    component have no cluster and are not counted."""
    emb, cols = _vectors(spark, data_dir)
    names = [f"e{j}" for j in range(len(cols))]
    data = emb.select("vec_id", "label", *[c.alias(n) for c, n in zip(cols, names)]).cache()
    start = [x for _, x in clustering.kmeans_plus_plus(data, "vec_id", names, k, seed)]
    centres, _ = clustering.lloyd(data, names, start, key="vec_id", seed=seed)
    idx, d2 = clustering.assign(data, names, centres)
    labelled = data.select("vec_id", "label", idx.cast("int").alias("cluster"), d2.alias("d2")).cache()
    labelled.select("vec_id", "cluster").write.mode("overwrite").parquet(output_path(spark, "embedding_clusters"))
    inertia = float(labelled.agg(F.sum("d2")).first()[0] or 0.0)
    agreement = purity_and_ari(labelled.where("cluster IS NOT NULL"), F.col("label"), F.col("cluster"))
    labelled.unpersist()
    data.unpersist()
    return one_row(spark, {"n": int(agreement["n"]), "inertia": inertia, "purity": agreement["purity"], "ari": agreement["ari"]})


def embedding_knn_label_agreement(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each embedding its 5 nearest other embeddings (Euclidean, ties to the lower
    vec_id): the nearest id and distance, and the share of the 5 sharing its label."""
    emb, cols = _vectors(spark, data_dir)
    nn = neighbors.knn_join(emb, emb, "vec_id", "vec_id", cols, k, "euclidean", train_value=F.col("label"), exclude_self=True)
    own = emb.select(F.col("vec_id").alias("query_id"), F.col("label").alias("own"))
    joined = nn.join(own, "query_id")
    agg = joined.groupBy("query_id").agg(
        F.min_by("neighbour_id", "rank").alias("nearest_id"),
        F.min_by("distance", "rank").alias("nearest_distance"),
        F.sum(F.when(F.col("value") == F.col("own"), 1.0).otherwise(0.0)).alias("same"),
    )
    # a row without a vector has no neighbours but keeps its row
    every = emb.select(F.col("vec_id").alias("query_id")).join(agg, "query_id", "left")
    return every.select(
        F.col("query_id").alias("vec_id"),
        "nearest_id",
        "nearest_distance",
        (F.coalesce(F.col("same"), F.lit(0.0)) / F.lit(float(k))).alias("same_label_share"),
    )
