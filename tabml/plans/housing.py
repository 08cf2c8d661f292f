"""Survey-block jobs: current state, profiling, exports, sampling, delivery checks, upserts
and geographic grouping."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.vectors import missing_to_null
from tabml.operators import clustering, neighbors, pca
from tabml.operators.clustering import nearest_centre
from tabml.operators.metrics import cluster_indices, one_row, purity_and_ari
from tabml.operators.preprocess import MedianImputer, StandardScaler
from tabml.operators.split import seeded_sample
from tabml.operators.stats import approx_medians
from tabml.session import cut_lineage, output_path
from tabml.sources.keyed_table import merge_rows
from tabml.sources.tables import current_blocks, read_table

PROFILE_FEATURES = (
    "longitude",
    "latitude",
    "housing_median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    "median_income",
)
SIX_FEATURES = ("housing_median_age", "total_rooms", "total_bedrooms", "population", "households", "median_income")


# DuckDB statement of the seeded block sample: current blocks ordered by the first 15 hex
# digits of md5('42:<block_id>'), the first 5000 kept.
SAMPLE_EXACT_SQL = """
WITH current_blocks AS (
    SELECT * FROM housing_blocks
    QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY ingested_at DESC) = 1
)
SELECT block_id, county_code, median_income, median_house_value, ingested_at
FROM current_blocks
ORDER BY ('0x' || substr(md5('42:' || CAST(block_id AS VARCHAR)), 1, 15))::BIGINT, block_id
LIMIT 5000
"""

# DuckDB statement of the per-county delivery checks.
DELIVERY_QUALITY_SQL = """
WITH distinct_rows AS (SELECT DISTINCT * FROM housing_blocks),
per_rows AS (SELECT county_code, count(*) AS n_rows FROM housing_blocks GROUP BY county_code),
per_distinct AS (
    SELECT county_code,
           count(*) AS n_distinct,
           count(DISTINCT block_id) AS blocks,
           count(DISTINCT (block_id, ingested_at)) AS versions,
           count(*) FILTER (WHERE ingested_at > surveyed_at + INTERVAL 30 DAY) AS late,
           count(*) FILTER (WHERE total_bedrooms IS NULL OR isnan(total_bedrooms)) AS bedrooms_missing,
           count(*) FILTER (WHERE ocean_proximity IS NULL OR ocean_proximity <> upper(trim(ocean_proximity)))
               AS proximity_nonstandard,
           count(*) FILTER (WHERE median_house_value >= 650001) AS value_capped
    FROM distinct_rows GROUP BY county_code
)
SELECT r.county_code,
       CAST(r.n_rows AS BIGINT) AS rows,
       CAST(d.blocks AS BIGINT) AS blocks,
       CAST(r.n_rows - d.n_distinct AS BIGINT) AS exact_repeats,
       CAST(d.versions - d.blocks AS BIGINT) AS corrections,
       CAST(d.late AS BIGINT) AS late,
       CAST(d.bedrooms_missing AS BIGINT) AS bedrooms_missing,
       CAST(d.proximity_nonstandard AS BIGINT) AS proximity_nonstandard,
       CAST(d.value_capped AS BIGINT) AS value_capped
FROM per_rows r JOIN per_distinct d USING (county_code)
"""

# DuckDB statement of the current-state table after merging every delivery.
CURRENT_BLOCKS_SQL = """
WITH normalised AS (
    SELECT block_id, county_code, longitude, latitude, housing_median_age, total_rooms,
           CASE WHEN isnan(total_bedrooms) THEN NULL ELSE total_bedrooms END AS total_bedrooms,
           population, households, median_income,
           upper(trim(ocean_proximity)) AS ocean_proximity,
           median_house_value, surveyed_at, ingested_at
    FROM housing_blocks
), versions AS (
    SELECT block_id, count(DISTINCT ingested_at) AS n_versions FROM normalised GROUP BY block_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY block_id ORDER BY ingested_at DESC) AS rn
    FROM normalised JOIN versions USING (block_id)
)
SELECT block_id, county_code, longitude, latitude, housing_median_age, total_rooms, total_bedrooms,
       population, households, median_income, ocean_proximity, median_house_value, surveyed_at,
       ingested_at, CAST(n_versions AS INTEGER) AS versions
FROM ranked WHERE rn = 1
"""


# DuckDB statement of the Manhattan neighbour join: current blocks surveyed in 2025 (UTC)
# against all other current blocks, the 5 nearest by |dlon| + |dlat|, ties to the lower id.
KNN_MANHATTAN_SQL = """
WITH current_blocks AS (
    SELECT block_id, longitude, latitude,
           surveyed_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
           AND surveyed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' AS in_2025
    FROM housing_blocks
    QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY ingested_at DESC) = 1
), pairs AS (
    SELECT q.block_id AS query_id, t.block_id AS neighbour_id,
           abs(q.longitude - t.longitude) + abs(q.latitude - t.latitude) AS distance
    FROM current_blocks q, current_blocks t
    WHERE q.in_2025 AND NOT t.in_2025
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id) AS rk FROM pairs
)
SELECT query_id, CAST(rk AS INTEGER) AS rank, neighbour_id, distance FROM ranked WHERE rk <= 5
"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric feature of the current blocks: present and missing counts, range, mean,
    sample deviation and Pearson correlation with the house value (NULL and NaN missing).

    Features are unpivoted so one grouped aggregate (partial aggregation map-side) serves
    all of them."""
    blocks = current_blocks(spark, data_dir, [*PROFILE_FEATURES, "median_house_value"])
    structs = [
        F.struct(F.lit(f).alias("feature"), missing_to_null(f).alias("v"), F.lit(i).alias("pos"))
        for i, f in enumerate(PROFILE_FEATURES)
    ]
    long = blocks.select(F.col("median_house_value").cast("double").alias("y"), F.inline(F.array(*structs)))
    prof = long.groupBy("feature", "pos").agg(
        F.count("v").alias("n_present"),
        F.count_if(F.col("v").isNull()).alias("n_missing"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.corr("v", "y").alias("target_corr"),
    )
    corr = F.col("target_corr")
    return prof.orderBy("pos").select(
        "feature",
        F.col("n_present").cast("long").alias("n_present"),
        F.col("n_missing").cast("long").alias("n_missing"),
        "min",
        "max",
        "mean",
        "stddev",
        F.when(F.isnan(corr), F.lit(None).cast("double")).otherwise(corr).alias("target_corr"),
    )


def approx_feature_medians(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of each numeric survey feature over current blocks, from a
    mergeable quantile sketch (rank error at most n / accuracy), with exact present counts."""
    blocks = current_blocks(spark, data_dir, SIX_FEATURES)
    return approx_medians(blocks, SIX_FEATURES, accuracy)


def features_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-filled, z-scored feature matrix of the current blocks, written as a CSV folder
    with a header line; the returned rows are the rows written."""
    blocks = current_blocks(spark, data_dir, SIX_FEATURES)
    imputer = MedianImputer.fit(blocks, SIX_FEATURES)
    filled = imputer.transform(blocks)
    scaler = StandardScaler.fit(filled, SIX_FEATURES)
    out = scaler.transform(filled).select("block_id", *SIX_FEATURES)
    target = output_path(spark, "features_csv")
    out.write.mode("overwrite").option("header", True).csv(target)
    schema = "block_id long, " + ", ".join(f"{f} double" for f in SIX_FEATURES)
    return spark.read.schema(schema).option("header", True).csv(target)


def sample_exact(spark: SparkSession, data_dir: str, m: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly min(m, n) distinct current blocks, each equally likely, repeatable for a seed:
    the first m by a seeded hash of block_id (a filter after locating the cut-off)."""
    blocks = current_blocks(spark, data_dir, ["county_code", "median_income", "median_house_value"])
    picked = seeded_sample(blocks, "block_id", m, seed)
    return picked.select("block_id", "county_code", "median_income", "median_house_value", "ingested_at")


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county over all delivered rows: rows, blocks, exact repeats, corrected
    re-deliveries, late arrivals, missing bedrooms, non-standard proximity and capped values.
    Rows failing validation are written to a quarantine table with their reason."""
    raw = read_table(spark, data_dir, "housing_blocks")
    distinct_rows = raw.distinct()
    late = F.col("ingested_at") > F.col("surveyed_at") + F.expr("INTERVAL 30 DAYS")
    bedrooms_missing = missing_to_null("total_bedrooms").isNull()
    op = F.col("ocean_proximity")
    nonstandard = op.isNull() | (op != F.upper(F.trim(op)))
    capped = F.col("median_house_value") >= 650001
    per_rows = raw.groupBy("county_code").agg(F.count("*").alias("rows"))
    per_distinct = distinct_rows.groupBy("county_code").agg(
        F.count("*").alias("distinct_rows"),
        F.count_distinct("block_id").alias("blocks"),
        F.count_distinct("block_id", "ingested_at").alias("versions"),
        F.count_if(late).alias("late"),
        F.count_if(bedrooms_missing).alias("bedrooms_missing"),
        F.count_if(nonstandard).alias("proximity_nonstandard"),
        F.count_if(capped).alias("value_capped"),
    )
    reason = (
        F.when(bedrooms_missing, F.lit("bedrooms_missing"))
        .when(nonstandard, F.lit("proximity_nonstandard"))
        .when(late, F.lit("late"))
        .when(capped, F.lit("value_capped"))
    )
    quarantine = distinct_rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    quarantine.write.mode("overwrite").parquet(output_path(spark, "housing_blocks_quarantine"))
    report = per_rows.join(per_distinct, "county_code")
    return report.select(
        "county_code",
        F.col("rows").cast("long").alias("rows"),
        F.col("blocks").cast("long").alias("blocks"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("exact_repeats"),
        (F.col("versions") - F.col("blocks")).cast("long").alias("corrections"),
        F.col("late").cast("long").alias("late"),
        F.col("bedrooms_missing").cast("long").alias("bedrooms_missing"),
        F.col("proximity_nonstandard").cast("long").alias("proximity_nonstandard"),
        F.col("value_capped").cast("long").alias("value_capped"),
    )


UPSERT_COLUMNS = (
    "block_id",
    "county_code",
    "longitude",
    "latitude",
    "housing_median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    "median_income",
    "ocean_proximity",
    "median_house_value",
    "surveyed_at",
    "ingested_at",
)


def _normalised_deliveries(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.upper(F.trim("ocean_proximity")).alias(c)
            if c == "ocean_proximity"
            else (missing_to_null(c).alias(c) if c == "total_bedrooms" else F.col(c))
            for c in UPSERT_COLUMNS
        ]
    )


def merge_block_deliveries(deliveries: DataFrame, table: str) -> DataFrame:
    """Merge deliveries into a persistent table and return the current row of every block.

    The table keeps one row per (block_id, ingested_at) ever delivered. A block's current row is
    its latest delivery, and `versions` counts its distinct delivery times. Merging the same
    deliveries again, or in any split into batches, gives the same table.
    """
    others = [c for c in UPSERT_COLUMNS if c not in ("block_id", "ingested_at")]

    def once_per_delivery(rows: DataFrame) -> DataFrame:
        return rows.groupBy("block_id", "ingested_at").agg(*[F.any_value(c).alias(c) for c in others]).select(*UPSERT_COLUMNS)

    log = merge_rows(table, _normalised_deliveries(deliveries), "block_id", once_per_delivery)
    latest = log.groupBy("block_id").agg(
        F.max_by(F.struct(*UPSERT_COLUMNS[1:]), F.col("ingested_at")).alias("r"), F.count("*").cast("int").alias("versions")
    )
    return latest.select("block_id", *[F.col(f"r.{c}").alias(c) for c in UPSERT_COLUMNS[1:]], "versions")


def housing_blocks_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw block deliveries into the persistent current-state table (one row per
    block, latest delivery wins, repeats ignored) and return the current table."""
    deliveries = read_table(spark, data_dir, "housing_blocks")
    # one current-state table per delivery source, so two sources never mix
    source = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return merge_block_deliveries(deliveries, output_path(spark, f"housing_blocks_merged-{source}"))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement between county and normalised ocean proximity as labelings of current
    blocks: purity and adjusted Rand index from the contingency table."""
    blocks = current_blocks(spark, data_dir, ["county_code", "ocean_proximity"]).filter(
        F.col("ocean_proximity").isNotNull()
    )
    r = purity_and_ari(blocks, F.upper(F.trim("ocean_proximity")), F.col("county_code"))
    return one_row(spark, {"n": int(r["n"]), "purity": r["purity"], "ari": r["ari"]})


def county_cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties as clusters of current blocks on longitude and latitude: inertia,
    Davies-Bouldin and Calinski-Harabasz indices with member-mean centroids."""
    blocks = current_blocks(spark, data_dir, ["county_code", "longitude", "latitude"])
    r = cluster_indices(blocks, "county_code", ["longitude", "latitude"])
    return one_row(
        spark,
        {
            "n_blocks": int(r["n"]),
            "n_clusters": int(r["k"]),
            "inertia": r["inertia"],
            "davies_bouldin": r["davies_bouldin"],
            "calinski_harabasz": r["calinski_harabasz"],
        },
    )


def kmeans_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every current block to the nearest county centre (mean longitude and latitude
    of the county's blocks, indexed by ascending county_code) by squared distance, ties to
    the lowest index."""
    blocks = current_blocks(spark, data_dir, ["county_code", "longitude", "latitude"])
    centres = blocks.groupBy("county_code").agg(F.avg("longitude").alias("lon"), F.avg("latitude").alias("lat"))
    rows = centres.orderBy("county_code").collect()
    codes = [r["county_code"] for r in rows]
    points = [[r["lon"], r["lat"]] for r in rows]
    idx, d2 = nearest_centre(["longitude", "latitude"], points)
    code_of = F.element_at(F.array(*[F.lit(c) for c in codes]), idx + 1)
    return blocks.select(
        "block_id", F.col("county_code").alias("own_county"), code_of.alias("nearest_county"), F.sqrt(d2).alias("distance")
    )


# ---------------------------------------------------------------- components and neighbours


def _filled_blocks(spark: SparkSession, data_dir: str, extra=()):
    from tabml.plans.regression import HOUSE_FEATURES

    blocks = current_blocks(spark, data_dir, [*HOUSE_FEATURES, *extra])
    imputer = MedianImputer.fit(blocks, HOUSE_FEATURES)
    return blocks, imputer.columns(), HOUSE_FEATURES


def pca_scores(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Scores of every current block on the first three principal components of its
    median-filled, centred features; written as CSV with header PC1..PC3."""
    blocks, cols, _ = _filled_blocks(spark, data_dir)
    model = pca.fit_pca(blocks, cols, k)
    scores = model.scores(cols)
    out = blocks.select("block_id", *[s.alias(f"pc{j + 1}") for j, s in enumerate(scores)])
    out.select(*[F.col(f"pc{j + 1}").alias(f"PC{j + 1}") for j in range(k)]).write.mode("overwrite").option(
        "header", True
    ).csv(output_path(spark, "block_pca_scores"))
    return out


def pca_loadings_report(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Loadings of the first k components of the current blocks' median-filled features,
    one row per component and feature; also written as CSV with one row per component."""
    blocks, cols, names = _filled_blocks(spark, data_dir)
    model = pca.fit_pca(blocks, cols, k)
    wide = spark.createDataFrame(
        [(j + 1, *[float(v) for v in model.components[j]]) for j in range(len(model.components))],
        ", ".join(["component int", *[f"{n} double" for n in names]]),
    )
    wide.coalesce(1).write.mode("overwrite").option("header", True).csv(output_path(spark, "block_pca_loadings"))
    return spark.createDataFrame(
        [(j + 1, names[i], float(model.components[j, i])) for j in range(len(model.components)) for i in range(len(names))],
        "component int, feature string, loading double",
    )


def pca_reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruction MSE and pooled R2 of the current blocks' features from the top k
    components, k = 1..8. What k components lose is the variance along the others, so the
    fitted eigenvalues give it without another pass over the rows."""
    blocks, cols, names = _filled_blocks(spark, data_dir)
    model = pca.fit_pca(blocks, cols)
    d = len(names)
    left = [(model.n - 1) * float(np.maximum(model.all_variances[k:], 0.0).sum()) for k in range(d + 1)]
    out = [(k, left[k] / (model.n * d), 1.0 - left[k] / left[0] if left[0] else 1.0) for k in range(1, d + 1)]
    return spark.createDataFrame(out, "k int, mse double, r2 double")


def pca_variance_ratio_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance of newer blocks (surveyed from 2023) explained by components fitted on
    older blocks: fitted variance over the newer blocks' total sample variance, per
    component, with the running sum."""
    from tabml.functions.timeutil import utc_instant

    blocks, cols, _ = _filled_blocks(spark, data_dir, ["surveyed_at"])
    older = blocks.filter(F.col("surveyed_at") < utc_instant(2023))
    newer = blocks.filter(F.col("surveyed_at") >= utc_instant(2023))
    model = pca.fit_pca(older, cols)
    total = pca.total_sample_variance(newer, cols)
    return spark.createDataFrame(
        [(c, v, r, cum) for c, v, r, cum in pca.explained_table(model, total)],
        "component int, fitted_variance double, ratio double, cumulative double",
    )


def _survey_split(spark: SparkSession, data_dir: str, extra=()):
    from tabml.functions.timeutil import utc_instant

    blocks = current_blocks(spark, data_dir, ["longitude", "latitude", "surveyed_at", *extra])
    in_2025 = (F.col("surveyed_at") >= utc_instant(2025)) & (F.col("surveyed_at") < utc_instant(2026))
    return blocks.filter(~in_2025), blocks.filter(in_2025)


def knn_join_manhattan(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each block surveyed in 2025, its k nearest earlier-surveyed blocks by Manhattan
    distance on longitude and latitude (ties to the lower block_id)."""
    train, query = _survey_split(spark, data_dir)
    nn = neighbors.knn_join(train, query, "block_id", "block_id", ["longitude", "latitude"], k, "manhattan")
    return nn.select("query_id", "rank", "neighbour_id", "distance")


def knn_regress(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """House value of blocks surveyed in 2025 as the inverse-distance weighted mean of
    their 5 nearest other blocks on standardised location, income and age."""
    feats = ("longitude", "latitude", "median_income", "housing_median_age")
    train, query = _survey_split(spark, data_dir, ["median_income", "housing_median_age", "median_house_value"])
    scaler = StandardScaler.fit(train, feats)
    cols = [scaler.column(j) for j in range(len(feats))]
    nn = neighbors.knn_join(train, query, "block_id", "block_id", cols, k, "euclidean", train_value=F.col("median_house_value"))
    est = neighbors.knn_regress(nn, weighted=True)
    return query.select(F.col("block_id").alias("query_id")).join(est, "query_id", "left").select(
        F.col("query_id").alias("block_id"), F.coalesce(F.col("estimate"), F.lit(0.0)).alias("estimate")
    )


def block_geo_kmeans(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 42) -> DataFrame:
    """Geographic k-means of current blocks on standardised longitude and latitude; one
    row per cluster with size, centroid and total inertia; each block's cluster is written."""
    blocks = current_blocks(spark, data_dir, ["longitude", "latitude"])
    scaler = StandardScaler.fit(blocks, ["longitude", "latitude"])
    z = cut_lineage(blocks.select("block_id", scaler.column(0).alias("zlon"), scaler.column(1).alias("zlat")))
    fits = clustering.kmeans_runs(z, "block_id", ["zlon", "zlat"], k, [seed])
    rows = []
    for fit in fits:
        cluster, _ = clustering.assign(z, ["zlon", "zlat"], fit.centres)
        z.select("block_id", cluster.alias("cluster")).write.mode("overwrite").parquet(output_path(spark, "block_geo_clusters"))
        rows = [(i, int(size), *map(float, centre), fit.inertia) for i, (size, centre) in enumerate(zip(fit.sizes, fit.centres)) if size]
    return spark.createDataFrame(
        rows,
        "cluster int, size long, centroid_lon double, centroid_lat double, inertia double",
    )
