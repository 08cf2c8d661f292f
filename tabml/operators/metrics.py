"""Evaluation metrics as aggregates: regression, binary classification, ranking, clustering.

Single-pass metrics take optional grouping columns and share one scan. Rank-based
metrics pre-aggregate rows by distinct score before any ordering, and order through
range buckets rather than one global window.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.operators.ordering import n_buckets_for, prefix_sums, quantile_edges, range_bucket

CLIP = 1e-15


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2_expr(sse: Column, sst: Column) -> Column:
    """1 - SSE/SST; for a constant truth 1 when every error is 0, else 0."""
    return F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        F.lit(1.0) - sse / sst
    )


def regression_metrics(
    df: DataFrame,
    y: Column | str,
    p: Column | str,
    group_cols: Sequence[str] = (),
    abs_tol: float | None = None,
    pct_tol: float | None = None,
    zero_tol: float = 1e-9,
    diagnostics: bool = False,
) -> DataFrame:
    """n, mse, rmse, r2 (about the group's mean truth), optional tolerance accuracies and
    diagnostics (sse, sst, mean/min/max of truth and prediction), per group."""
    base = df.select(*group_cols, _c(y).cast("double").alias("_y"), _c(p).cast("double").alias("_p"))
    err2 = (F.col("_y") - F.col("_p")) ** 2
    aggs = [
        F.count("*").alias("n"),
        F.sum(err2).alias("sse"),
        (F.var_pop("_y") * F.count("*")).alias("sst"),
    ]
    if abs_tol is not None:
        aggs.append(F.avg(F.when(F.abs(F.col("_y") - F.col("_p")) <= abs_tol, 1.0).otherwise(0.0)).alias("acc_abs"))
    if pct_tol is not None:
        bound = F.when(F.col("_y") == 0, F.lit(zero_tol)).otherwise(F.lit(pct_tol) * F.abs(F.col("_y")))
        aggs.append(F.avg(F.when(F.abs(F.col("_y") - F.col("_p")) <= bound, 1.0).otherwise(0.0)).alias("acc_pct"))
    if diagnostics:
        aggs += [
            F.avg("_y").alias("mean_y"),
            F.min("_y").alias("min_y"),
            F.max("_y").alias("max_y"),
            F.avg("_p").alias("mean_p"),
            F.min("_p").alias("min_p"),
            F.max("_p").alias("max_p"),
        ]
    out = base.groupBy(*group_cols).agg(*aggs) if group_cols else base.agg(*aggs)
    out = out.withColumn("mse", F.col("sse") / F.col("n"))
    out = out.withColumn("rmse", F.sqrt("mse")).withColumn("r2", r2_expr(F.col("sse"), F.col("sst")))
    return out


def confusion_counts(
    df: DataFrame, y: Column | str, p: Column | str, threshold: float = 0.5, group_cols: Sequence[str] = ()
) -> DataFrame:
    """tn, fp, fn, tp with both truth and prediction binarised by value >= threshold
    (a missing value counts as class 0)."""
    t = F.coalesce(_c(y) >= threshold, F.lit(False))
    q = F.coalesce(_c(p) >= threshold, F.lit(False))
    aggs = [
        F.count_if(~t & ~q).alias("tn"),
        F.count_if(~t & q).alias("fp"),
        F.count_if(t & ~q).alias("fn"),
        F.count_if(t & q).alias("tp"),
    ]
    return df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)


def with_classification_rates(counts: DataFrame) -> DataFrame:
    """accuracy, precision, recall, f1 from tn/fp/fn/tp columns; 0 where undefined."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    return counts.withColumns(
        {
            "accuracy": F.when(n > 0, (tp + tn) / n).otherwise(F.lit(0.0)),
            "precision": F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0)),
            "recall": F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0)),
            "f1": F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).otherwise(F.lit(0.0)),
        }
    )


def log_loss_expr(y: Column | str, p: Column | str) -> Column:
    """Per-row binary cross-entropy with p clipped to [1e-15, 1 - 1e-15]."""
    q = F.least(F.greatest(_c(p).cast("double"), F.lit(CLIP)), F.lit(1.0 - CLIP))
    yy = _c(y).cast("double")
    return -(yy * F.log(q) + (F.lit(1.0) - yy) * F.log(F.lit(1.0) - q))


def _score_table(df: DataFrame, score: Column | str, positive: Column, group_cols: Sequence[str]) -> DataFrame:
    """Distinct (group, score) with positive and negative counts."""
    return df.groupBy(*group_cols, _c(score).cast("double").alias("score")).agg(
        F.count_if(positive).cast("long").alias("pos"), F.count_if(~positive).cast("long").alias("neg")
    )


def _bucketed(table: DataFrame) -> tuple[DataFrame, Column]:
    n = table.count()
    edges = quantile_edges(table, "score", n_buckets_for(n)) if n_buckets_for(n) > 1 else []
    return range_bucket(table, "score", edges, "_rb"), F.col("_rb")


def roc_auc(df: DataFrame, score: Column | str, label: Column | str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve with tied scores given their average rank, per group.

    auc = (sum of positive ranks - n+(n+ + 1)/2) / (n+ n-); 0 when a class is absent.
    Positive means label == 1.
    """
    positive = F.coalesce(_c(label) == 1, F.lit(False))
    table, bucket = _bucketed(_score_table(df, score, positive, group_cols))
    ranked = prefix_sums(table, ["score"], bucket, {"before": F.col("pos") + F.col("neg")}, group_cols)
    avg_rank = F.col("before") + (F.col("pos") + F.col("neg") + 1) / 2.0
    agg = ranked.groupBy(*group_cols).agg(
        F.sum(F.col("pos") * avg_rank).alias("rank_sum"),
        F.sum("pos").cast("long").alias("n_pos"),
        F.sum("neg").cast("long").alias("n_neg"),
    )
    npos, nneg = F.col("n_pos").cast("double"), F.col("n_neg").cast("double")
    auc = F.when((npos > 0) & (nneg > 0), (F.col("rank_sum") - npos * (npos + 1) / 2.0) / (npos * nneg)).otherwise(
        F.lit(0.0)
    )
    return agg.select(*group_cols, "n_pos", "n_neg", auc.alias("auc"))


def roc_auc_ordinal(df: DataFrame, score: str, label: str, key: str) -> float:
    """Area under the ROC curve if equal scores are ranked one after another by key instead of
    sharing a rank. It depends on the order of ties, so it serves comparisons with programs that
    rank so. Positive means label == 1; 0 when a class is absent."""
    rows = df.select(F.col(score).cast("double").alias("score"), F.col(key).alias("key"), F.coalesce(F.col(label) == 1, F.lit(False)).alias("positive"))
    bucketed, bucket = _bucketed(rows)
    ranked = prefix_sums(bucketed, ["score", "key"], bucket, {"rank": F.lit(1)}, inclusive=True)
    row = ranked.agg(F.sum(F.when(F.col("positive"), F.col("rank"))).alias("ranks"), F.count_if("positive").alias("pos"), F.count_if(~F.col("positive")).alias("neg")).first()
    pos, neg = row["pos"], row["neg"]
    return (row["ranks"] - pos * (pos + 1) / 2) / (pos * neg) if pos and neg else 0.0


def roc_curve(df: DataFrame, score: Column | str, label: Column | str) -> DataFrame:
    """tp, fp, tpr, fpr at each distinct score threshold (positive when score >= threshold),
    plus the +infinity threshold where nothing is positive."""
    positive = F.coalesce(_c(label) == 1, F.lit(False))
    table, bucket = _bucketed(_score_table(df, score, positive, []))
    totals = table.agg(F.sum("pos").alias("tp_all"), F.sum("neg").alias("fp_all")).first()
    n_pos, n_neg = int(totals["tp_all"] or 0), int(totals["fp_all"] or 0)
    ranked = prefix_sums(
        table, ["score"], bucket, {"pos_before": F.col("pos"), "neg_before": F.col("neg")}
    )
    curve = ranked.select(
        F.col("score").alias("threshold"),
        (F.lit(n_pos) - F.col("pos_before")).cast("long").alias("tp"),
        (F.lit(n_neg) - F.col("neg_before")).cast("long").alias("fp"),
    )
    top = df.sparkSession.createDataFrame([(float("inf"), 0, 0)], "threshold double, tp long, fp long")
    curve = curve.unionByName(top)
    return curve.select(
        "threshold",
        "tp",
        "fp",
        (F.col("tp") / F.lit(n_pos) if n_pos else F.lit(None).cast("double")).alias("tpr"),
        (F.col("fp") / F.lit(n_neg) if n_neg else F.lit(None).cast("double")).alias("fpr"),
    )


def classification_report(
    df: DataFrame,
    label: Column | str,
    prob: Column | str,
    threshold: float = 0.5,
    group_cols: Sequence[str] = (),
    with_auc: bool = True,
    with_log_loss: bool = True,
) -> DataFrame:
    """Confusion counts, rates, ROC AUC (average ranks) and log loss, per group."""
    t = F.coalesce(_c(label) >= threshold, F.lit(False))
    q = F.coalesce(_c(prob) >= threshold, F.lit(False))
    aggs = [
        F.count_if(~t & ~q).alias("tn"),
        F.count_if(~t & q).alias("fp"),
        F.count_if(t & ~q).alias("fn"),
        F.count_if(t & q).alias("tp"),
    ]
    if with_log_loss:
        aggs.append(F.avg(log_loss_expr(label, prob)).alias("log_loss"))
    if group_cols:
        out = with_classification_rates(df.groupBy(*group_cols).agg(*aggs))
        if with_auc:
            auc = roc_auc(df, prob, label, group_cols).select(*group_cols, F.col("auc").alias("roc_auc"))
            out = out.join(auc, list(group_cols))
        return out
    row = with_classification_rates(df.agg(*aggs)).first().asDict()
    if with_auc:
        row["roc_auc"] = float(roc_auc(df, prob, label).first()["auc"])
    return one_row(df.sparkSession, row)


def one_row(spark, values: dict) -> DataFrame:
    """A one-row DataFrame from driver-side scalars (ints as long, floats as double)."""
    fields = []
    for k, v in values.items():
        if isinstance(v, bool):
            t = "boolean"
        elif isinstance(v, int):
            t = "long"
        elif isinstance(v, str):
            t = "string"
        elif v is None and k in ("n_test", "n_train", "n"):
            t = "long"
        else:
            t = "double"
        fields.append(f"`{k}` {t}")
    cast = [None if v is None else (float(v) if isinstance(v, (float, np.floating)) else v) for v in values.values()]
    return spark.createDataFrame([tuple(cast)], ", ".join(fields))


# ---------------------------------------------------------------- clustering


def contingency(df: DataFrame, truth: Column | str, pred: Column | str) -> DataFrame:
    return df.groupBy(_c(truth).alias("truth"), _c(pred).alias("pred")).agg(F.count("*").alias("n_ij"))


def _pairs(col: str) -> Column:
    x = F.col(col).cast("double")
    return x * (x - 1) / 2.0


def purity_and_ari(df: DataFrame, truth: Column | str, pred: Column | str) -> dict:
    """n, purity (sum of each cluster's largest class count over n) and the pair-counting
    adjusted Rand index (0 when its denominator is below 1e-12).

    Only the contingency table (clusters x classes) is grouped further."""
    table = contingency(df, truth, pred).cache()
    cells = table.agg(F.sum("n_ij").alias("n"), F.sum(_pairs("n_ij")).alias("index")).first()
    per_pred = table.groupBy("pred").agg(F.sum("n_ij").alias("a"), F.max("n_ij").alias("top"))
    preds = per_pred.agg(F.sum(_pairs("a")).alias("sum_a"), F.sum("top").alias("top_sum")).first()
    truths = table.groupBy("truth").agg(F.sum("n_ij").alias("b")).agg(F.sum(_pairs("b")).alias("sum_b")).first()
    table.unpersist()
    n = int(cells["n"] or 0)
    if n == 0:
        return {"n": 0, "purity": None, "ari": None}
    pairs = n * (n - 1) / 2.0
    sum_a, sum_b, index = float(preds["sum_a"]), float(truths["sum_b"]), float(cells["index"])
    expected = sum_a * sum_b / pairs if pairs > 0 else 0.0
    denom = (sum_a + sum_b) / 2.0 - expected
    ari = 0.0 if abs(denom) < 1e-12 else (index - expected) / denom
    return {"n": n, "purity": float(preds["top_sum"]) / n, "ari": ari}


def cluster_summary(df: DataFrame, cluster: str, features: Sequence[str]) -> DataFrame:
    """Per cluster: size and mean of each feature (one hash aggregate)."""
    return df.groupBy(cluster).agg(
        F.count("*").alias("size"), *[F.avg(f).alias(f"m{j}") for j, f in enumerate(features)]
    )


def cluster_indices(
    df: DataFrame, cluster: str, features: Sequence[str], centroids: dict | None = None
) -> dict:
    """Inertia, Davies-Bouldin and Calinski-Harabasz for labelled rows.

    Centroids default to member means. Per-cluster statistics come from one grouped
    aggregate; the k x k comparison of centroids runs on the k-row result.
    """
    summary = cluster_summary(df, cluster, features).collect()
    if centroids is None:
        centroids = {r[cluster]: np.array([r[f"m{j}"] for j in range(len(features))], dtype=float) for r in summary}
    sizes = {r[cluster]: int(r["size"]) for r in summary}
    keys = sorted(sizes)
    spark = df.sparkSession
    cent_df = spark.createDataFrame(
        [(k, [float(v) for v in centroids[k]]) for k in keys], f"{cluster} {_sql_type(df, cluster)}, _c array<double>"
    )
    d2 = None
    for j, f in enumerate(features):
        term = (F.col(f) - F.col("_c")[j]) ** 2
        d2 = term if d2 is None else d2 + term
    joined = df.join(F.broadcast(cent_df), cluster)
    per = joined.groupBy(cluster).agg(F.sum(d2).alias("w"), F.avg(F.sqrt(d2)).alias("s")).collect()
    w_by = {r[cluster]: float(r["w"]) for r in per}
    s_by = {r[cluster]: float(r["s"]) for r in per}
    inertia = float(sum(w_by.values()))
    n = sum(sizes.values())
    k = len(keys)
    result = {"n": n, "k": k, "inertia": inertia, "davies_bouldin": None, "calinski_harabasz": None}
    if k > 1:
        total = 0.0
        for a in keys:
            worst = 0.0
            for b in keys:
                if a == b:
                    continue
                dist = float(np.linalg.norm(centroids[a] - centroids[b]))
                if dist > 0:
                    worst = max(worst, (s_by[a] + s_by[b]) / dist)
            total += worst
        result["davies_bouldin"] = total / k
    if k > 1 and n > k and inertia > 0:
        overall = sum(sizes[c] * _member_mean(summary, cluster, c, len(features)) for c in keys) / n
        between = sum(sizes[c] * float(np.sum((centroids[c] - overall) ** 2)) for c in keys)
        result["calinski_harabasz"] = (between / (k - 1)) / (inertia / (n - k))
    return result


def _member_mean(summary, cluster, key, d) -> np.ndarray:
    for r in summary:
        if r[cluster] == key:
            return np.array([r[f"m{j}"] for j in range(d)], dtype=float)
    raise KeyError(key)


def _sql_type(df: DataFrame, col: str) -> str:
    return df.schema[col].dataType.simpleString()
