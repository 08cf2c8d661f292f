"""Global order without a single-task window.

A window with no partition key runs in one task, so ranks and running sums over whole
tables are built from ranges instead: rows are bucketed by contiguous key ranges (from
approximate quantiles, or from hash ranges when the key is a uniform hash), the small
table of per-bucket totals gives each bucket its offset, and only rows within one bucket
are sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket that a single task may sort.
BUCKET_ROWS = 1_000_000
# Rows at which the cut-off search stops refining and sorts what is left.
FINAL_SORT_ROWS = 200_000


def quantile_edges(df: DataFrame, col: str, n_buckets: int, accuracy: int = 10_000) -> list[float]:
    """Distinct approximate quantile edges that split a column into about n_buckets ranges."""
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    row = df.select(F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias("q")).first()
    edges = row["q"] if row and row["q"] is not None else []
    return sorted({float(e) for e in edges})


def range_bucket(df: DataFrame, col: str, edges: Sequence[float], out: str = "_bucket") -> DataFrame:
    """Add the index of the range holding a column's value (binary search on the JVM side)."""
    if not edges:
        return df.withColumn(out, F.lit(0))
    tmp = f"{out}_src"
    splits = [float("-inf"), *edges, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=f"{out}_d").transform(
        df.withColumn(tmp, F.col(col).cast("double"))
    )
    return bucketed.withColumn(out, F.col(f"{out}_d").cast("int")).drop(tmp, f"{out}_d")


def _lex_le(order_cols: Sequence[str], key: Sequence) -> Column:
    """Row's ordering key is at most the given key tuple (lexicographic)."""
    cond = None
    for i in range(len(order_cols) - 1, -1, -1):
        c = F.col(order_cols[i])
        here = c <= F.lit(key[i]) if i == len(order_cols) - 1 else (c < F.lit(key[i])) | (
            (c == F.lit(key[i])) & cond
        )
        cond = here
    return cond


def first_rows(df: DataFrame, order_cols: Sequence[str], m: int) -> Column:
    """Predicate selecting the first m rows of df ordered by order_cols (a unique key).

    The m-th key is located by narrowing to the range bucket that holds it, so only that
    bucket is ever sorted; the resulting split is a plain filter, with no shuffle of rows.
    """
    if m <= 0:
        return F.lit(False)
    lead = order_cols[0]
    part = df.select(*order_cols)
    remaining = m
    lo_hi: list[Column] = []
    while True:
        scoped = part.filter(F.lit(True) if not lo_hi else lo_hi[-1])
        n = scoped.count()
        if remaining > n:
            if lo_hi:
                raise RuntimeError(f"the rows changed between two reads: expected {remaining} in a key range that now has {n}")
            return F.lit(True)
        if n <= FINAL_SORT_ROWS:
            row = scoped.orderBy(*order_cols).offset(remaining - 1).limit(1).first()
            return _lex_le(order_cols, [row[c] for c in order_cols])
        edges = quantile_edges(scoped, lead, max(16, min(4096, n // (FINAL_SORT_ROWS // 4))))
        counts = {
            r["_bucket"]: r["count"]
            for r in range_bucket(scoped, lead, edges).groupBy("_bucket").count().collect()
        }
        before = 0
        for b in sorted(counts):
            if before + counts[b] >= remaining:
                remaining -= before
                lower = edges[b - 1] if b >= 1 else None
                upper = edges[b] if b < len(edges) else None
                cond = F.lit(True)
                lead_d = F.col(lead).cast("double")
                if lower is not None:
                    cond = cond & (lead_d >= F.lit(lower))
                if upper is not None:
                    cond = cond & (lead_d < F.lit(upper))
                if lo_hi:
                    cond = cond & lo_hi[-1]
                lo_hi.append(cond)
                break
            before += counts[b]
        if len(counts) == 1 and len(lo_hi) > 8:
            # the leading key is constant in this range: sort what is left
            row = part.filter(lo_hi[-1]).orderBy(*order_cols).offset(remaining - 1).limit(1).first()
            return _lex_le(order_cols, [row[c] for c in order_cols])


def prefix_sums(
    df: DataFrame,
    order_cols: Sequence[str],
    bucket: Column,
    values: dict[str, Column],
    group_cols: Sequence[str] = (),
    inclusive: bool = False,
) -> DataFrame:
    """Running sums of value columns in order_cols order, per group, without a global window.

    bucket must be non-decreasing in the order (a range index). Each output column
    `<name>` holds the sum of that value over rows strictly before the row (or up to and
    including it when inclusive), within the row's group.
    """
    group_cols = list(group_cols)
    keyed = df.withColumn("_pb", bucket)
    for name, v in values.items():
        keyed = keyed.withColumn(f"_pv_{name}", v)
    totals = keyed.groupBy(*group_cols, "_pb").agg(
        *[F.sum(f"_pv_{name}").alias(f"_pt_{name}") for name in values]
    )
    before = Window.partitionBy(*group_cols).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "_pb",
        *[F.coalesce(F.sum(f"_pt_{name}").over(before), F.lit(0)).alias(f"_po_{name}") for name in values],
    )
    joined = keyed.join(offsets, [*group_cols, "_pb"])
    frame_end = Window.currentRow if inclusive else -1
    within = (
        Window.partitionBy(*group_cols, "_pb")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    out = joined
    for name in values:
        out = out.withColumn(
            name, F.col(f"_po_{name}") + F.coalesce(F.sum(f"_pv_{name}").over(within), F.lit(0))
        )
    drop = ["_pb", *[f"_pv_{n}" for n in values], *[f"_po_{n}" for n in values]]
    return out.drop(*drop)


def n_buckets_for(n_rows: int) -> int:
    """Buckets so that each holds about BUCKET_ROWS rows."""
    return max(1, -(-n_rows // BUCKET_ROWS))
