"""Turn raw documents into token ids for training a language model.

Each stage takes the documents that the one before it kept, and its result is written and read
again before the next, so a run that loses executors repeats one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.decontamination import contained_items
from tabml.llm.language_id import UNDETERMINED, fit_language_vectors, predict_language
from tabml.llm.line_templates import drop_recurring_lines
from tabml.llm.near_duplicates import near_duplicate_groups
from tabml.llm.piece_tokens import round_trip_pieces
from tabml.session import scratch_path


def keep_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in some language; those without a text or a letter go.

    So do texts unlike every language: those with less than half the score that 99 in 100
    labelled documents of about their length reach. Without labels nothing can be compared, and
    all texts with letters stay.
    """
    languages = fit_language_vectors(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    own = {c: f"own_{i}" for i, c in enumerate(docs.columns)}  # so that none can clash with the new columns
    marked = predict_language(docs.select(*[F.col(c).alias(name) for c, name in own.items()]), languages, own["text"])
    marked = marked.withColumn("size_class", F.floor(F.log2(F.length(own["text"]) + 1)))
    floors = marked.where(F.col("lang_pred") == F.col(own["lang"])).groupBy("size_class").agg((F.percentile_approx("score", 0.01) / 2).alias("floor"))
    marked = marked.where(F.col("lang_pred") != UNDETERMINED).join(F.broadcast(floors), "size_class", "left")
    return marked.where(F.col("score") >= F.coalesce("floor", F.lit(0))).select(*[F.col(name).alias(c) for c, name in own.items()])


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that recur across documents."""
    return drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one of lowest id."""
    kept = near_duplicate_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and as `text` what they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return round_trip_pieces(docs, model, carry=["doc_id", "lang", "source"]).withColumnRenamed("decoded", "text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_language),
    ("line deduplication", drop_boilerplate),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
