"""The corpus pipeline: from raw documents to encoded training text.

Each stage takes what its predecessor kept, as a table that was written and read
again, and returns the columns of the documents; the last one adds the piece ids.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fluxguard.llm import jaccard_join, language_id, piece_lattice, positional_index, repeated_strings
from fluxguard.llm.columns import named
from fluxguard.llm.queries import default_model
from fluxguard.session import configure, fresh_path


# The columns that stages read. A stage sees all others under numbers, so their names cannot clash with its own.
READ = ("doc_id", "text", "lang", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _others_numbered(stage: Stage) -> Stage:
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        numbered = docs.toDF(*[c if c in READ else f"_column_{i}" for i, c in enumerate(docs.columns)])
        return named(stage(spark, numbered, tables_dir), docs.columns)

    return run_stage


@_others_numbered
def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a language that the model knows."""
    configure(spark)
    found = language_id.identify(docs, language_id.fit(docs))
    return found.where("not rejected").select(docs.columns)


@_others_numbered
def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate component, and one of equal rows of it."""
    configure(spark)
    kept = jaccard_join.near_duplicates(docs).where("component_id <=> doc_id").select("doc_id").distinct()
    first = W.partitionBy("doc_id").orderBy(F.col("text").isNull(), F.xxhash64("text"))
    chosen = docs.join(kept, docs.doc_id.eqNullSafe(kept.doc_id), "left_semi")
    named = chosen.where("doc_id is not null").withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n")
    return named.union(chosen.where("doc_id is null"))


@_others_numbered
def without_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long strings that occur more than once out of all texts."""
    configure(spark)
    keep = [c for c in docs.columns if c not in ("text", "n_chars")]
    left = repeated_strings.remove_repeats(docs, keep, with_text=True)
    return left.withColumns({"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}).select(docs.columns)


@_others_numbered
def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    configure(spark)
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    marked = docs.withColumn("_print", F.xxhash64("text"))
    found = positional_index.find_contamination(marked, items, ["doc_id", "_print"])
    dirty = found.where("contaminated").select(F.col("doc_id").alias("_id"), F.col("_print").alias("_same")).distinct()
    return marked.join(dirty, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_print") == F.col("_same")), "left_anti").select(docs.columns)


@_others_numbered
def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the piece ids of each text, after checking that they decode to it."""
    configure(spark)
    vocabulary = piece_lattice.load_vocabulary(default_model())
    decoded = piece_lattice.decode(piece_lattice.encode(docs, vocabulary), vocabulary)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.withColumn("ids", F.when(same, F.col("ids")).otherwise(F.raise_error(F.lit("piece ids do not decode to their text")))).drop("decoded")


STAGES = [
    ("language ID", known_languages),
    ("n-gram Jaccard join", one_of_near_duplicates),
    ("suffix-array dedup", without_repeated_text),
    ("benchmark decontamination", without_benchmarks),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; each stage's result is a table in the shared work folder."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
