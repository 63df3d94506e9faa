"""The operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxguard.llm import (collocations, curve_search, html_text, jaccard_join, language_id, line_quality, packing, piece_lattice, positional_index,
                           repeated_strings, spelling, url_rules, warc_zst)
from fluxguard.llm.sampling import held_out
from fluxguard.session import configure

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def default_model() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats 13-word passages of benchmark items, and which items."""
    found = positional_index.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), ["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur elsewhere."""
    return repeated_strings.remove_repeats(_table(spark, tables_dir, "documents"), ["doc_id"])


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of each document, on five-word shingles at Jaccard 0.75."""
    return jaccard_join.near_duplicates(_table(spark, tables_dir, "documents"))


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of each document, and whether decoding them gives the text again."""
    vocabulary = piece_lattice.load_vocabulary(default_model())
    encoded = piece_lattice.encode(_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary)
    decoded = piece_lattice.decode(encoded, vocabulary)
    return decoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("exact"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model that has not seen the held-out third."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = language_id.identify(docs.select("doc_id", "text"), language_id.fit(docs))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.apply_rules(_table(spark, tables_dir, "pages"), rules, ["page_id"])


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return curve_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    pages = _table(spark, tables_dir, "pages")
    return html_text.main_texts(pages, html_text.fit(pages), ["page_id", "url"])


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of all pages as read back from their archives."""
    return warc_zst.archive(_table(spark, tables_dir, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document, by a model that has not seen the held-out third."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    field = line_quality.fit(docs, _table(spark, tables_dir, "labels"))
    return line_quality.judge(docs, field, ["doc_id"]).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents grouped by their most frequent spelling; one occurrence in 31 loses a letter first."""
    words = spelling.count_words(_table(spark, tables_dir, "documents"), slip=31)
    return spelling.group_variants(words)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of each document lie in training sequences of 2048 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        packed = packing.pack(_table(spark, tables_dir, "documents"), f.read())
    return packed.select("doc_id", "piece", "start", "length", packing.ids_checksum("ids").alias("ids_crc32"), "sequence_id", "offset")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))
