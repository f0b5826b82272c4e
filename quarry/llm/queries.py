"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontaminate import find_benchmark_passages
from quarry.llm.html_text import extract_main_text
from quarry.llm.license_scan import scan_licenses
from quarry.llm.near_duplicates import group_near_duplicates
from quarry.llm.packing import pack_documents
from quarry.llm.quality_classifier import held_out, score_quality, train
from quarry.llm.quality_rules import apply_quality_rules
from quarry.llm.repeated_passages import remove_repeated_passages
from quarry.llm.sharding import assign_shards
from quarry.llm.tables import read_table
from quarry.llm.token_alignment import summarize_alignment
from quarry.llm.token_grammar import read_token_file, write_token_file
from quarry.llm.tokens import default_tokenizer
from quarry.llm.whitening import whiten
from quarry.session import delete_on_exit, scratch_path

GOOD = 0.3  # least score of a document that counts as good


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document under limits that adapt to language and source."""
    return apply_quality_rules(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and how closely it matches."""
    return find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifier score of every document, with the fifth that training never saw marked."""
    docs = read_table(spark, tables_dir, "documents")
    scores = score_quality(docs, train(docs, read_table(spark, tables_dir, "labels")))
    predicted = (F.col("score") >= GOOD).cast("int")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read_table(spark, tables_dir, "documents"))


def token_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as a compressed token file, read it back, and digest each document's ids."""
    path = scratch_path(spark, "token-file")
    write_token_file(read_table(spark, tables_dir, "documents"), path, default_tokenizer())
    delete_on_exit(spark, path)
    return read_token_file(spark.read.parquet(path)).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a digest of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of every embedding along the eight leading components, one row for each."""
    rows = whiten(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    rows = rows.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "found"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        "found.whitened",
        "found.explained",
        "identity_error",
    )


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document recurs elsewhere, with a digest of what remains."""
    rest = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def tokenizer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer correspond in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return summarize_alignment(docs, default_tokenizer(), default_tokenizer("piece_bpe_32k.model"))
