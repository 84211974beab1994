"""Reports of the corpus operators over the tables of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.llm import (best_fit, credentials, languages, lexical_search, licences, mixing, near_copies, neighbours,
                           packing, quality, token_counts, token_files)
from boxwright.llm.common import stored
from boxwright.settings import checkpoint_root


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", *columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 1:2:3 mix of the sources takes from every document."""
    mixed = mixing.mix_sources(_documents(spark, folder, "source", "text"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.copies") * F.col("mix.size")).alias("taken"), "source", "mix.copies")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    # The counts are narrow, so they are kept instead of being taken twice.
    measured = stored(quality.measure(_documents(spark, folder, "lang", "text")).drop("text"), "quality")
    judged = quality.judge(measured, quality.language_references(measured))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document, with a digest of the strong ones."""
    spans = F.col("secrets.spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(rows: Column) -> Column:
        return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strong = F.filter(spans, lambda s: s["kind"].isin(*credentials.STRONG))
    return credentials.scan_secrets(_documents(spark, folder, "text")).select(
        "doc_id", *[count(kind) for kind in credentials.STRONG], F.sha2(joined(strong), 256).alias("base_sha256"),
        joined(spans).alias("spans"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies that every document belongs to."""
    return near_copies.group_near_copies(_documents(spark, folder, "text"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in the packed training sequences."""
    pieces = packing.pack_documents(_documents(spark, folder, "text"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    found = F.col("licences")
    return licences.scan_licences(_documents(spark, folder, "text")).select(
        "doc_id", found["n_words"].alias("n_words"), found["n_named"].alias("n_base"), found["first_word"].alias("first_word"),
        found["last_word"].alias("last_word"), F.array_join(found["named"], ",").alias("base_labels"),
        F.array_join(found["labels"], ",").alias("labels"), found["score"].alias("score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a model that never saw a fifth of them."""
    docs = _documents(spark, folder, "lang", "text").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    model = languages.learn(docs.where(~F.col("held_out")))
    return languages.identify(docs.drop("lang"), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it exceeds a 512-token window."""
    counted = token_counts.count_tokens(_documents(spark, folder, "text"), _tokenizer("byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          F.col("tokens").alias("n_tokens"), (F.col("tokens") > 512).alias("over_limit"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read the files back and describe each document in them."""
    target = token_files.new_folder(checkpoint_root(spark))
    files = token_files.write_token_files(_documents(spark, folder, "text"), target, _tokenizer("word_bpe_49k.json"))
    return token_files.read_documents(files, target)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return neighbours.nearest_vectors(vectors, F.col("vec_id") % 50 == 0)


def best_fit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in as few 1,024-token sequences as possible."""
    pieces = best_fit.pack_best_fit(_documents(spark, folder, "text"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that are lexically nearest to every benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return lexical_search.rank_documents(_documents(spark, folder, "text"), items)
