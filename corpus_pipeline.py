"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept.  Between stages
the documents are written as Parquet, so a lost executor never repeats a
finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.llm.common import columns_of, stored
from boxwright.llm.credentials import redact, scan_secrets
from boxwright.llm.mixing import mix_sources
from boxwright.llm.near_copies import one_per_group
from boxwright.llm.packing import pack_documents
from boxwright.llm.quality import rate_quality


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return rate_quality(docs, out="_bw_quality").where("_bw_quality.kept").select(columns_of(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return one_per_group(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    clean = scan_secrets(docs, out="_bw_secrets").withColumn("text", redact(F.col("text"), F.col("_bw_secrets.spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(columns_of(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target shares."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("_bw_mix.copies")))
    return mix_sources(docs, out="_bw_mix").select(*columns_of(docs), copies.alias("_bw_copy")).drop("_bw_copy")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_prose),
    ("near copies", drop_near_copies),
    ("secrets", remove_secrets),
    ("source weights", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; returns its packed pieces.

    Null, empty and blank texts leave in the first stage.  Of repeated rows one
    stays.  Rows without an id or source take part.  Further columns are kept up
    to the packing, whatever their names.  An empty table gives an empty result.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
