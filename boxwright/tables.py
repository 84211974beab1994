"""Input tables: explicit schemas and a loader for a folder of Parquet tables.

The annotation and image tables are binary-file listings of a delivery tree
(``labels/session=<s>/<stem>.xml``, ``images/session=<s>/<stem>.png``) with the
file content inlined.  The class catalog and the remapping rules are small,
fixed configuration tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LABEL_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("session", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.StringType()),
])

IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("session", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SPLIT_LINES = T.StructType([
    T.StructField("list_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

CLASS_CATALOG = T.StructType([
    T.StructField("class_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

ID_RULES = T.StructType([
    T.StructField("rule_set", T.StringType()),
    T.StructField("rule_pos", T.IntegerType()),
    T.StructField("new_id", T.IntegerType()),
    T.StructField("new_name", T.StringType()),
    T.StructField("old_ids", T.ArrayType(T.IntegerType())),
    T.StructField("id_base", T.IntegerType()),
])

SUBSTRING_RULES = T.StructType([
    T.StructField("rule_set", T.StringType()),
    T.StructField("rule_pos", T.IntegerType()),
    T.StructField("new_id", T.IntegerType()),
    T.StructField("new_name", T.StringType()),
    T.StructField("substring", T.StringType()),
    T.StructField("exclude", T.StringType()),
])

SCHEMAS = {
    "label_files": LABEL_FILES,
    "image_files": IMAGE_FILES,
    "split_lines": SPLIT_LINES,
    "class_catalog": CLASS_CATALOG,
    "id_rules": ID_RULES,
    "substring_rules": SUBSTRING_RULES,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the input tables of one dataset folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
