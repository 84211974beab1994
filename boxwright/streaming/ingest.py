"""Streaming ingest of annotation deliveries into a current-version table.

Deliveries are read with Structured Streaming.  Each micro-batch is reduced
to one candidate row per path (newest ``modified_at``, set of delivery
times) and upserted into a persistent table:

* the table is split into hash buckets of ``path``; a batch rewrites only
  the buckets it touches (copy-on-write), as a new version folder;
* a manifest (bucket -> version) is written last, with an atomic rename, and
  is the commit: readers only ever see complete versions;
* versions are named after the micro-batch id, so a batch that is replayed
  after a failure rewrites exactly the same folders and manifest.

A newer delivery replaces the current row; a late delivery with an older
``modified_at`` only adds to the set of seen versions.  Exact repeats count
once.  The stream's checkpoint (offsets and commits) lets a restarted query
resume without losing or double-counting a batch.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.sources.labels import label_stem
from boxwright.tables import LABEL_FILES

DEFAULT_BUCKETS = 64
TABLE_COLUMNS = ["path", "session", "modified_at", "length", "content", "times"]


def _bucket(n: int):
    return F.pmod(F.xxhash64("path"), F.lit(n)).cast("int")


def _manifest_dir(table: str) -> str:
    return os.path.join(table, "_manifest")


def latest_manifest(table: str, before: int | None = None) -> tuple[int, dict[int, int]]:
    """``(batch_id, {bucket: version})`` of the newest committed manifest."""
    folder = _manifest_dir(table)
    if not os.path.isdir(folder):
        return -1, {}
    ids = sorted(int(f[:-5]) for f in os.listdir(folder) if f.endswith(".json"))
    if before is not None:
        ids = [i for i in ids if i < before]
    if not ids:
        return -1, {}
    with open(os.path.join(folder, f"{ids[-1]}.json"), encoding="utf-8") as fh:
        doc = json.load(fh)
    return ids[-1], {int(k): v for k, v in doc["buckets"].items()}


def _paths(table: str, buckets: dict[int, int]) -> list[str]:
    return [os.path.join(table, f"v={v}", f"b={b}") for b, v in sorted(buckets.items())]


def _empty(spark: SparkSession) -> DataFrame:
    schema = ("path string, session string, modified_at timestamp, length bigint, content string, "
              "times array<timestamp>")
    return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The committed current-version table (raw layout, with delivery times)."""
    _, buckets = latest_manifest(table)
    paths = _paths(table, buckets)
    if not paths:
        return _empty(spark)
    return spark.read.parquet(*paths).select(*TABLE_COLUMNS)


def current_files(spark: SparkSession, table: str) -> DataFrame:
    """``path, stem, session, modified_at, length, content, versions`` of the table."""
    t = read_table(spark, table)
    return t.select("path", label_stem(F.col("path")).alias("stem"), "session", "modified_at", "length", "content",
                    F.size("times").cast("int").alias("versions"))


def reduce_deliveries(batch: DataFrame) -> DataFrame:
    """One candidate row per path: the newest delivery and the set of delivery times."""
    newest = F.max_by(F.struct("modified_at", "session", "length", "content"), "modified_at")
    agg = batch.groupBy("path").agg(newest.alias("n"), F.collect_set("modified_at").alias("times"))
    return agg.select("path", "n.session", "n.modified_at", "n.length", "n.content", "times")


def upsert(table: str, n_buckets: int = DEFAULT_BUCKETS):
    """``foreachBatch`` function merging a micro-batch into the table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = reduce_deliveries(batch).withColumn("b", _bucket(n_buckets))
        touched = [r["b"] for r in incoming.select("b").distinct().collect()]
        if not touched:
            return
        _, buckets = latest_manifest(table, before=batch_id)
        old_paths = _paths(table, {b: v for b, v in buckets.items() if b in touched})
        if old_paths:
            old = spark.read.parquet(*old_paths).select(*TABLE_COLUMNS).withColumn("b", _bucket(n_buckets))
        else:
            old = _empty(spark).withColumn("b", _bucket(n_buckets))
        o, i = old.alias("o"), incoming.alias("i")
        take_new = F.col("o.path").isNull() | (F.col("i.modified_at") > F.col("o.modified_at"))
        merged = o.join(i, ["path", "b"], "full").select(
            "path", "b",
            *[F.when(F.col("i.path").isNotNull() & take_new, F.col(f"i.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
              for c in ("session", "modified_at", "length", "content")],
            F.array_union(F.coalesce(F.col("o.times"), F.array().cast("array<timestamp>")),
                          F.coalesce(F.col("i.times"), F.array().cast("array<timestamp>"))).alias("times"))
        merged.write.mode("overwrite").partitionBy("b").parquet(os.path.join(table, f"v={batch_id}"))
        new_buckets = dict(buckets)
        for b in touched:
            new_buckets[int(b)] = batch_id
        folder = _manifest_dir(table)
        os.makedirs(folder, exist_ok=True)
        tmp = os.path.join(folder, f".{batch_id}.json.tmp")
        with open(tmp, "w", encoding="utf-8") as fh:
            json.dump({"batch_id": batch_id, "buckets": {str(k): v for k, v in new_buckets.items()}}, fh)
        os.replace(tmp, os.path.join(folder, f"{batch_id}.json"))

    return merge


def ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
           max_files_per_trigger: int | None = None, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Run the ingest stream over everything available, then return the current files.

    ``source`` is the delivery table: one Parquet file, or a folder to which
    deliveries add part files.  Running it again later picks up only new files.
    """
    reader = spark.readStream.schema(LABEL_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Given as a pattern, because a plain stream path must be a folder.
    folder, name = os.path.split(source.rstrip("/"))
    stream = reader.parquet(f"{folder}/{{{name}}}")
    query = (stream.writeStream.foreachBatch(upsert(table, n_buckets))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_files(spark, table)
