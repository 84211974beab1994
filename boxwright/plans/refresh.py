"""Incremental conversion after new annotation deliveries.

A snapshot says which files make up the converted dataset: parsed annotations
and final boxes in buckets of image stems, the split assignment, and one CSV
export per set.  A refresh finds the annotation files whose current version
differs from the one in the snapshot, whatever cut-offs led there.  It parses
these only, and writes anew only the buckets and sets that hold a changed image
or one that the split moved.  All other files stay and are named again by the
next snapshot.  Nothing is written over, so a stopped refresh leaves the last
snapshot as it was, and the next one starts from there.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.dataset import Dataset
from boxwright.plans.prepare import Conversion, final_boxes
from boxwright.sinks import exports as ex
from boxwright.sources.labels import current_label_files
from boxwright.sources.voc import parse_annotations

# Label bytes per bucket, and the fewest buckets.
BUCKET_BYTES = 64 << 20
LEAST_BUCKETS = 32


@dataclass
class Snapshot:
    """Files of one committed state, relative to the output folder."""

    version: int = -1
    until: str | None = None
    buckets: int = 0
    labels: dict[str, str] = field(default_factory=dict)
    boxes: dict[str, str] = field(default_factory=dict)
    exports: dict[str, str] = field(default_factory=dict)
    assignment: str | None = None


def latest_snapshot(out: str) -> Snapshot:
    """The newest committed snapshot, or an empty one."""
    folder = os.path.join(out, "snapshots")
    versions = [int(name[:-5]) for name in os.listdir(folder) if name.endswith(".json")] if os.path.isdir(folder) else []
    if not versions:
        return Snapshot()
    with open(os.path.join(folder, f"{max(versions)}.json"), encoding="utf-8") as file:
        return Snapshot(**json.load(file))


def _commit(snapshot: Snapshot, out: str) -> None:
    """Publish a snapshot; fails if another refresh has taken its version."""
    os.makedirs(os.path.join(out, "snapshots"), exist_ok=True)
    draft = os.path.join(out, "snapshots", uuid.uuid4().hex)
    with open(draft, "w", encoding="utf-8") as file:
        json.dump(asdict(snapshot), file)
    os.link(draft, os.path.join(out, "snapshots", f"{snapshot.version}.json"))
    os.remove(draft)


def deliveries_until(label_files: DataFrame, cutoff) -> DataFrame:
    return label_files if cutoff is None else label_files.where(F.col("modified_at") <= F.lit(cutoff))


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("stem"), F.lit(buckets)).cast("int")


def _read(spark: SparkSession, out: str, folders: dict[str, str], like: DataFrame) -> DataFrame:
    """The rows in the folders of some buckets."""
    paths = [os.path.join(out, folder) for folder in folders.values()]
    return spark.read.schema(like.schema).parquet(*paths) if paths else like.where("false")


def _write(df: DataFrame, out: str, folder: str, buckets: int, known: dict[str, str], touched: set[str]) -> dict[str, str]:
    """Write the rows of the touched buckets; returns the folders of all buckets."""
    target = os.path.join(out, folder)
    (df.withColumn("bucket", _bucket(buckets)).repartition("bucket").write.mode("errorifexists")
     .partitionBy("bucket").parquet(target))
    new = {name[len("bucket="):]: f"{folder}/{name}" for name in os.listdir(target) if name.startswith("bucket=")}
    return {bucket: path for bucket, path in known.items() if bucket not in touched} | new


def changed_files(known: DataFrame, current: DataFrame) -> DataFrame:
    """``path, stem, change`` for paths whose version differs from the known one.

    ``change`` is ``new`` when no path of the stem was known, ``removed`` for a
    path that an earlier cut-off does not have, else ``replaced``.
    """
    old = known.select(F.col("path").alias("old_path"), F.col("stem").alias("old_stem"), F.col("modified_at").alias("old_at"))
    differ = (current.select("path", "stem", "modified_at").join(old, F.col("path") == F.col("old_path"), "full")
              .where(~F.col("modified_at").eqNullSafe(F.col("old_at"))))
    stems = known.select(F.col("stem").alias("known_stem")).distinct()
    rows = differ.select(F.coalesce("path", "old_path").alias("path"), F.coalesce("stem", "old_stem").alias("stem"),
                         F.col("path").isNull().alias("gone"))
    return rows.join(stems, F.col("stem") == F.col("known_stem"), "left").select(
        "path", "stem", F.when(F.col("gone"), "removed").when(F.col("known_stem").isNull(), "new")
        .otherwise("replaced").alias("change"))


def advance(spark: SparkSession, root: str, out: str, until, params: Conversion = Conversion()) -> DataFrame:
    """Bring the newest snapshot to the deliveries up to ``until``; returns the changed files."""
    old, attempt = latest_snapshot(out), uuid.uuid4().hex
    label_files = Dataset(spark, root).tables.label_files
    if not old.buckets:
        size = label_files.agg(F.sum("length")).first()[0] or 0
        old.buckets = max(LEAST_BUCKETS, -(-size // BUCKET_BYTES))
    n = old.buckets
    current = current_label_files(deliveries_until(label_files, until))
    parsed = parse_annotations(current).drop("content")
    known = _read(spark, out, old.labels, parsed)
    changes_path = os.path.join(out, "changes", attempt)
    changed_files(known, current).write.parquet(changes_path)
    changes = spark.read.parquet(changes_path)

    def buckets_of(stems: DataFrame) -> set[str]:
        return {str(r[0]) for r in stems.select(_bucket(n)).distinct().collect()}

    touched = buckets_of(changes)
    kept = _read(spark, out, {b: p for b, p in old.labels.items() if b in touched}, parsed)
    fresh = parse_annotations(current.join(changes.select("path"), "path", "left_semi")).drop("content")
    labels = _write(kept.join(changes.select("path"), "path", "left_anti").unionByName(fresh), out, f"labels/{attempt}", n,
                    old.labels, touched)

    def dataset(buckets: set[str], assignments: dict) -> Dataset:
        """The dataset as its parsed annotations in some buckets show it."""
        folders = {b: p for b, p in labels.items() if b in buckets}
        part = Dataset(spark, root, params.image_ext, work=os.path.join(out, "work", attempt))
        part.parsed = _read(spark, out, folders, parsed)
        part.assignments = assignments
        return part

    ds = dataset(set(labels), {})
    assignment = ds.assignment(params.split).select("stem", "split", "pos")
    assignment.write.parquet(os.path.join(out, "assignment", attempt))
    places = assignment.select("stem", "split")
    before = spark.read.parquet(os.path.join(out, old.assignment)).select("stem", "split") if old.assignment else None
    moved = places if before is None else places.exceptAll(before).unionByName(before.exceptAll(places))
    affected = changes.select("stem").unionByName(moved.select("stem")).distinct()
    # Boxes follow from the annotations of the same bucket, so only touched buckets are read.
    touched = buckets_of(affected)
    boxes = _write(final_boxes(dataset(touched, ds.assignments), params), out, f"boxes/{attempt}", n, old.boxes, touched)

    # A set is exported anew when it has, or had, an affected image.
    names = ds.split_names(params.split)
    members = places if before is None else places.unionByName(before)
    stale = {r[0] for r in members.join(affected, "stem", "left_semi").select("split").distinct().collect()}
    stale = [s for s in names if s in stale or s not in old.exports]
    if stale:
        rows = ex.csv_rows(ds.surviving(params.class_map, params.threshold), assignment.where(F.col("split").isin(stale)))
        ex.write_csv(rows, os.path.join(out, "exports", attempt), stale)
    exports = {s: f"exports/{attempt}/{s}_labels.csv" if s in stale else old.exports[s] for s in names}
    _commit(Snapshot(old.version + 1, until and str(until), n, labels, boxes, exports, f"assignment/{attempt}"), out)
    return changes


def current_boxes(spark: SparkSession, out: str) -> DataFrame:
    """The final box table of the newest snapshot."""
    snapshot = latest_snapshot(out)
    return spark.read.parquet(*[os.path.join(out, folder) for folder in snapshot.boxes.values()])


def refresh(spark: SparkSession, root: str, out: str, t1: dt.datetime | None, t2: dt.datetime | None = None,
            params: Conversion = Conversion()) -> tuple[DataFrame, DataFrame]:
    """Bring the converted dataset in ``out`` to cut-off ``t2``; returns ``(changes, final boxes)``.

    A new folder is first filled with the deliveries up to ``t1``.  Otherwise
    the refresh starts from what the folder holds, and ``t1`` is not used.
    ``changes`` has one row per stem with a changed file.
    """
    if latest_snapshot(out).version < 0:
        advance(spark, root, out, t1, params)
    changes = advance(spark, root, out, t2, params)
    return changes.groupBy("stem").agg(F.min("change").alias("change")), current_boxes(spark, out)
