"""Dataset exports: CSV, COCO, YOLO, split lists, label maps and reports.

All lines of all files are rendered and written by tasks (``write_named_files``,
``stage_lines`` and ``assemble``); the driver adds only headers and envelopes.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import shutil
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.sinks.files import (Lines, assemble, check_rel_path, stage_lines, write_named_files,
                                   write_ordered_text)

CSV_COLUMNS = ["filename", "width", "height", "class", "xmin", "ymin", "xmax", "ymax"]


def _staging(out: str, name: str) -> str:
    """A staging folder of this run only (the writer removes it when done)."""
    return os.path.join(out, f"_parts-{name}-{uuid.uuid4().hex}")


def paths_per_set(out: str, split_names: Sequence[str], ending: str) -> dict[str, str]:
    """Output path of every set; set names that would leave the folder are refused."""
    return {s: os.path.join(out, check_rel_path(s + ending)) for s in split_names}


def _csv_line(columns: Sequence[str]):
    return F.to_csv(F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in columns]),
                    {"escape": '"', "quoteAll": "false"})


# --- CSV -------------------------------------------------------------------

def csv_rows(surviving: DataFrame, assignment: DataFrame) -> DataFrame:
    """The eight CSV columns per surviving box and set it is in."""
    return (surviving.join(assignment.select("stem", "split", "pos"), "stem")
            .select("split", "filename", "width", "height", F.col("class_id").alias("class"),
                    "xmin", "ymin", "xmax", "ymax", "pos", "obj_pos"))


def write_csv(rows: DataFrame, out: str, split_names: Sequence[str]) -> None:
    """``<out>/<set>_labels.csv`` per set with the standard header."""
    write_ordered_text(rows.withColumn("_line", _csv_line(CSV_COLUMNS)), "split", "_line", ["pos", "obj_pos"],
                       _staging(out, "csv"), paths_per_set(out, split_names, "_labels.csv"), ",".join(CSV_COLUMNS) + "\n")


def read_csv_export(spark, out: str, split: str) -> DataFrame:
    schema = "filename string, width int, height int, class int, xmin int, ymin int, xmax int, ymax int"
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(
        os.path.join(out, f"{split}_labels.csv"))


# --- split lists -------------------------------------------------------------

def split_list_lines(assignment: DataFrame) -> DataFrame:
    """``(split, line_no, text)``: ``Set=<split>`` then the stems in position order."""
    from boxwright.operators.ranking import rank_within
    stems = rank_within(assignment.select("split", "stem", "pos"), ["split"], ["pos", "stem"],
                        [F.floor(F.col("pos") / 4096)], out="rank")
    body = stems.select("split", (F.col("rank") + 1).alias("line_no"), F.col("stem").alias("text"))
    heads = assignment.select("split").distinct().select(
        "split", F.lit(1).cast("long").alias("line_no"), F.concat(F.lit("Set="), F.col("split")).alias("text"))
    return heads.unionByName(body)


def write_split_lists(lines: DataFrame, out: str, split_names: Sequence[str]) -> None:
    """``<out>/<set>_file_list.txt`` per set."""
    write_ordered_text(lines, "split", "text", ["line_no"], _staging(out, "lists"),
                       paths_per_set(out, split_names, "_file_list.txt"))


# --- label map -----------------------------------------------------------------

def write_label_map(categories: DataFrame, mapping: DataFrame, audit: DataFrame, out: str,
                    remapped: bool = False) -> None:
    """``label_map.json`` (1-based final ids), ``label_id_mapping.json`` and the
    included and excluded class lists."""
    pair = F.concat(F.lit('"'), F.col("old_id").cast("string"), F.lit('": '), F.col("new_id").cast("string"))
    listed = F.concat(F.col("source_id").cast("string"), F.lit("\t: "), F.col("original_name"))
    classes = categories.select(F.lit("classes").alias("key"), F.col("id").cast("long").alias("at"),
                                F.concat(F.to_json(F.struct("id", "name")), F.lit(",")).alias("line"))
    lines = (classes.unionByName(mapping.select(F.lit("ids").alias("key"), F.col("old_id").cast("long").alias("at"),
                                                F.concat(pair, F.lit(",")).alias("line")))
             .unionByName(audit.select(F.when(F.col("included"), "included").otherwise("excluded").alias("key"),
                                       F.col("source_id").cast("long").alias("at"), listed.alias("line"))))
    staging = _staging(out, "label_map")
    stage_lines(lines, "key", "line", ["at", "line"], staging)
    note = "# Class ids below are those from before remapping.\n" if remapped else ""
    comma = len(",\n")
    assemble(categories.sparkSession, {os.path.join(out, name): pieces for name, pieces in {
        "label_map.json": ['{"classes": [\n', Lines(staging, "classes", comma), "\n]}\n"],
        "label_id_mapping.json": ['{"old_id_to_new_id": {\n', Lines(staging, "ids", comma), "\n}}\n"],
        "included_classes.txt": [note, Lines(staging, "included")],
        "excluded_classes.txt": [note, Lines(staging, "excluded")]}.items()})
    shutil.rmtree(staging)


def read_label_map(spark, path: str, id_base: int = 1) -> DataFrame:
    """Read a label map JSON; ids are shifted to 1-based when ``id_base`` is 0."""
    doc = spark.read.option("multiLine", True).schema("classes array<struct<id:int,name:string>>").json(path)
    return doc.select(F.explode("classes").alias("c")).select(
        (F.col("c.id") + (1 - id_base)).alias("id"), F.col("c.name").alias("name"))


def label_map_pbtxt(categories: DataFrame) -> DataFrame:
    """One row: the text label map, one ``item`` block per class in id order."""
    items = F.sort_array(F.collect_list(F.struct("id", "name")))
    text = F.array_join(F.transform(items, lambda c: F.concat(
        F.lit("item {\n  id: "), c["id"].cast("string"), F.lit("\n  name: '"), c["name"], F.lit("'\n}\n\n"))), "")
    return categories.agg(F.concat(F.coalesce(text, F.lit("")), F.lit("\n")).alias("content"))


# --- YOLO ------------------------------------------------------------------------

def yolo_label_files(assignment: DataFrame, lines: DataFrame) -> DataFrame:
    """One label file per assigned image: its lines in object order, each ending
    with a newline; empty for an image without in-bounds boxes."""
    per_stem = lines.groupBy("stem").agg(F.sort_array(F.collect_list(F.struct("obj_pos", "line"))).alias("l"))
    text = F.array_join(F.transform("l", lambda x: F.concat(x["line"], F.lit("\n"))), "")
    rows = assignment.select("split", "stem", "pos").join(per_stem, "stem", "left")
    return rows.select("split", "stem", "pos",
                       F.concat(F.col("split"), F.lit("/"), F.col("stem"), F.lit(".txt")).alias("rel_path"),
                       F.coalesce(text, F.lit("")).alias("content"),
                       F.when(F.col("l").isNull(), F.lit(0)).otherwise(F.size("l")).cast("int").alias("n_lines"))


def write_yolo(label_files: DataFrame, paths: DataFrame, class_names: DataFrame, out: str,
               split_names: Sequence[str], name: str = "dataset", prefix: str = "data") -> None:
    """Label files, ``<set>.txt`` image lists, ``<name>.names`` and ``<name>.data``."""
    if not 1 <= len(split_names) <= 2:
        raise ValueError("a YOLO export takes one or two sets")
    write_named_files(label_files.select("rel_path", "content"), out)
    names = class_names.select("class_id", "class_name")
    n, highest, distinct = names.agg(F.count("class_id"), F.max("class_id"), F.count_distinct("class_id")).first()
    if n != distinct or n != (highest or 0):
        raise ValueError("YOLO export needs dense class ids 1..K; enable compaction")
    # The names file is one more list; no set can have this key.
    lines = (paths.join(label_files.select("split", "stem", "pos"), ["split", "stem"])
             .select(F.concat(F.lit("set "), F.col("split")).alias("key"), F.col("pos").cast("long").alias("at"),
                     F.col("list_entry").alias("line"))
             .unionByName(names.select(F.lit("names").alias("key"), F.col("class_id").cast("long").alias("at"),
                                       F.col("class_name").alias("line"))))
    staging = _staging(out, "yolo_lists")
    stage_lines(lines, "key", "line", ["at", "line"], staging)
    sets = f"train = {prefix}/{split_names[0]}.txt\n"
    if len(split_names) == 2:
        sets += f"valid = {prefix}/{split_names[1]}.txt\n"
    documents = {path: [Lines(staging, f"set {s}")] for s, path in paths_per_set(out, split_names, ".txt").items()}
    documents[os.path.join(out, f"{name}.names")] = [Lines(staging, "names", len("\n"))]
    documents[os.path.join(out, f"{name}.data")] = [
        f"classes = {n}\n{sets}names = {prefix}/{name}.names\nbackup = backup/{name}"]
    assemble(label_files.sparkSession, documents)
    shutil.rmtree(staging)


def write_yolo_rejects(counts: DataFrame, out: str) -> None:
    """``<out>/bounds_rejects``: boxes left out of the label files, by set and failing field."""
    counts.coalesce(1).write.mode("errorifexists").csv(os.path.join(out, "bounds_rejects"), header=True)


# --- COCO ------------------------------------------------------------------------

DEFAULT_INFO = {"description": "Object detection dataset", "url": "", "version": "1.0",
                "year": 2018, "contributor": "", "date_created": None}
DEFAULT_LICENSES = [{"id": 1, "name": "unspecified", "url": ""}]


def write_coco(images: DataFrame, annotations: DataFrame, categories: DataFrame, out: str,
               split_names: Sequence[str], info: dict | None = None, licenses: list | None = None) -> None:
    """``<out>/annotations/instances_<set>.json`` per set, records in id order."""
    info = dict(DEFAULT_INFO if info is None else info)
    if info.get("date_created") is None:
        info["date_created"] = _dt.date.today().strftime("%Y/%m/%d")
    licenses = DEFAULT_LICENSES if licenses is None else licenses

    def records(df: DataFrame, kind, *fields: str) -> DataFrame:
        return df.select(kind.alias("key"), F.col("id").cast("long").alias("at"),
                         F.to_json(F.struct(*fields)).alias("line"))

    lines = (records(images, F.concat(F.lit("images "), F.col("split")), "license", "file_name", "height", "width", "id")
             .unionByName(records(annotations, F.concat(F.lit("annotations "), F.col("split")), "segmentation", "area",
                                  "iscrowd", "image_id", "bbox", "category_id", "id"))
             .unionByName(records(categories, F.lit("categories"), "id", "name", "supercategory")))
    staging = _staging(out, "coco")
    stage_lines(lines, "key", "line", ["at"], staging, after=",")
    comma = len(",\n")
    head = "{" + f'"info": {json.dumps(info)},\n"licenses": {json.dumps(licenses)},\n"images": [\n'
    files = paths_per_set(os.path.join(out, "annotations"), [f"instances_{s}" for s in split_names], ".json")
    assemble(images.sparkSession, {path: [
        head, Lines(staging, f"images {s}", comma), '\n],\n"annotations": [\n', Lines(staging, f"annotations {s}", comma),
        '\n],\n"categories": [\n', Lines(staging, "categories", comma), "\n]}\n"]
        for s, path in zip(split_names, files.values())})
    shutil.rmtree(staging)


def verify_coco(spark, path: str) -> DataFrame:
    """Reload a COCO document; map category ids to contiguous indices, background at 0."""
    doc = spark.read.option("multiLine", True).schema(
        "categories array<struct<id:int,name:string,supercategory:string>>").json(path)
    cats = doc.select(F.posexplode(F.sort_array("categories")).alias("p", "c")).select(
        (F.col("p") + 1).cast("int").alias("idx"), F.col("c.id").alias("category_id"), F.col("c.name").alias("name"))
    background = doc.select(F.lit(0).alias("idx"), F.lit(None).cast("int").alias("category_id"),
                            F.lit("__background__").alias("name"))
    return background.unionByName(cats)


# --- reports -------------------------------------------------------------------

GENERAL_HEADER = {"images": "images", "avg_width": "avg. width", "min_width": "min. width", "max_width": "max. width",
                  "avg_height": "avg. height", "min_height": "min. height", "max_height": "max. height"}


def write_reports(out: str, wide: DataFrame, wide_splits: Sequence[str], general: DataFrame,
                  class_stats: DataFrame, channel_stats: DataFrame | None) -> DataFrame:
    """Write class distribution, general and class statistics per set (and
    ``full``), and image statistics; returns ``report, rows`` of each file."""
    from boxwright.operators.stats import CLASS_STATS_COLUMNS

    distribution = {"class_id": "class id", "class": "class", "n_total": "#bbox"}
    for s in wide_splits:
        distribution |= {f"n_{s}": f"#bbox in {s}", f"fraction_{s}": f"fraction {s} [%]",
                         f"delta_{s}": f"target delta {s} [%]"}

    def lines(df: DataFrame, report, at: str, columns: Sequence[str]) -> DataFrame:
        return df.select(report.alias("report"), F.col(at).cast("long").alias("at"), _csv_line(columns).alias("line"))

    def per_set(name: str):
        return F.concat(F.col("split"), F.lit(name))

    rows = (lines(wide, F.lit("class_distribution"), "class_id", list(distribution))
            .unionByName(lines(general, per_set("_general_stats"), "images", list(GENERAL_HEADER)))
            .unionByName(lines(class_stats, per_set("_class_stats"), "class_id", CLASS_STATS_COLUMNS)))
    staging = _staging(out, "reports")
    stage_lines(rows, "report", "line", ["at", "line"], staging)
    # The staged lines tell which reports there are, so nothing is computed again.
    written = {"class_distribution": 0} | dict(
        wide.sparkSession.read.text(staging).groupBy(F.col("_key").cast("string")).count().collect())

    def header(report: str) -> Sequence[str]:
        if report == "class_distribution":
            return list(distribution.values())
        return list(GENERAL_HEADER.values()) if report.endswith("_general_stats") else CLASS_STATS_COLUMNS

    documents = {os.path.join(out, check_rel_path(f"{report}.csv")): [_header(header(report)), Lines(staging, report)]
                 for report in written}
    stats = {r["channel"]: r for r in channel_stats.collect()} if channel_stats is not None else {}
    if stats:
        documents[os.path.join(out, "image_stats.txt")] = ["".join(
            f"{name} = [{', '.join(str(stats[c][name]) for c in 'rgb')}]\n" for name in ("mean", "std"))]
        written["image_stats"] = len(stats)
    assemble(wide.sparkSession, documents)
    shutil.rmtree(staging)
    return wide.sparkSession.createDataFrame(sorted(written.items()), "report string, rows long")


def _header(names: Sequence[str]) -> str:
    """A CSV header line; names with commas or quotes are quoted."""
    return ",".join('"' + n.replace('"', '""') + '"' if set(n) & set(',"\n') else n for n in names) + "\n"


# Reference SQL (DuckDB dialect) for the text label map of the default class map.
LABEL_MAP_PBTXT_SQL = """
SELECT string_agg('item {' || chr(10) || '  id: ' || CAST(class_id + 1 AS VARCHAR) || chr(10)
                  || '  name: ''' || name || '''' || chr(10) || '}' || chr(10) || chr(10), '' ORDER BY class_id)
       || chr(10) AS content
FROM class_catalog
"""
