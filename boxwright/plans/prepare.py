"""Whole jobs: dataset conversion, statistics report, crop dataset, balanced split.

Each job parses the annotation files once: the parse is written as a table
under the run folder (on the shared file system) and every later step reads
that table, which also cuts the lineage so a lost executor never forces a
re-parse of the raw files.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.dataset import Dataset, ListSplit, Params, RatioSplit
from boxwright.operators import boxes as box_ops
from boxwright.operators import stats as stat_ops
from boxwright.operators import taxonomy as tax
from boxwright.operators.exports import export_paths
from boxwright.sources import inventory as inv

FINAL_BOX_COLUMNS = ["split", "stem", "obj_pos", "class_id", "class_name", "xmin", "ymin", "xmax", "ymax",
                     "width", "height"]


class DuplicateClassNames(ValueError):
    pass


def persisted_dataset(spark: SparkSession, root: str, work: str, image_ext: str = "png") -> Dataset:
    """A ``Dataset`` whose parse and split assignments are written once, in a
    folder below ``work`` that is new to this run."""
    return Dataset(spark, root, image_ext, work=os.path.join(work, uuid.uuid4().hex))


# Class map of the whole jobs: the catalog ships one name under two ids, and a
# conversion refuses duplicate final names, so the default merges them.
DEDUPE_MAP = tax.ClassMap(remap=("id", "dedupe"))
FORMATS = ("csv", "coco", "yolo", "tfrecord")


@dataclass(frozen=True)
class Conversion(Params):
    """Parameters of a conversion run (default class map: ``DEDUPE_MAP``)."""

    class_map: tax.ClassMap = DEDUPE_MAP
    export: str = "csv"
    prefix: str = "data"
    dataset_name: str = "dataset"
    reports: bool = True
    info: dict = field(default_factory=dict)


def _quarantine(ds: Dataset, res: DataFrame, out: str) -> None:
    from boxwright.operators.validation import validate
    findings = validate(ds.annotations, ds.boxes, box_ops.unknown_class_boxes(ds.boxes, res),
                        inv.unmatched_files(ds.inventory), None, tax.duplicate_class_names(res))
    findings.write.mode("errorifexists").parquet(os.path.join(out, "findings"))


def final_boxes(ds: Dataset, params: Params) -> DataFrame:
    """Surviving boxes of assigned paired images, one row per set the image is in."""
    surviving = ds.surviving(params.class_map, params.threshold)
    return (surviving.join(ds.assignment(params.split).select("stem", "split"), "stem")
            .select(*FINAL_BOX_COLUMNS))


def prepare_dataset(spark: SparkSession, root: str, out: str, params: Conversion = Conversion()) -> DataFrame:
    """Read, validate, curate classes, split, export one format and report.

    Writes below ``out``: the findings table, split lists, label map and id
    map, the chosen export and (optionally) the statistics reports; stops
    when two final classes share a name.  Returns the final box table.
    """
    return convert(persisted_dataset(spark, root, os.path.join(out, "_work"), params.image_ext), out, params)


def convert(ds: Dataset, out: str, params: Conversion) -> DataFrame:
    """The conversion of ``prepare_dataset`` for a dataset that is already open."""
    from boxwright.sinks import exports as ex

    if params.export not in FORMATS:
        raise ValueError(f"unknown export format {params.export!r}")
    if params.export == "yolo":
        # Label lines hold dense class indices.
        params = replace(params, class_map=replace(params.class_map, compact=True))
    res = ds.resolution(params.class_map).cache()
    dupes = tax.duplicate_class_names(res).collect()
    if dupes:
        raise DuplicateClassNames("final class names used by several ids: "
                                  + "; ".join(f"{r['name']!r} {r['class_ids']}" for r in dupes))
    os.makedirs(out, exist_ok=True)
    _quarantine(ds, res, out)
    assignment = ds.assignment(params.split)
    names = ds.split_names(params.split)
    ex.write_split_lists(ex.split_list_lines(assignment), out, names)
    ex.write_label_map(tax.coco_categories(res), tax.class_id_mapping(res), tax.class_audit(res), out,
                       remapped=params.class_map.remap is not None)
    surviving = ds.surviving(params.class_map, params.threshold)
    write_export(surviving, assignment, ds.paired, ds.tables.image_files, res, names, out, params)
    if params.reports:
        write_statistics(ds, params, os.path.join(out, "reports"), assignment, res, names)
    return (surviving.join(assignment.select("stem", "split"), "stem").select(*FINAL_BOX_COLUMNS))


def write_export(surviving: DataFrame, assignment: DataFrame, paired: DataFrame, image_files: DataFrame,
                 res: DataFrame, names: list[str], out: str, params: Conversion) -> None:
    """Write the boxes of assigned images in the format ``params.export``."""
    from boxwright.operators.coco import coco_annotations, coco_images, detection_examples
    from boxwright.sinks import exports as ex
    from boxwright.sinks.media import write_tfrecord

    cats = tax.coco_categories(res)
    if params.export in ("csv", "tfrecord"):
        ex.write_csv(ex.csv_rows(surviving, assignment), out, names)
    if params.export == "coco":
        images = coco_images(assignment, paired)
        ex.write_coco(images, coco_annotations(surviving, images), cats, out, names, params.info or None)
    elif params.export == "yolo":
        files = ex.yolo_label_files(assignment, box_ops.yolo_label_lines(surviving))
        ex.write_yolo(files, export_paths(assignment, params.prefix, params.image_ext), tax.class_names(res), out,
                      names, params.dataset_name, params.prefix)
        ex.write_yolo_rejects(box_ops.yolo_reject_counts(surviving, assignment), out)
    elif params.export == "tfrecord":
        write_tfrecord(detection_examples(coco_images(assignment, paired), surviving, image_files), out)
        text = ex.label_map_pbtxt(cats).first()["content"]
        with open(os.path.join(out, "label_map.pbtxt"), "w", encoding="utf-8") as fh:
            fh.write(text)


def write_statistics(ds: Dataset, params: Params, out: str, assignment: DataFrame, res: DataFrame,
                     names: list[str], with_images: bool = True) -> DataFrame:
    """Write class distribution, general and class statistics per set and ``full``, and
    image statistics; returns ``report, rows`` of each file."""
    from boxwright.operators.pixels import dataset_channel_stats, image_channel_moments
    from boxwright.sinks.exports import write_reports

    surviving = ds.surviving(params.class_map, params.threshold)
    weights = ds.split_weights(params.split) if isinstance(params.split, RatioSplit) else \
        [float(r[1]) for r in sorted(assignment.groupBy("split").count().collect())]
    counts = stat_ops.box_counts(surviving, assignment)
    dist = stat_ops.class_distribution(counts, res, names, weights)
    wide = stat_ops.class_distribution_wide(dist, res, names)
    general = stat_ops.stats_by_split(surviving, assignment)
    boxes = stat_ops.assigned_boxes(surviving, assignment)
    cstats = stat_ops.class_stats(boxes, res, names if len(names) >= 2 else None)
    if len(names) < 2:
        cstats = cstats.withColumn("split", F.lit(names[0]))
    channels = None
    if with_images:
        paths = ds.paired.join(assignment, "stem", "left_semi").select(F.col("image_path").alias("path"))
        # Images are decoded where they are read; only their moments are joined.
        channels = dataset_channel_stats(image_channel_moments(ds.tables.image_files).join(paths, "path", "left_semi"))
    return write_reports(out, wide, names, general, cstats, channels)


def dataset_report(spark: SparkSession, root: str, out: str, params: Params = Params()) -> DataFrame:
    """Statistics job: writes every report and returns the per-set class profiles."""
    os.makedirs(out, exist_ok=True)
    ds = persisted_dataset(spark, root, os.path.join(out, "_work"), params.image_ext)
    res = ds.resolution(params.class_map).cache()
    assignment = ds.assignment(params.split)
    names = ds.split_names(params.split)
    write_statistics(ds, params, out, assignment, res, names)
    boxes = stat_ops.assigned_boxes(ds.surviving(params.class_map, params.threshold), assignment)
    cstats = stat_ops.class_stats(boxes, res, names if len(names) >= 2 else None)
    if len(names) < 2:
        cstats = cstats.withColumn("split", F.lit(names[0]))
    return cstats.select("split", "class_id", "class", "examples", "avg_rel_x_center", "avg_rel_y_center",
                         "avg_rel_bbox_w", "avg_rel_bbox_h")


def build_crop_dataset(spark: SparkSession, root: str, out: str, raw_ids, min_area: int = 1024) -> DataFrame:
    """Detection annotations and images to a classification dataset.

    Writes the crops (a folder per requested class), the size mismatch and
    unmatched file reports; returns one row per crop with ``size_ok``.
    """
    from boxwright.operators.crops import crop_folders, crop_manifest
    from boxwright.operators.pixels import crop_objects
    from boxwright.settings import checkpoint_root
    from boxwright.sinks.media import write_crops

    os.makedirs(out, exist_ok=True)
    ds = persisted_dataset(spark, root, os.path.join(out, "_work"))
    checkpoint_root(spark)
    manifest = crop_manifest(ds.boxes, ds.tables.class_catalog, raw_ids, min_area)
    declared = manifest.select("rel_path", "path").join(ds.annotations.select("path", "width", "height"), "path")
    crops = crop_objects(manifest, ds.tables.image_files).checkpoint()
    folders = [r["folder"] for r in crop_folders(ds.tables.class_catalog, raw_ids).collect()]
    write_crops(crops, folders, os.path.join(out, "crops"))
    rows = crops.join(declared, "rel_path", "left").select(
        "rel_path", "stem", "crop_width", "crop_height", "empty",
        (F.coalesce((F.col("width") == F.col("image_width")) & (F.col("height") == F.col("image_height")),
                    F.lit(False))).alias("size_ok"))
    reports = os.path.join(out, "reports")
    rows.where(~F.col("size_ok")).select("stem").distinct().write.mode("errorifexists").parquet(
        os.path.join(reports, "size_mismatches"))
    inv.unmatched_files(ds.inventory).write.mode("errorifexists").parquet(os.path.join(reports, "unmatched_files"))
    return rows


def balanced_split_export(spark: SparkSession, root: str, out: str, seeds=range(1, 10000),
                          params: Conversion = Conversion(split=RatioSplit(weights=(0.7, 0.3)), threshold=256,
                                                          reports=False, class_map=DEDUPE_MAP),
                          min_boxes: int = 75, max_delta: float = 15.0) -> DataFrame:
    """Search the seeds for the most balanced split and export only the winner.

    Writes the export of the winning split, its split lists and
    ``split_score.json``; returns the winning assignment with seed and score
    (no rows when no seed is accepted).
    """
    from boxwright.operators.search import search_balanced_split

    os.makedirs(out, exist_ok=True)
    ds = persisted_dataset(spark, root, os.path.join(out, "_work"), params.image_ext)
    split = params.split if isinstance(params.split, RatioSplit) else RatioSplit(weights=(0.7, 0.3))
    best = search_balanced_split(ds.paired.select("stem"), ds.surviving(params.class_map, params.threshold), seeds,
                                 split.weights, min_boxes, max_delta).collect()
    if not best:
        return spark.createDataFrame([], "stem string, split string, pos bigint, seed bigint, score double")
    seed, score = int(best[0]["seed"]), float(best[0]["score"])
    chosen = RatioSplit(split.names, split.weights, seed, split.suffix)
    winner = Conversion(class_map=params.class_map, threshold=params.threshold, split=chosen,
                        image_ext=params.image_ext, export=params.export, prefix=params.prefix,
                        dataset_name=params.dataset_name, reports=params.reports, info=params.info)
    prepare_dataset(spark, root, os.path.join(out, f"split_{seed}"), winner)
    with open(os.path.join(out, "split_score.json"), "w", encoding="utf-8") as fh:
        json.dump({"seed": seed, "score": score, "class_id": best[0]["class_id"]}, fh)
    return ds.assignment(chosen).select("stem", "split", "pos", F.lit(seed).cast("long").alias("seed"),
                                        F.lit(score).alias("score"))


__all__ = ["prepare_dataset", "dataset_report", "build_crop_dataset", "balanced_split_export", "Conversion",
           "ListSplit", "persisted_dataset", "final_boxes"]
