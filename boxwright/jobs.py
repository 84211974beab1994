"""Named jobs over a dataset folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the input tables (``label_files``, ``image_files``,
``split_lines``, ``class_catalog``, ``id_rules``, ``substring_rules``) as
Parquet.  Each job uses the documented defaults of its operators; the
operators themselves (in ``boxwright.operators``, ``boxwright.sources`` and
``boxwright.sinks``) take every parameter explicitly.

Defaults: every catalog class is kept with ``class_id = raw id + 1``; no area
threshold; a ``train2018``/``val2018`` split of 90/10 in stem order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.dataset import Dataset, ListSplit, RatioSplit
from boxwright.operators import boxes as box_ops
from boxwright.operators import splits as split_ops
from boxwright.operators import stats as stat_ops
from boxwright.operators import taxonomy as tax
from boxwright.sources import inventory as inv
from boxwright.sources import split_lists as lists
from boxwright.sources.labels import first_and_current
from boxwright.sources.voc import explode_boxes, parse_annotations

DEFAULT_SPLIT = RatioSplit()
# Settings of the balanced-split search: 70/30, boxes above 256 px^2.
SEARCH_SPLIT = RatioSplit(weights=(0.7, 0.3))
SEARCH_THRESHOLD = 256
# Remap used by the merge summary when none is given.
DEFAULT_ID_RULE_SET = "near_identical"
# Crop dataset defaults: the classes to cut out (raw ids) and the area floor.
DEFAULT_CROP_RAW_IDS = (0, 1, 2, 3, 4, 5, 6, 7)
DEFAULT_CROP_MIN_AREA = 1024
# Deliveries that a refresh takes as already converted when it starts in a new folder.
REFRESHED_UNTIL = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _ds(spark: SparkSession, root: str) -> Dataset:
    return Dataset(spark, root)


# --- sources ---------------------------------------------------------------

def ingest_label_files_batch(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every annotation path (batch form of the streaming ingest)."""
    return _ds(spark, root).current


def voc_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Image-level fields of every current annotation file, with a corrupt flag."""
    return _ds(spark, root).annotations.select(
        "path", "stem", "corrupt", "verified", "filename", "width", "height", "n_objects")


def voc_boxes(spark: SparkSession, root: str) -> DataFrame:
    """One row per annotated object with its class text, raw id and corners."""
    return _ds(spark, root).boxes.select(
        "path", "stem", "filename", "width", "height", "obj_pos", "name_text", "raw_id",
        "xmin", "ymin", "xmax", "ymax")


def corrupt_label_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current annotation files that cannot be parsed, with the reason.

    The table ``quarantine`` in the output folder also holds their content."""
    ds = _ds(spark, root)
    corrupt = ds.annotations.where("corrupt").select("path", "stem", "reason", "length")
    files = corrupt.join(ds.current.select("path", "modified_at", "content"), "path")
    return _written(files, _out(spark, "corrupt", out), "quarantine").select(*corrupt.columns)


def unverified_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Sound annotations whose root lacks the ``verified`` attribute."""
    return (_ds(spark, root).annotations.where(~F.col("corrupt") & ~F.col("verified"))
            .select("path", "stem"))


def label_file_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Paths delivered more than once: first and current object counts and changed boxes."""
    revs = first_and_current(_ds(spark, root).tables.label_files)
    first = parse_annotations(revs.select("path", F.col("first_content").alias("content")))
    cur = parse_annotations(revs.select("path", F.col("current_content").alias("content")))

    def objects(parsed: DataFrame, tag: str) -> DataFrame:
        return (parsed.where(~F.col("corrupt"))
                .select("path", F.posexplode("objects").alias("obj_pos", "o"))
                .select("path", "obj_pos", F.struct("o.name_text", "o.xmin_text", "o.ymin_text",
                                                    "o.xmax_text", "o.ymax_text").alias(tag)))

    changed = (objects(first, "a").join(objects(cur, "b"), ["path", "obj_pos"], "full")
               .where(~F.col("a").eqNullSafe(F.col("b")))
               .groupBy("path").agg(F.count(F.lit(1)).cast("int").alias("changed_boxes")))
    counts = (revs.select("path", "versions", "first_at", "current_at")
              .join(first.select("path", F.col("n_objects").alias("first_objects")), "path")
              .join(cur.select("path", F.col("n_objects").alias("current_objects")), "path"))
    return (counts.join(changed, "path", "left")
            .select("path", "versions", "first_at", "current_at", "first_objects", "current_objects",
                    F.coalesce("changed_boxes", F.lit(0)).cast("int").alias("changed_boxes")))


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Image and label files by stem and kind, flagging files a file scan would skip."""
    return _ds(spark, root).inventory


def paired_images(spark: SparkSession, root: str) -> DataFrame:
    """Stems with exactly one image and one sound annotation: the images jobs work on."""
    return _ds(spark, root).paired


def unmatched_files(spark: SparkSession, root: str) -> DataFrame:
    """Stems whose image and label files do not pair one to one."""
    return inv.unmatched_files(_ds(spark, root).inventory)


def split_list_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Predefined split lists read into ``(split, stem, pos)``."""
    return lists.split_list_assignment(_ds(spark, root).tables.split_lines)


def split_list_problems(spark: SparkSession, root: str) -> DataFrame:
    """Unknown stems, stems in several sets and repeated lines of the split lists."""
    ds = _ds(spark, root)
    return lists.split_list_problems(ds.tables.split_lines, ds.paired)


def read_class_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The label map in the 1-based source id space."""
    return tax.read_class_catalog(_ds(spark, root).tables.class_catalog)


# --- taxonomy ----------------------------------------------------------------

def select_classes(spark: SparkSession, root: str, selection: tax.Selection = tax.Selection()) -> DataFrame:
    """Catalog classes with their selection flag (default: all selected)."""
    cat = tax.read_class_catalog(_ds(spark, root).tables.class_catalog)
    return tax.select_classes(cat, selection).select("source_id", "name", "selected")


def remap_by_id(spark: SparkSession, root: str, rule_set: str = DEFAULT_ID_RULE_SET) -> DataFrame:
    """Rename or merge classes with one id rule set."""
    ds = _ds(spark, root)
    sel = tax.select_classes(tax.read_class_catalog(ds.tables.class_catalog))
    return tax.remap_by_id(sel, ds.tables.id_rules, rule_set).select(
        "source_id", "name", "mapped_id", "mapped_name", "status")


def remap_by_substring(spark: SparkSession, root: str, rule_set: str = "groups") -> DataFrame:
    """Group classes by literal substrings of their names, first matching rule wins."""
    ds = _ds(spark, root)
    sel = tax.select_classes(tax.read_class_catalog(ds.tables.class_catalog))
    return tax.remap_by_substring(sel, ds.tables.substring_rules, rule_set).select(
        "source_id", "name", "mapped_id", "mapped_name", "rule_substring", "status")


def resolve_class_map(spark: SparkSession, root: str, class_map: tax.ClassMap = tax.ClassMap()) -> DataFrame:
    """Selection, remap and compaction composed into one source-id to class-id map."""
    return _ds(spark, root).resolution(class_map).select(
        "source_id", "name", "mapped_id", "class_id", "class_name", "status")


def merge_summary(spark: SparkSession, root: str,
                  class_map: tax.ClassMap = tax.ClassMap(remap=("id", DEFAULT_ID_RULE_SET))) -> DataFrame:
    """Classes merged into each target, and class counts before and after the remap."""
    return tax.merge_summary(_ds(spark, root).resolution(class_map))


def class_audit(spark: SparkSession, root: str, class_map: tax.ClassMap = tax.ClassMap()) -> DataFrame:
    """Every original class, included or excluded, with its final id."""
    return tax.class_audit(_ds(spark, root).resolution(class_map))


def class_id_mapping(spark: SparkSession, root: str, class_map: tax.ClassMap = tax.ClassMap()) -> DataFrame:
    """Old (source) id to final id for the written id map."""
    return tax.class_id_mapping(_ds(spark, root).resolution(class_map))


def duplicate_class_names(spark: SparkSession, root: str, class_map: tax.ClassMap = tax.ClassMap()) -> DataFrame:
    """Final names shared by several final ids."""
    return tax.duplicate_class_names(_ds(spark, root).resolution(class_map))


def supercategories(spark: SparkSession, root: str, class_map: tax.ClassMap = tax.ClassMap()) -> DataFrame:
    """Supercategory of each final class, from its name or substring rule."""
    return tax.supercategories(_ds(spark, root).resolution(class_map))


def coco_categories(spark: SparkSession, root: str, class_map: tax.ClassMap = tax.ClassMap()) -> DataFrame:
    """COCO categories: one per final class."""
    return tax.coco_categories(_ds(spark, root).resolution(class_map))


# --- boxes -------------------------------------------------------------------

def box_geometry(spark: SparkSession, root: str) -> DataFrame:
    """Width, height, centre and area of every valid box."""
    return box_ops.box_geometry(_ds(spark, root).boxes)


def class_token_violations(spark: SparkSession, root: str) -> DataFrame:
    """Objects whose class text is not a plain non-negative decimal id."""
    return box_ops.class_token_violations(_ds(spark, root).boxes)


def bad_corner_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Objects with missing or non-integer corners."""
    return box_ops.bad_corner_boxes(_ds(spark, root).boxes)


def unknown_class_boxes(spark: SparkSession, root: str, class_map: tax.ClassMap = tax.ClassMap()) -> DataFrame:
    """Valid boxes whose class the class map does not know."""
    ds = _ds(spark, root)
    return box_ops.unknown_class_boxes(ds.boxes, ds.resolution(class_map)).select("path", "obj_pos", "raw_id")


def resolve_box_classes(spark: SparkSession, root: str, class_map: tax.ClassMap = tax.ClassMap()) -> DataFrame:
    """Valid boxes of kept or remapped classes with their final class."""
    return _ds(spark, root).resolved(class_map).select(*box_ops.BOX_COLUMNS)


def filter_min_area(spark: SparkSession, root: str, threshold: int | None = None,
                    class_map: tax.ClassMap = tax.ClassMap()) -> DataFrame:
    """Surviving boxes: class-resolved boxes with area above the threshold."""
    return _ds(spark, root).surviving(class_map, threshold).select(*box_ops.BOX_COLUMNS, "area")


def yolo_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Relative centre and size of every surviving box."""
    return box_ops.yolo_coordinates(_ds(spark, root).surviving())


def yolo_bounds_check(spark: SparkSession, root: str) -> DataFrame:
    """First failing relative coordinate of every surviving box."""
    return box_ops.yolo_bounds_check(_ds(spark, root).surviving())


def yolo_label_lines(spark: SparkSession, root: str) -> DataFrame:
    """YOLO label line of every in-bounds surviving box (compacted class ids)."""
    ds = _ds(spark, root)
    return box_ops.yolo_label_lines(ds.surviving(tax.ClassMap(compact=True)))


def yolo_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bounds-check rejects per set and field."""
    ds = _ds(spark, root)
    return box_ops.yolo_reject_counts(ds.surviving(), ds.assignment(DEFAULT_SPLIT))


def coco_bbox(spark: SparkSession, root: str, y_anchor: str = "top") -> DataFrame:
    """COCO bbox array and area of every surviving box."""
    return box_ops.coco_bbox_table(_ds(spark, root).surviving(), y_anchor)


# --- splits ------------------------------------------------------------------

def shuffle_images(spark: SparkSession, root: str, seed: int | None = 42) -> DataFrame:
    """Seeded, reproducible permutation of the paired images."""
    return split_ops.shuffle_images(_ds(spark, root).paired, seed)


def split_by_ratio(spark: SparkSession, root: str, split: RatioSplit = DEFAULT_SPLIT) -> DataFrame:
    """Exact-size sets by weight over the shuffled paired images."""
    return _ds(spark, root).assignment(split)


def split_summary(spark: SparkSession, root: str, split: RatioSplit | ListSplit = DEFAULT_SPLIT) -> DataFrame:
    """Images per set and the achieved percentage."""
    return split_ops.split_summary(_ds(spark, root).assignment(split))


def labelled_images(spark: SparkSession, root: str, split: RatioSplit | ListSplit = DEFAULT_SPLIT) -> DataFrame:
    """Assigned images that keep at least one surviving box."""
    ds = _ds(spark, root)
    per_stem = ds.surviving().groupBy("stem").agg(F.count(F.lit(1)).alias("n_boxes"))
    return ds.assignment(split).join(per_stem, "stem").select("split", "stem", "n_boxes")


def export_paths(spark: SparkSession, root: str, prefix: str = "data", ext: str = "png",
                 split: RatioSplit | ListSplit = DEFAULT_SPLIT) -> DataFrame:
    """Output image name, label file name and image-list entry per assigned image."""
    from boxwright.operators.exports import export_paths as paths
    return paths(_ds(spark, root).assignment(split), prefix, ext)


# --- statistics ----------------------------------------------------------------

def box_counts(spark: SparkSession, root: str, split: RatioSplit | ListSplit = DEFAULT_SPLIT) -> DataFrame:
    """Surviving boxes per final class and set."""
    ds = _ds(spark, root)
    ds.store_stems()
    return stat_ops.box_counts(ds.surviving(), ds.assignment(split))


def _distribution(ds: Dataset, split=DEFAULT_SPLIT, class_map=tax.ClassMap(), threshold=None) -> DataFrame:
    names, weights = ds.split_names(split), ds.split_weights(split)
    counts = stat_ops.box_counts(ds.surviving(class_map, threshold), ds.assignment(split))
    return stat_ops.class_distribution(counts, ds.resolution(class_map), names, weights)


def class_distribution(spark: SparkSession, root: str, split: RatioSplit | ListSplit = DEFAULT_SPLIT) -> DataFrame:
    """Per class and set: count, share of the class's boxes and distance from the target share."""
    return _distribution(_ds(spark, root), split).select(
        "class_id", "split", "total", "n_boxes", "fraction", "target", "delta")


def class_distribution_wide(spark: SparkSession, root: str, split: RatioSplit | ListSplit = DEFAULT_SPLIT) -> DataFrame:
    """The class distribution with one row per class and columns per set."""
    ds = _ds(spark, root)
    return stat_ops.class_distribution_wide(_distribution(ds, split), ds.resolution(), ds.split_names(split))


def empty_classes(spark: SparkSession, root: str) -> DataFrame:
    """Final classes with no surviving box in any set."""
    ds = _ds(spark, root)
    return stat_ops.empty_classes(_distribution(ds), ds.resolution())


def class_support(spark: SparkSession, root: str) -> DataFrame:
    """Rare classes and classes with enough boxes to count towards balance."""
    return stat_ops.class_support(_distribution(_ds(spark, root)))


def worst_class_delta(spark: SparkSession, root: str, split: RatioSplit = DEFAULT_SPLIT,
                      min_boxes: int = 75) -> DataFrame:
    """The signed target delta of largest magnitude in the first set."""
    ds = _ds(spark, root)
    return stat_ops.worst_class_delta(_distribution(ds, split), ds.split_names(split)[0], min_boxes)


def general_stats(spark: SparkSession, root: str) -> DataFrame:
    """Image count and box-weighted image size measures over surviving boxes."""
    return stat_ops.general_stats(_ds(spark, root).surviving())


def size_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Surviving boxes per class in tiny, small, medium and large area buckets."""
    return stat_ops.size_buckets(_ds(spark, root).surviving())


def stats_by_split(spark: SparkSession, root: str, split: RatioSplit | ListSplit = DEFAULT_SPLIT) -> DataFrame:
    """General statistics per set and for all sets together (``full``)."""
    ds = _ds(spark, root)
    return stat_ops.stats_by_split(ds.surviving(), ds.assignment(split))


# --- pixels --------------------------------------------------------------------

def image_headers(spark: SparkSession, root: str) -> DataFrame:
    """Every image file: decodable or not, pixel size and stored channels."""
    from boxwright.operators.pixels import image_headers as headers
    return headers(_ds(spark, root).tables.image_files)


def image_channel_moments(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population variance of R, G, B per decodable image."""
    from boxwright.operators.pixels import image_channel_moments as moments
    return moments(_ds(spark, root).tables.image_files).select(
        "path", "stem", "pixels", "mean_r", "mean_g", "mean_b", "var_r", "var_g", "var_b")


def assigned_image_moments(ds: Dataset, split=DEFAULT_SPLIT) -> DataFrame:
    """Moments of the images of assigned stems, each image once."""
    from boxwright.operators.pixels import image_channel_moments as moments
    paths = ds.paired.join(ds.assignment(split), "stem", "left_semi").select(F.col("image_path").alias("path"))
    # Images are decoded where they are read; only their moments are joined.
    return moments(ds.tables.image_files).join(paths, "path", "left_semi")


def dataset_channel_stats(spark: SparkSession, root: str, std: str = "within") -> DataFrame:
    """Per-channel normalisation constants over all assigned images."""
    from boxwright.operators.pixels import dataset_channel_stats as channel_stats
    return channel_stats(assigned_image_moments(_ds(spark, root)), std)


def dimension_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Paired images whose decoded size differs from the declared size."""
    from boxwright.operators.pixels import dimension_mismatches as mismatches
    from boxwright.operators.pixels import image_headers as headers
    ds = _ds(spark, root)
    return mismatches(ds.paired, headers(ds.tables.image_files))


def crop_manifest(spark: SparkSession, root: str, raw_ids=DEFAULT_CROP_RAW_IDS,
                  min_area: int = DEFAULT_CROP_MIN_AREA) -> DataFrame:
    """Boxes selected by raw class id and area, each with its crop file name."""
    from boxwright.operators.crops import crop_manifest as manifest
    ds = _ds(spark, root)
    return manifest(ds.boxes, ds.tables.class_catalog, raw_ids, min_area)


def crop_objects(spark: SparkSession, root: str, raw_ids=DEFAULT_CROP_RAW_IDS,
                 min_area: int = DEFAULT_CROP_MIN_AREA) -> DataFrame:
    """Each manifest box cut out of its decoded image as an RGB block."""
    from boxwright.operators.crops import crop_manifest as manifest
    from boxwright.operators.pixels import crop_objects as crops
    ds = _ds(spark, root)
    return crops(manifest(ds.boxes, ds.tables.class_catalog, raw_ids, min_area), ds.tables.image_files).select(
        "rel_path", "stem", "crop_width", "crop_height", "empty", "pixels")


# --- COCO tables and records -------------------------------------------------------

def _coco_images(ds: Dataset, split=DEFAULT_SPLIT) -> DataFrame:
    from boxwright.operators.coco import coco_images as images
    return images(ds.assignment(split), ds.paired)


def coco_images(spark: SparkSession, root: str, split: RatioSplit | ListSplit = DEFAULT_SPLIT) -> DataFrame:
    """Each set's images for a COCO export; ids restart at 1 in every set."""
    return _coco_images(_ds(spark, root), split).select(
        "split", "id", "stem", "file_name", "width", "height", "license")


def _coco_annotations(ds: Dataset, split=DEFAULT_SPLIT, class_map=tax.ClassMap()) -> DataFrame:
    from boxwright.operators.coco import coco_annotations as annotations
    return annotations(ds.surviving(class_map), _coco_images(ds, split))


def coco_annotations(spark: SparkSession, root: str, split: RatioSplit | ListSplit = DEFAULT_SPLIT) -> DataFrame:
    """Surviving boxes as COCO annotations; ids continue across sets."""
    return _coco_annotations(_ds(spark, root), split).select(
        "split", "id", "image_id", "category_id", "bbox", "area", "iscrowd", "segmentation")


def _detection_examples(ds: Dataset, split=DEFAULT_SPLIT, class_map=tax.ClassMap()) -> DataFrame:
    from boxwright.operators.coco import detection_examples as examples
    return examples(_coco_images(ds, split), ds.surviving(class_map), ds.tables.image_files)


def detection_examples(spark: SparkSession, root: str, split: RatioSplit | ListSplit = DEFAULT_SPLIT) -> DataFrame:
    """One training record per assigned image: bytes, size and per-box arrays."""
    return _detection_examples(_ds(spark, root), split).select(
        "split", "stem", "image", "width", "height", "xmins", "ymins", "xmaxs", "ymaxs", "class_ids", "class_names")


# --- exports -------------------------------------------------------------------------

def _out(spark: SparkSession, name: str, out: str | None) -> str:
    from boxwright.settings import run_folder
    return out or run_folder(spark, name)


def _written(df: DataFrame, out: str, name: str) -> DataFrame:
    """Write a table that is also the result or used several times, and read it back."""
    df.write.mode("errorifexists").parquet(f"{out}/{name}")
    return df.sparkSession.read.parquet(f"{out}/{name}")


def write_reports(spark: SparkSession, root: str, out: str | None = None,
                  split: RatioSplit | ListSplit = DEFAULT_SPLIT) -> DataFrame:
    """Write the distribution, general, class and image statistics reports; returns the rows in each."""
    from boxwright.dataset import Params
    from boxwright.plans.prepare import write_statistics
    ds = _ds(spark, root)
    params = Params(split=split)
    return write_statistics(ds, params, _out(spark, "reports", out), ds.assignment(split), ds.resolution(),
                            ds.split_names(split))


def write_csv_export(spark: SparkSession, root: str, out: str | None = None,
                     split: RatioSplit | ListSplit = DEFAULT_SPLIT) -> DataFrame:
    """Write ``<set>_labels.csv`` per set; returns the written rows with their set."""
    from boxwright.sinks.exports import csv_rows, write_csv
    ds = _ds(spark, root)
    rows = csv_rows(ds.surviving(), ds.assignment(split))
    write_csv(rows, _out(spark, "csv_export", out), ds.split_names(split))
    return rows.select("split", "filename", "width", "height", "class", "xmin", "ymin", "xmax", "ymax")


def write_split_lists(spark: SparkSession, root: str, out: str | None = None,
                      split: RatioSplit = DEFAULT_SPLIT) -> DataFrame:
    """Write ``<set>_file_list.txt`` per set; returns its lines."""
    from boxwright.sinks.exports import split_list_lines
    from boxwright.sinks.exports import write_split_lists as write_lists
    ds = _ds(spark, root)
    lines = split_list_lines(ds.assignment(split))
    write_lists(lines, _out(spark, "split_lists", out), ds.split_names(split))
    return lines


def write_label_map(spark: SparkSession, root: str, out: str | None = None,
                    class_map: tax.ClassMap = tax.ClassMap()) -> DataFrame:
    """Write the label map, the id map and the class lists; returns the label map."""
    from boxwright.sinks.exports import write_label_map as write_map
    res = _ds(spark, root).resolution(class_map)
    cats = tax.coco_categories(res)
    write_map(cats, tax.class_id_mapping(res), tax.class_audit(res), _out(spark, "label_map", out),
              remapped=class_map.remap is not None)
    return cats.select("id", "name")


def label_map_pbtxt(spark: SparkSession, root: str, class_map: tax.ClassMap = tax.ClassMap()) -> DataFrame:
    """The text label map shipped with record exports, as one row."""
    from boxwright.sinks.exports import label_map_pbtxt as pbtxt
    return pbtxt(tax.coco_categories(_ds(spark, root).resolution(class_map)))


def write_yolo_export(spark: SparkSession, root: str, out: str | None = None,
                      split: RatioSplit | ListSplit = DEFAULT_SPLIT, name: str = "dataset",
                      prefix: str = "data") -> DataFrame:
    """Write YOLO label files, image lists and side files (compacted class ids)."""
    from boxwright.operators.exports import export_paths as paths
    from boxwright.sinks.exports import write_yolo, write_yolo_rejects, yolo_label_files
    ds = _ds(spark, root)
    cmap = tax.ClassMap(compact=True)
    assignment = ds.assignment(split)
    # Boxes and label files are read several times.  The bounds check names every corner many
    # times, and would convert the corner's text each time if it read the parsed annotations.
    surviving = _written(ds.surviving(cmap), ds.work, "surviving")
    files = _written(yolo_label_files(assignment, box_ops.yolo_label_lines(surviving)), ds.work, "label_files")
    folder = _out(spark, "yolo_export", out)
    write_yolo(files, paths(assignment, prefix, "png"), tax.class_names(ds.resolution(cmap)), folder,
               ds.split_names(split), name, prefix)
    write_yolo_rejects(box_ops.yolo_reject_counts(surviving, assignment), folder)
    return files.select("split", "stem", "rel_path", "content", "n_lines")


def _write_coco(ds: Dataset, out: str, split=DEFAULT_SPLIT):
    from boxwright.sinks.exports import write_coco
    images = _coco_images(ds, split)
    annotations = _coco_annotations(ds, split)
    categories = tax.coco_categories(ds.resolution())
    write_coco(images, annotations, categories, out, ds.split_names(split))
    return images, annotations, categories


def write_coco_export(spark: SparkSession, root: str, out: str | None = None,
                      split: RatioSplit | ListSplit = DEFAULT_SPLIT) -> DataFrame:
    """Write one COCO instances document per set; returns per-set record counts."""
    ds = _ds(spark, root)
    images, annotations, categories = _write_coco(ds, _out(spark, "coco_export", out), split)
    n_cat = categories.agg(F.count(F.lit(1)).alias("categories"))
    per_set = images.groupBy("split").agg(F.count(F.lit(1)).alias("images"))
    anns = annotations.groupBy("split").agg(F.count(F.lit(1)).alias("annotations"),
                                            F.min("id").alias("min_annotation_id"),
                                            F.max("id").alias("max_annotation_id"))
    from boxwright.operators.common import with_scalars
    return (with_scalars(per_set.join(anns, "split", "left"), n_cat)
            .select("split", "images", F.coalesce("annotations", F.lit(0)).cast("long").alias("annotations"),
                    F.col("categories").cast("long").alias("categories"), "min_annotation_id", "max_annotation_id"))


def verify_coco_export(spark: SparkSession, root: str, out: str | None = None,
                       split: RatioSplit | ListSplit = DEFAULT_SPLIT) -> DataFrame:
    """Write a COCO export, reload its first set and map categories to training indices."""
    import os

    from boxwright.sinks.exports import verify_coco
    ds = _ds(spark, root)
    folder = _out(spark, "coco_verify", out)
    _write_coco(ds, folder, split)
    first = ds.split_names(split)[0]
    return verify_coco(spark, os.path.join(folder, "annotations", f"instances_{first}.json"))


def export_images(spark: SparkSession, root: str, out: str | None = None,
                  split: RatioSplit | ListSplit = DEFAULT_SPLIT, ext: str = "png") -> DataFrame:
    """Copy assigned images into their set folders, skipping files already present."""
    from boxwright.operators.exports import export_paths as paths
    from boxwright.settings import checkpoint_root
    from boxwright.sinks.media import export_images as copy_images
    from boxwright.sinks.media import plan_image_export
    ds = _ds(spark, root)
    folder = _out(spark, "image_export", out)
    checkpoint_root(spark)
    plan = plan_image_export(paths(ds.assignment(split), "data", ext), ds.paired, folder).checkpoint()
    copy_images(plan, ds.tables.image_files, folder, ext)
    return plan.select("split", "stem", "dest_path", "action")


def write_crops(spark: SparkSession, root: str, out: str | None = None, raw_ids=DEFAULT_CROP_RAW_IDS,
                min_area: int = DEFAULT_CROP_MIN_AREA) -> DataFrame:
    """Write the classification dataset: a folder per requested class, one file per crop.

    Crops that cannot be written are listed with a reason in ``_not_written``.
    """
    from boxwright.operators.crops import crop_folders, crop_manifest
    from boxwright.operators.pixels import crop_objects as cut
    from boxwright.settings import checkpoint_root
    from boxwright.sinks.media import crop_problem, write_crops as write
    ds = _ds(spark, root)
    checkpoint_root(spark)
    crops = cut(crop_manifest(ds.boxes, ds.tables.class_catalog, raw_ids, min_area), ds.tables.image_files).checkpoint()
    folders = crop_folders(ds.tables.class_catalog, raw_ids)
    names = [r["folder"] for r in folders.collect()]
    write(crops, names, _out(spark, "crops", out))
    counts = (crops.where(crop_problem().isNull())
              .groupBy(F.substring_index("rel_path", "/", 1).alias("folder"))
              .agg(F.count(F.lit(1)).alias("crops")))
    return (folders.join(counts, "folder", "left")
            .select("raw_id", "folder", F.coalesce("crops", F.lit(0)).cast("long").alias("crops")))


def write_tfrecord_export(spark: SparkSession, root: str, out: str | None = None,
                          split: RatioSplit | ListSplit = DEFAULT_SPLIT) -> DataFrame:
    """Write sharded TFRecord files per set, the CSV tables and ``label_map.pbtxt``;
    returns the number of records per set."""
    import os

    from boxwright.sinks.exports import csv_rows, label_map_pbtxt as pbtxt, write_csv
    from boxwright.sinks.media import write_tfrecord
    ds = _ds(spark, root)
    folder = _out(spark, "tfrecord_export", out)
    examples = _detection_examples(ds, split)
    write_tfrecord(examples, folder)
    write_csv(csv_rows(ds.surviving(), ds.assignment(split)), folder, ds.split_names(split))
    text = pbtxt(tax.coco_categories(ds.resolution())).first()["content"]
    with open(os.path.join(folder, "label_map.pbtxt"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return examples.groupBy("split").agg(F.count(F.lit(1)).alias("records"))


# --- streaming ingest --------------------------------------------------------------

def ingest_label_files(spark: SparkSession, root: str, table: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Ingest annotation deliveries as a stream into a persistent current-version table."""
    import os

    from boxwright.streaming.ingest import ingest
    folder = _out(spark, "label_ingest", None)
    return ingest(spark, f"{root}/label_files.parquet", table or os.path.join(folder, "table"), checkpoint or os.path.join(folder, "checkpoint"))


# --- validation and search -----------------------------------------------------

def validate_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every input check over the raw files: writes and returns one table of findings."""
    from boxwright.operators.pixels import dimension_mismatches as mismatches
    from boxwright.operators.pixels import image_headers as headers
    from boxwright.operators.validation import validate
    ds = _ds(spark, root)
    res = ds.resolution()
    unknown = box_ops.unknown_class_boxes(ds.boxes, res)
    return _written(validate(ds.annotations, ds.boxes, unknown, inv.unmatched_files(ds.inventory),
                             mismatches(ds.paired, headers(ds.tables.image_files)), tax.duplicate_class_names(res)),
                    _out(spark, "validation", out), "findings")


def label_quality_by_session(spark: SparkSession, root: str) -> DataFrame:
    """Annotation quality per capture session."""
    from boxwright.operators.validation import quality_by_session
    ds = _ds(spark, root)
    unknown = box_ops.unknown_class_boxes(ds.boxes, ds.resolution())
    return quality_by_session(ds.annotations, ds.boxes, unknown, inv.unmatched_files(ds.inventory))


def search_balanced_split(spark: SparkSession, root: str, seeds=range(1, 10000), min_boxes: int = 75,
                          max_delta: float = 15.0, non_negative: bool = False) -> DataFrame:
    """The seeded 70/30 split whose worst class delta in the first set is smallest."""
    from boxwright.operators.search import search_balanced_split as search
    ds = _ds(spark, root)
    return search(ds.paired.select("stem"), ds.surviving(tax.ClassMap(), SEARCH_THRESHOLD), seeds,
                  SEARCH_SPLIT.weights, min_boxes, max_delta, non_negative)


# --- whole jobs ------------------------------------------------------------------------

def prepare_dataset(spark: SparkSession, root: str, out: str | None = None, params=None) -> DataFrame:
    """Whole conversion: read, validate, curate, split, export (CSV by default) and report."""
    from boxwright.plans.prepare import Conversion
    from boxwright.plans.prepare import prepare_dataset as run
    return run(spark, root, _out(spark, "prepare", out), params or Conversion())


def dataset_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole statistics job: every report file, returning per-set class profiles."""
    from boxwright.plans.prepare import dataset_report as run
    return run(spark, root, _out(spark, "report", out))


def build_crop_dataset(spark: SparkSession, root: str, out: str | None = None, raw_ids=DEFAULT_CROP_RAW_IDS,
                       min_area: int = DEFAULT_CROP_MIN_AREA) -> DataFrame:
    """Whole crop job: classification dataset with one folder per selected class."""
    from boxwright.plans.prepare import build_crop_dataset as run
    return run(spark, root, _out(spark, "crop_dataset", out), raw_ids, min_area)


def balanced_split_export(spark: SparkSession, root: str, out: str | None = None, seeds=range(1, 10000)) -> DataFrame:
    """Find the most balanced seeded 70/30 split and export only that split."""
    from boxwright.plans.prepare import balanced_split_export as run
    return run(spark, root, _out(spark, "balanced_split", out), seeds)


def refresh_after_revisions(spark: SparkSession, root: str, out: str | None = None, t1=REFRESHED_UNTIL,
                            t2=None) -> DataFrame:
    """Stems whose current annotation changed between two delivery cut-offs, after
    bringing the converted dataset up to date incrementally."""
    from boxwright.plans.refresh import refresh
    changes, _ = refresh(spark, root, _out(spark, "refresh", out), t1, t2)
    return changes.select("stem", "change")


def transcode_images(spark: SparkSession, root: str, out: str | None = None, ext: str = "png") -> DataFrame:
    """Convert images whose file type differs from the export type to RGB PNG and rename them."""
    from boxwright.sinks.media import transcode_images as run
    return run(_ds(spark, root).tables.image_files, _out(spark, "transcode", out), ext)


def class_stats(spark: SparkSession, root: str, split: RatioSplit | ListSplit = DEFAULT_SPLIT) -> DataFrame:
    """The 34-column profile of box position and size per final class, for every
    set and for all sets together (``full``)."""
    ds = _ds(spark, root)
    names = ds.split_names(split)
    boxes = stat_ops.assigned_boxes(ds.surviving(), ds.assignment(split))
    if len(names) >= 2:
        return stat_ops.class_stats(boxes, ds.resolution(), names)
    return stat_ops.class_stats(boxes, ds.resolution()).withColumn("split", F.lit(names[0]))


# --- choosing and improving training data ---------------------------------------------

def class_confusions(spark: SparkSession, root: str) -> DataFrame:
    """Which classes annotators confuse, by class changes between versions of re-delivered files."""
    from boxwright.operators.revisions import class_confusions as confusions
    from boxwright.settings import checkpoint_root
    checkpoint_root(spark)
    tables = _ds(spark, root).tables
    return confusions(tables.label_files, tables.class_catalog)


def anchor_boxes(spark: SparkSession, root: str, k: int = 9, side: int = 416) -> DataFrame:
    """Anchor sizes for a detector's configuration, from the converted training boxes."""
    from boxwright.functions.geometry import with_yolo_coordinates
    from boxwright.operators.anchors import anchor_boxes as anchors
    from boxwright.plans.prepare import Conversion, final_boxes
    from boxwright.settings import checkpoint_root
    checkpoint_root(spark)
    params = Conversion()
    boxes = final_boxes(_ds(spark, root), params).where(F.col("split") == params.split.split_names[0])
    inside = box_ops.with_bounds_check(boxes).where(F.col("reject_field").isNull())
    return anchors(inside.select("w", "h"), k, side)


def cross_validation_export(spark: SparkSession, root: str, out: str | None = None, k: int = 5) -> DataFrame:
    """Export training and validation sets for every fold of whole capture sessions."""
    from boxwright.plans.variants import cross_validation_export as run
    return run(spark, root, _out(spark, "cross_validation", out), k)


def extend_split_lists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Grow published split lists by the images that no list names."""
    from boxwright.plans.variants import extend_split_lists as run
    return run(spark, root, _out(spark, "extended_lists", out))


def repeat_rare_images(spark: SparkSession, root: str, out: str | None = None, share: float = 0.01) -> DataFrame:
    """List training images with rare classes several times."""
    from boxwright.plans.variants import repeat_rare_images as run
    return run(spark, root, _out(spark, "repeated_images", out), share)


def drop_double_boxes(spark: SparkSession, root: str, out: str | None = None, limit: float = 0.9) -> DataFrame:
    """Drop boxes that mark the same object twice and export the cleaned dataset."""
    from boxwright.plans.variants import drop_double_boxes as run
    return run(spark, root, _out(spark, "double_boxes", out), limit)


def compare_remaps(spark: SparkSession, root: str) -> DataFrame:
    """What every remap rule set would keep, drop and leave rare."""
    from boxwright.plans.variants import compare_remaps as run
    return run(spark, root, _out(spark, "remaps", None))


def export_reports_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compare the boxes read back from CSV, COCO and YOLO exports with the conversion's."""
    from boxwright.plans.variants import export_reports_roundtrip as run
    return run(spark, root, _out(spark, "roundtrip", out))


def deduplicate_frames(spark: SparkSession, root: str, out: str | None = None, most: int = 3) -> DataFrame:
    """Drop near-identical camera frames before the split and convert what is left."""
    from boxwright.plans.variants import deduplicate_frames as run
    return run(spark, root, _out(spark, "distinct_frames", out), most)


def tile_dataset(spark: SparkSession, root: str, out: str | None = None, side: int = 128, step: int = 96,
                 share: float = 0.5) -> DataFrame:
    """Cut images into overlapping tiles with their boxes, for training at full resolution."""
    from boxwright.plans.variants import tile_dataset as run
    return run(spark, root, _out(spark, "tiles", out), side, step, share)


def suspect_labels(spark: SparkSession, root: str, least: int = 10, ratio: float = 0.5) -> DataFrame:
    """Boxes whose pixels fit another class better than their own, as a review list."""
    from boxwright.operators.common import broadcast_bounded
    from boxwright.operators.suspects import box_looks, suspect_labels as suspects
    from boxwright.plans.prepare import Conversion, final_boxes
    from boxwright.settings import checkpoint_root
    checkpoint_root(spark)
    ds = _ds(spark, root)
    paths = broadcast_bounded(ds.paired.select(F.col("image_path").alias("path")))
    files = ds.tables.image_files.join(paths, "path", "left_semi")
    return suspects(box_looks(final_boxes(ds, Conversion()), files).checkpoint(), least, ratio)
