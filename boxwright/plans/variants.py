"""Jobs that export variants of a converted dataset: folds, grown lists, repeated and cleaned training data."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.dataset import Dataset
from boxwright.operators import doubles, frames, rebalance
from boxwright.operators import stats as stat_ops
from boxwright.operators import taxonomy as tax
from boxwright.operators.common import broadcast_bounded, with_scalars
from boxwright.operators.pixels import crop_objects, image_headers
from boxwright.operators.splits import shuffle_images
from boxwright.operators.tiles import tile_boxes
from boxwright.plans.prepare import Conversion, convert, final_boxes, persisted_dataset, write_export
from boxwright.settings import checkpoint_root
from boxwright.sinks import exports as ex
from boxwright.sinks import readback
from boxwright.sinks.files import write_ordered_text
from boxwright.sinks.media import write_crops
from boxwright.sources.split_lists import split_list_assignment
from boxwright.sources.voc import valid_boxes


def _stored(df: DataFrame, out: str, name: str) -> DataFrame:
    path = os.path.join(out, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def cross_validation_export(spark: SparkSession, root: str, out: str, k: int = 5,
                            params: Conversion = Conversion()) -> DataFrame:
    """Cut the images into ``k`` folds of whole sessions and export all rounds; returns ``stem, session, fold``.

    ``round_<f>`` holds the lists, boxes and class distribution of the round that
    validates on fold ``f`` and trains on all others.
    """
    ds = persisted_dataset(spark, root, os.path.join(out, "_work"), params.image_ext)
    folds = _stored(rebalance.session_folds(ds.paired, ds.annotations, k), out, "folds")
    train, val = params.split.split_names[0], params.split.split_names[-1]
    rounds = folds.join(shuffle_images(ds.paired), "stem").select(
        "stem", "pos", "fold", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("round"))
    name = F.when(F.col("fold") == F.col("round"), val).otherwise(train)
    assignment = _stored(rounds.select("stem", "pos", "round", name.alias("set"), F.concat(
        F.lit("round_"), F.col("round"), F.lit("/"), name).alias("split")), out, "rounds")
    names = [f"round_{f}/{s}" for f in range(1, k + 1) for s in (train, val)]
    lines = ex.split_list_lines(assignment)
    # The list names its set without the folder.
    title = F.when(F.col("line_no") == 1, F.regexp_replace("text", "^Set=round_[0-9]+/", "Set=")).otherwise(F.col("text"))
    ex.write_split_lists(lines.withColumn("text", title), out, names)
    surviving, res = ds.surviving(params.class_map, params.threshold), ds.resolution(params.class_map)
    ex.write_csv(ex.csv_rows(surviving, assignment), out, names)
    counts = stat_ops.box_counts(surviving, assignment).withColumns(
        {"round": F.split_part("split", F.lit("/"), F.lit(1)), "set": F.split_part("split", F.lit("/"), F.lit(2))})
    counts = _stored(counts, out, "box_counts")
    tables = [stat_ops.class_distribution(
        counts.where(F.col("round") == f"round_{f}").select("class_id", F.col("set").alias("split"), "n_boxes"), res,
        [train, val], [k - 1, 1]).withColumn("round", F.lit(f"round_{f}")) for f in range(1, k + 1)]
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table)
    columns = ["class_id", "split", "total", "n_boxes", "fraction", "target", "delta"]
    write_ordered_text(rows.withColumn("line", F.to_csv(F.struct(*columns))), "round", "line", ["class_id", "split_pos"],
                       os.path.join(out, "_parts-distribution"),
                       {f"round_{f}": os.path.join(out, f"round_{f}", "class_distribution.csv") for f in range(1, k + 1)},
                       ",".join(columns) + "\n")
    return folds.select("stem", "session", "fold")


def extend_split_lists(spark: SparkSession, root: str, out: str, seed: int = 42) -> DataFrame:
    """Share out unlisted images to the published sets and write the new lists; returns ``split, stem, added``.

    Listed stems without an image and label pair are written to ``unpaired``.
    """
    ds = persisted_dataset(spark, root, os.path.join(out, "_work"))
    listed = _stored(split_list_assignment(ds.tables.split_lines), out, "listed")
    listed.join(ds.paired, "stem", "left_anti").select("split", "stem").write.parquet(os.path.join(out, "unpaired"))
    result = _stored(rebalance.extended_lists(listed, ds.paired, seed), out, "extended")
    # Listed images keep their order, and new ones follow.
    places = result.join(listed, ["split", "stem"], "left").select("split", "stem", F.coalesce("pos", F.lit(1 << 40)).alias("pos"))
    names = [r[0] for r in listed.select("split").distinct().collect()]
    heads = result.select("split", F.lit(0).cast("long").alias("pos"), F.concat(F.lit("Set="), "split").alias("stem")).distinct()
    write_ordered_text(places.unionByName(heads), "split", "stem", ["pos", "stem"], os.path.join(out, "_parts-lists"),
                       ex.paths_per_set(out, names, "_file_list.txt"))
    return result


def repeat_rare_images(spark: SparkSession, root: str, out: str, share: float = 0.01, seed: int = 42,
                       params: Conversion = Conversion()) -> DataFrame:
    """List training images with rare classes several times; returns ``stem, rarest_id, class_images, repeats``.

    Writes the image list of every set, the training list in shuffled order, and
    each class's boxes before and after repeating.
    """
    ds = persisted_dataset(spark, root, os.path.join(out, "_work"), params.image_ext)
    assignment, names = ds.assignment(params.split), ds.split_names(params.split)
    boxes = _stored(final_boxes(ds, params).where(F.col("split") == names[0]), out, "training_boxes")
    images = assignment.where(F.col("split") == names[0]).select("stem")
    repeats = _stored(rebalance.image_repeats(images, boxes, share), out, "repeats")
    (boxes.join(repeats, "stem").groupBy("class_id").agg(F.count(F.lit(1)).alias("boxes"), F.sum("repeats").alias("repeated_boxes"))
     .write.parquet(os.path.join(out, "class_boxes")))
    copies = assignment.join(repeats.select("stem", "repeats"), "stem", "left").withColumn("copy", F.explode(
        F.sequence(F.lit(1), F.when(F.col("split") == names[0], F.col("repeats")).otherwise(1))))
    # Copies of an image are spread over the whole training list.
    key = F.when(F.col("split") == names[0], F.md5(F.concat_ws(":", F.lit(seed), "copy", "stem"))).otherwise("")
    entry = F.concat(F.lit(f"{params.prefix}/"), "split", F.lit("/"), "stem", F.lit(f".{params.image_ext}"))
    write_ordered_text(copies.select("split", "pos", key.alias("key"), entry.alias("line")), "split", "line", ["key", "pos"],
                       os.path.join(out, "_parts-images"), ex.paths_per_set(out, names, ".txt"))
    return repeats


def drop_double_boxes(spark: SparkSession, root: str, out: str, limit: float = 0.9,
                      params: Conversion = Conversion()) -> DataFrame:
    """Drop boxes that mark an object twice and export the rest; returns the dropped ones.

    Overlapping boxes of different classes are written to ``mixed_doubles`` and stay.
    """
    ds = persisted_dataset(spark, root, os.path.join(out, "_work"), params.image_ext)
    assignment, names = ds.assignment(params.split), ds.split_names(params.split)
    surviving = ds.surviving(params.class_map, params.threshold).join(assignment, "stem", "left_semi")
    dropped = _stored(doubles.double_boxes(surviving, limit), out, "dropped")
    doubles.mixed_doubles(surviving, limit).write.parquet(os.path.join(out, "mixed_doubles"))
    left = surviving.join(dropped.select("stem", "obj_pos"), ["stem", "obj_pos"], "left_anti")
    ex.write_csv(ex.csv_rows(left, assignment), out, names)
    return dropped


def boxes_per_class(ds: Dataset) -> DataFrame:
    """Valid boxes of paired images per raw class: ``raw_id, n``."""
    paths = ds.paired.select(F.col("label_path").alias("path"))
    counted = valid_boxes(ds.boxes).join(paths, "path", "left_semi").groupBy("raw_id").agg(F.count(F.lit(1)).alias("n"))
    return _stored(counted, ds.work, "class_boxes")


def compare_remaps(spark: SparkSession, root: str, work: str, rare: int = 100) -> DataFrame:
    """What every rule set keeps, drops and leaves rare over the boxes of all paired images."""
    ds = persisted_dataset(spark, root, work)
    counted = boxes_per_class(ds)
    rules = [("none", "")]
    for kind, table in (("id", ds.tables.id_rules), ("substring", ds.tables.substring_rules)):
        rules += [(kind, r[0]) for r in table.select("rule_set").distinct().collect()]
    results = None
    for kind, name in rules:
        res = ds.resolution(tax.ClassMap(remap=None if kind == "none" else (kind, name)))
        # Boxes are counted per raw class once; each rule set then joins these few rows.
        rows = counted.join(res.select("raw_id", "class_id", "status"), "raw_id", "full")
        final = rows.where("class_id is not null").groupBy("class_id").agg(F.sum("n").alias("n"))
        one = final.agg(F.count(F.lit(1)).alias("classes"), F.coalesce(F.sum("n"), F.lit(0)).alias("boxes"),
                        F.count_if(F.coalesce("n", F.lit(0)) == 0).alias("empty"),
                        F.count_if(F.coalesce("n", F.lit(0)) < rare).alias("rare"))
        rest = rows.agg(F.count_if(F.col("status") == "excluded").alias("excluded"),
                        F.count_if(F.col("status") == "conflict").alias("conflicts"),
                        F.coalesce(F.sum(F.when(F.col("class_id").isNull() & F.col("status").isNotNull(), F.col("n"))),
                                   F.lit(0)).alias("dropped"),
                        F.coalesce(F.sum(F.when(F.col("status").isNull(), F.col("n"))), F.lit(0)).alias("unknown"))
        shared = tax.duplicate_class_names(res).agg(F.count(F.lit(1)).alias("shared_names"))
        row = with_scalars(with_scalars(one, rest), shared).select(
            F.lit(kind).alias("kind"), F.lit(name).alias("rule_set"), "classes", "excluded", "conflicts", "shared_names",
            "boxes", "dropped", "unknown", "empty", "rare")
        results = row if results is None else results.unionByName(row)
    return results


def export_reports_roundtrip(spark: SparkSession, root: str, out: str, params: Conversion = Conversion()) -> DataFrame:
    """Export one conversion as CSV, COCO and YOLO, and count each box's copies in the files of all three.

    One row per distinct box of the conversion or of any export.  Boxes outside
    their declared image size are missing from YOLO files, as that format wants.
    """
    params = replace(params, class_map=replace(params.class_map, compact=True))
    ds = persisted_dataset(spark, root, os.path.join(out, "_work"), params.image_ext)
    names, paired = ds.split_names(params.split), ds.paired
    surviving = _stored(ds.surviving(params.class_map, params.threshold), out, "surviving")
    for kind in ("csv", "coco", "yolo"):
        write_export(surviving, ds.assignment(params.split), paired, ds.tables.image_files, ds.resolution(params.class_map),
                     names, os.path.join(out, kind), replace(params, export=kind))
    tables = {"n_boxes": surviving.join(ds.assignment(params.split).select("stem", "split"), "stem"),
              "n_csv": readback.csv_boxes(spark, os.path.join(out, "csv"), names),
              "n_coco": readback.coco_boxes(spark, os.path.join(out, "coco"), names),
              "n_yolo": readback.yolo_boxes(spark, os.path.join(out, "yolo"), names, paired)}
    rows = None
    for source, table in tables.items():
        counted = table.select(*readback.BOX, *[F.lit(int(n == source)).cast("long").alias(n) for n in tables])
        rows = counted if rows is None else rows.unionByName(counted)
    return rows.groupBy(*readback.BOX).agg(*[F.sum(n).alias(n) for n in tables])


def deduplicate_frames(spark: SparkSession, root: str, out: str, most: int = 3,
                       params: Conversion = Conversion()) -> DataFrame:
    """Drop near-identical images and convert the rest; returns ``stem, fingerprint, kept, kept_stem``.

    Images that do not decode cannot be compared and are left out.  ``dropped``
    lists each dropped image with the one kept instead.
    """
    checkpoint_root(spark)
    ds = persisted_dataset(spark, root, os.path.join(out, "_work"), params.image_ext)
    images = _stored(frames.image_fingerprints(ds.paired, ds.tables.image_files), out, "fingerprints")
    chosen = _stored(frames.choose_frames(images, most), out, "frames")
    chosen.where(~F.col("kept")).select("stem", "kept_stem").write.parquet(os.path.join(out, "dropped"))
    ds.paired = ds.paired.join(chosen.where("kept").select("stem"), "stem", "left_semi")
    convert(ds, out, params)
    return chosen


def tile_dataset(spark: SparkSession, root: str, out: str, side: int = 128, step: int = 96, share: float = 0.5,
                 params: Conversion = Conversion()) -> DataFrame:
    """Cut images into overlapping tiles and export them with their boxes.

    Tiles with a box are written as ``<set>/<stem>_<x>_<y>.png``.  Returns the
    boxes by tile; a box can be in several.
    """
    if params.export not in ("csv", "coco", "yolo"):
        raise ValueError("tiles are exported as csv, coco or yolo")
    checkpoint_root(spark)
    ds = persisted_dataset(spark, root, os.path.join(out, "_work"), params.image_ext)
    if params.export == "yolo":
        params = replace(params, class_map=replace(params.class_map, compact=True))
    names, files = ds.split_names(params.split), ds.tables.image_files
    paths = ds.paired.select("stem", F.col("image_path").alias("path"))
    sizes = image_headers(files).where("decodable").select(
        "path", F.col("width").alias("image_width"), F.col("height").alias("image_height")).join(paths, "path").drop("path")
    boxes = final_boxes(ds, params).join(sizes, "stem")
    tiles = _stored(tile_boxes(boxes, side, step, share), out, "tiles")
    name = F.concat_ws("_", "stem", "tile_x", "tile_y")
    cut = tiles.select("split", "stem", "tile_x", "tile_y", "tile_width", "tile_height").distinct().select(
        F.concat(F.col("split"), F.lit("/"), name, F.lit(".png")).alias("rel_path"), "stem", F.col("tile_x").alias("xmin"),
        F.col("tile_y").alias("ymin"), (F.col("tile_x") + F.col("tile_width")).alias("xmax"),
        (F.col("tile_y") + F.col("tile_height")).alias("ymax"))
    files_cut = files.join(broadcast_bounded(paths.select("path")), "path", "left_semi")
    write_crops(crop_objects(cut, files_cut, as_png=True).checkpoint(), names, out)
    # Each tile is an image of its own from here on, in the place of its image.
    surviving = tiles.withColumns({"width": F.col("tile_width"), "height": F.col("tile_height"),
                                   "filename": F.concat(name, F.lit(".png")), "stem": name}).withColumn("path", F.col("filename"))
    order = ds.assignment(params.split).select("stem", "split", "split_pos", "pos")
    images = tiles.select("stem", "split", "tile_x", "tile_y", "tile_width", "tile_height").distinct().join(
        order, ["stem", "split"]).withColumn("stem", name)
    images = _stored(images, out, "tile_images")
    places = images.select("stem", "split", "split_pos", "pos")
    listed = images.select("stem", F.concat("stem", F.lit(".png")).alias("image_path"), F.col("tile_width").alias("width"),
                           F.col("tile_height").alias("height")).distinct()
    # An image in several sets has the same tiles in each.
    write_export(surviving.drop("split").dropDuplicates(["stem", "obj_pos"]), places, listed, files, ds.resolution(params.class_map), names, out, params)
    return tiles.select("split", "stem", "tile_x", "tile_y", "obj_pos", "class_id", "xmin", "ymin", "xmax", "ymax")
