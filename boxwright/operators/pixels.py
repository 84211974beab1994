"""Pixel jobs over the image table: headers, channel moments, crops.

Image bytes stay where the scan put them: each job is a ``mapInArrow`` over
``(path, content)`` batches, so decoding runs in parallel tasks and only
small results (headers, moments, crop blocks) leave them.  Decoded pixels
are never shuffled.  Batches are capped in rows so a batch of large images
fits in a Python worker.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import sys

from boxwright.functions import png
from boxwright.functions.text import drop_extension, last_segment
from boxwright.operators.common import broadcast_bounded
from boxwright.worker import ship_by_value

# Rows per Arrow batch for jobs that carry image bytes.
IMAGE_BATCH_ROWS = 64

HEADER_SCHEMA = "path string, decodable boolean, width int, height int, channels int"
MOMENTS_SCHEMA = ("path string, pixels bigint, mean_r double, mean_g double, mean_b double, "
                  "var_r double, var_g double, var_b double, sum_sq_r double, sum_sq_g double, sum_sq_b double")
CROP_SCHEMA = ("rel_path string, stem string, crop_width int, crop_height int, empty boolean, pixels binary, "
               "image_width int, image_height int")


ship_by_value(png, sys.modules[__name__])


def limit_image_batches(spark) -> None:
    """Cap Arrow batches of image rows (the default of 10,000 rows is sized for scalars)."""
    current = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", "10000"))
    if current > IMAGE_BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(IMAGE_BATCH_ROWS))


# Inputs up to this estimated size are redistributed before CPU-heavy batch
# functions; larger inputs keep the partitioning of their scan.
SPREAD_MAX_BYTES = 2 << 30


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy batch functions work for every core.

    A table stored as one large file (or row group) scans as one busy task.
    When the plan's size estimate is small, a round-robin redistribution
    (cheap at that size) lets decoding use every core; large inputs are
    never shuffled for this and rely on the parallelism of their scan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return df.repartition(cores) if size <= SPREAD_MAX_BYTES else df


def image_stem():
    return drop_extension(last_segment(F.col("path")))


def _headers(batches):
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        dec, ws, hs, cs = [], [], [], []
        for data in contents:
            h = png.header(data) if data else None
            dec.append(h is not None)
            ws.append(h[0] if h else None)
            hs.append(h[1] if h else None)
            cs.append(h[2] if h else None)
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(dec, pa.bool_()), pa.array(ws, pa.int32()),
             pa.array(hs, pa.int32()), pa.array(cs, pa.int32())],
            names=["path", "decodable", "width", "height", "channels"])


def image_headers(image_files: DataFrame) -> DataFrame:
    """Per image file: whether it decodes, its pixel size and stored channel count."""
    limit_image_batches(image_files.sparkSession)
    heads = spread(image_files.select("path", "content")).mapInArrow(_headers, HEADER_SCHEMA)
    return heads.select("path", image_stem().alias("stem"), "decodable", "width", "height", "channels")


def channel_sums(rgb: np.ndarray) -> tuple[int, list[int], list[int]]:
    """Number of pixels, and each channel's exact sum and sum of squares."""
    levels = np.arange(256)
    counts = [np.bincount(rgb[..., i].ravel(), minlength=256) for i in range(3)]
    return rgb.shape[0] * rgb.shape[1], [int(c @ levels) for c in counts], [int(c @ levels**2) for c in counts]


def _moments(batches):
    for batch in batches:
        out = {k: [] for k in ("path", "pixels", "mean_r", "mean_g", "mean_b", "var_r", "var_g", "var_b",
                               "sum_sq_r", "sum_sq_g", "sum_sq_b")}
        for path, data in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            decoded = png.try_decode(data) if data else None
            if decoded is None:
                continue
            n, sums, squares = channel_sums(decoded[0])
            out["path"].append(path)
            out["pixels"].append(n)
            for c, total, square in zip("rgb", sums, squares):
                out[f"mean_{c}"].append(total / n)
                out[f"var_{c}"].append((n * square - total * total) / (n * n))
                out[f"sum_sq_{c}"].append(float(square))
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("path", pa.string()), ("pixels", pa.int64()),
            *[(f"mean_{c}", pa.float64()) for c in "rgb"], *[(f"var_{c}", pa.float64()) for c in "rgb"],
            *[(f"sum_sq_{c}", pa.float64()) for c in "rgb"]]))


def image_channel_moments(image_files: DataFrame) -> DataFrame:
    """Per decodable image: pixel count, mean and population variance of R, G, B,
    plus per-channel sums of squares (for pooled statistics)."""
    limit_image_batches(image_files.sparkSession)
    moments = spread(image_files.select("path", "content")).mapInArrow(_moments, MOMENTS_SCHEMA)
    return moments.select("path", image_stem().alias("stem"), *[c for c in moments.columns if c != "path"])


def dataset_channel_stats(moments: DataFrame, std: str = "within") -> DataFrame:
    """Normalisation constants per channel: the unweighted mean of image means and
    a deviation that is ``within`` (root of the mean image variance) or
    ``pooled`` (population deviation over all pixels of all images)."""
    if std not in ("within", "pooled"):
        raise ValueError("std must be 'within' or 'pooled'")
    aggs = []
    for c in "rgb":
        aggs += [F.avg(f"mean_{c}").alias(f"m_{c}"), F.avg(f"var_{c}").alias(f"v_{c}"),
                 F.sum(F.col(f"mean_{c}") * F.col("pixels")).alias(f"s_{c}"), F.sum(f"sum_sq_{c}").alias(f"q_{c}")]
    aggs.append(F.sum("pixels").alias("n"))
    totals = moments.agg(*aggs)
    rows = []
    for c in "rgb":
        if std == "within":
            dev = F.sqrt(F.col(f"v_{c}"))
        else:
            mu = F.col(f"s_{c}") / F.col("n")
            dev = F.sqrt(F.greatest(F.col(f"q_{c}") / F.col("n") - mu * mu, F.lit(0.0)))
        rows.append(F.struct(F.lit(c).alias("channel"), F.col(f"m_{c}").alias("mean"), dev.alias("std")))
    return totals.where(F.col("n") > 0).select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def _crops(batches, as_png=False):
    held = "content" if as_png else "pixels"
    for batch in batches:
        out = {k: [] for k in ("rel_path", "stem", "crop_width", "crop_height", "empty", held,
                               "image_width", "image_height")}
        for data, stem, boxes in zip(batch.column("content").to_pylist(), batch.column("stem").to_pylist(),
                                     batch.column("boxes").to_pylist()):
            decoded = png.try_decode(data) if data else None
            if decoded is None:
                continue
            rgb = decoded[0]
            h, w = rgb.shape[:2]
            for b in boxes:
                x0, x1 = sorted((b["xmin"], b["xmax"]))
                y0, y1 = sorted((b["ymin"], b["ymax"]))
                x0, x1 = min(max(x0, 0), w), min(max(x1, 0), w)
                y0, y1 = min(max(y0, 0), h), min(max(y1, 0), h)
                cw, ch = x1 - x0, y1 - y0
                out["rel_path"].append(b["rel_path"])
                out["stem"].append(stem)
                out["crop_width"].append(cw)
                out["crop_height"].append(ch)
                out["empty"].append(cw == 0 or ch == 0)
                crop = rgb[y0:y1, x0:x1]
                out[held].append(b"" if not cw or not ch else png.encode_rgb(crop) if as_png else crop.tobytes())
                out["image_width"].append(w)
                out["image_height"].append(h)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("rel_path", pa.string()), ("stem", pa.string()), ("crop_width", pa.int32()),
            ("crop_height", pa.int32()), ("empty", pa.bool_()), (held, pa.binary()),
            ("image_width", pa.int32()), ("image_height", pa.int32())]))


def crop_objects(manifest: DataFrame, image_files: DataFrame, as_png: bool = False) -> DataFrame:
    """Cut every manifest box out of its image (corners ordered and clamped).

    Crops are blocks of RGB bytes in ``pixels``, or with ``as_png`` PNG files in
    ``content``, which take far less room.

    Boxes are grouped per stem (one image's boxes), matched to one decodable
    image file per stem, and each image is decoded once.  Boxes go to the image
    scan where their size allows, so that no image bytes are shuffled.
    """
    limit_image_batches(manifest.sparkSession)
    per_stem = manifest.groupBy("stem").agg(
        F.collect_list(F.struct("rel_path", "xmin", "ymin", "xmax", "ymax")).alias("boxes"))
    named = image_files.select("path", image_stem().alias("stem")).join(per_stem.select("stem"), "stem", "left_semi")
    files = named.groupBy("stem").agg(F.min("path").alias("path"), F.collect_list("path").alias("paths"))
    # Only stems with several files need a look at which of them decode.
    twins = files.where(F.size("paths") > 1).select(F.explode("paths").alias("path"))
    sound = (image_headers(image_files.join(broadcast_bounded(twins), "path", "left_semi")).where("decodable")
             .groupBy("stem").agg(F.min("path").alias("path")))
    chosen = files.where(F.size("paths") == 1).select("stem", "path").unionByName(sound)
    boxes = broadcast_bounded(chosen.join(per_stem, "stem"))
    with_bytes = image_files.select("path", "content").join(boxes, "path")
    schema = CROP_SCHEMA.replace("pixels", "content") if as_png else CROP_SCHEMA
    return with_bytes.select("stem", "content", "boxes").mapInArrow(lambda batches: _crops(batches, as_png), schema)


def dimension_mismatches(paired: DataFrame, headers: DataFrame) -> DataFrame:
    """Paired images whose decoded size differs from the declared size."""
    decoded = headers.where("decodable").select(F.col("path").alias("image_path"),
                                                F.col("width").alias("image_width"),
                                                F.col("height").alias("image_height"))
    joined = paired.join(decoded, "image_path")
    differs = (F.col("width").isNull() | F.col("height").isNull()
               | (F.col("width") != F.col("image_width")) | (F.col("height") != F.col("image_height")))
    return joined.where(differs).select(
        "stem", F.col("width").alias("declared_width"), F.col("height").alias("declared_height"),
        "image_width", "image_height")
