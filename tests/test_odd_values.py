"""Single rows with extreme or unsafe values are reported or left out; they never stop a job."""

import os

from pyspark.sql import functions as F

from boxwright.dataset import Dataset
from boxwright.functions.geometry import coco_bbox, with_geometry
from boxwright.functions.text import digits_int
from boxwright.operators.ranking import boundary_bucket, string_boundaries
from boxwright.operators.stats import class_distribution_wide
from boxwright.sinks.media import write_crops


def test_huge_corners_give_null_sizes(spark):
    boxes = spark.createDataFrame([(-5, 0, 2147483647, 4), (1, 1, 3, 5)], "xmin int, ymin int, xmax int, ymax int")
    rows = with_geometry(boxes).withColumn("bbox", coco_bbox()).collect()
    assert (rows[0].bbox_w, rows[0].bbox_h, rows[0].area) == (None, 4, 4 * 2147483652)
    assert (rows[1].bbox_w, rows[1].bbox) == (2, [1, 1, 2, 4])


def test_class_text_with_line_end_is_no_number(spark):
    texts = spark.createDataFrame([("3",), ("3\n",), ("+3",)], "t string")
    assert [r[0] for r in texts.select(digits_int(F.col("t"))).collect()] == [3, None, None]


def test_sorted_stems_fall_into_even_ranges(spark):
    stems = spark.range(200_000).select(F.format_string("img%09d", "id").alias("stem"))
    bounds = string_boundaries(stems, "stem", n_buckets=16, sample_rows=2000)
    sizes = [r["count"] for r in stems.groupBy(boundary_bucket("stem", bounds)).count().collect()]
    assert len(sizes) == 16 and max(sizes) < 3 * 200_000 / 16


def test_wide_distribution_takes_any_set_name(spark, small):
    rows = spark.createDataFrame([(1, "v1.0 `a`", 5, 5, 1.0, 0.0)],
                                 "class_id int, split string, total long, n_boxes long, fraction double, delta double")
    wide = class_distribution_wide(rows, Dataset(spark, small).resolution(), ["v1.0 `a`"]).collect()[0]
    assert wide["n_v1.0 `a`"] == 5


def test_unsafe_and_empty_crops_are_reported(spark, scratch):
    pixel = bytearray([1, 2, 3])
    rows = [("0_x/a.png", 1, 1, False, pixel), ("0_x/../../b.png", 1, 1, False, pixel), ("0_x/c.png", 0, 0, True, None)]
    crops = spark.createDataFrame(rows, "rel_path string, crop_width int, crop_height int, empty boolean, pixels binary")
    out = os.path.join(scratch, "crops")
    write_crops(crops, ["0_x"], out)
    assert os.listdir(os.path.join(out, "0_x")) == ["a.png"]
    report = {r.rel_path: r.reason for r in spark.read.parquet(os.path.join(out, "_not_written")).collect()}
    assert report == {"0_x/../../b.png": "unsafe path", "0_x/c.png": "empty"}
