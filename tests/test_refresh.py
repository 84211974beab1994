import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from boxwright import jobs
from boxwright.plans.prepare import Conversion, prepare_dataset
from boxwright.plans.refresh import current_boxes, latest_snapshot, refresh


@pytest.fixture(scope="module")
def cutoffs(spark, small):
    times = sorted(r[0] for r in spark.read.parquet(f"{small}/label_files.parquet").select("modified_at").collect())
    return times[len(times) // 3], times[2 * len(times) // 3], times[-6]


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_any_refreshes_give_the_result_of_a_full_conversion(spark, small, scratch, cutoffs):
    out, (first, second, late) = os.path.join(scratch, "refresh"), cutoffs
    refresh(spark, small, out, first, second)
    _, boxes = refresh(spark, small, out, first, late)  # deliveries between both runs must not be lost
    before = latest_snapshot(out)
    changes, boxes = refresh(spark, small, out, late)
    after = latest_snapshot(out)
    full = os.path.join(scratch, "full")
    assert same(boxes, prepare_dataset(spark, small, full, Conversion(reports=False)))
    for name, path in after.exports.items():
        with open(os.path.join(out, path), "rb") as mine, open(os.path.join(full, f"{name}_labels.csv"), "rb") as whole:
            assert mine.read() == whole.read()
    # A few late files touch a few buckets; the others keep their files.
    assert 0 < changes.count() < 6
    assert sum(before.labels[b] == after.labels[b] for b in before.labels) >= len(before.labels) - 5
    assert any(before.boxes[b] == after.boxes[b] for b in before.boxes)
    # Without new deliveries nothing is written anew.
    again, boxes_again = refresh(spark, small, out, None)
    last = latest_snapshot(out)
    assert again.isEmpty() and same(boxes, boxes_again)
    assert (last.labels, last.boxes, last.exports) == (after.labels, after.boxes, after.exports)
    assert same(current_boxes(spark, out), boxes)


def test_changes_between_the_default_cutoffs(spark, small):
    files = spark.read.parquet(f"{small}/label_files.parquet")
    start = dt.datetime(2026, 5, 1)
    stem = F.regexp_replace(F.substring_index("path", "/", -1), r"\.xml$", "")
    late = files.groupBy(stem.alias("stem")).agg(F.min("modified_at").alias("a"), F.max("modified_at").alias("b"))
    wanted = {(r.stem, "new" if r.a > start else "replaced") for r in late.collect() if r.b > start}
    assert {tuple(r) for r in jobs.refresh_after_revisions(spark, small).collect()} == wanted
