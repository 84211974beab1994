import os

import pytest
from pyspark.sql import functions as F

from boxwright import jobs
from boxwright.dataset import Dataset
from boxwright.operators import boxes as box_ops
from boxwright.operators import splits
from boxwright.operators import stats as stat_ops
from boxwright.operators.taxonomy import ClassMap
from helpers import MINI_CATALOG, T0, label_rows, mini_dataset, voc, write_tables


@pytest.fixture(scope="module")
def mini(spark, tmp_path_factory):
    return mini_dataset(spark, str(tmp_path_factory.mktemp("mini")))


def test_area_filter_and_buckets(spark, mini):
    assert jobs.filter_min_area(spark, mini, 256).count() == 5
    assert jobs.filter_min_area(spark, mini).count() == 7
    with pytest.raises(ValueError):
        jobs.filter_min_area(spark, mini, 0)
    b = jobs.size_buckets(spark, mini).agg(*[F.sum(c).alias(c) for c in ("tiny", "small", "medium", "large")]).first()
    assert (b["tiny"], b["small"], b["medium"], b["large"]) == (2, 2, 1, 2)


def test_general_stats_are_box_weighted(spark, mini):
    g = jobs.general_stats(spark, mini).first()
    assert g["images"] == 3
    assert g["avg_width"] == pytest.approx(822.857143, abs=1e-6)
    assert g["avg_height"] == pytest.approx(548.571429, abs=1e-6)


def test_class_stats(spark, mini):
    ds = Dataset(spark, mini)
    rows = {r["class_id"]: r for r in stat_ops.class_stats(ds.surviving(), ds.resolution()).collect()}
    assert rows[5]["avg_rel_x_center"] == pytest.approx(60.078125)
    assert rows[6]["examples"] == 0 and rows[6]["avg_rel_x_center"] == -1 and rows[6]["bbox_area_tiny"] == -1
    assert rows[5]["examples"] == rows[5]["bbox_area_small"] + rows[5]["bbox_area_large"] + \
        rows[5]["bbox_area_tiny"] + rows[5]["bbox_area_medium"]


def test_yolo_bounds_and_lines(spark, mini):
    checked = {(r["path"].split("/")[-1], r["obj_pos"]): r for r in jobs.yolo_bounds_check(spark, mini).collect()}
    assert checked[("b.xml", 1)]["reject_field"] == "x"
    assert checked[("b.xml", 1)]["reject_value"] == pytest.approx(1.015625)
    assert checked[("c.xml", 0)]["reject_field"] == "w"
    assert checked[("c.xml", 1)]["reject_field"] is None
    ds = Dataset(spark, mini)
    lines = {(r["stem"], r["obj_pos"]): r["line"] for r in box_ops.yolo_label_lines(ds.surviving()).collect()}
    assert lines[("b", 0)] == "3 0.003906 0.062500 0.007812 0.125000"


def test_coco_bbox_anchor(spark, mini):
    top = {(r["path"].split("/")[-1], r["obj_pos"]): r["bbox"] for r in jobs.coco_bbox(spark, mini).collect()}
    bottom = {(r["path"].split("/")[-1], r["obj_pos"]): r["bbox"]
              for r in jobs.coco_bbox(spark, mini, "bottom").collect()}
    assert top[("a.xml", 0)] == [10, 20, 16, 16] and bottom[("a.xml", 0)] == [10, 36, 16, 16]


def test_box_counts_match_files_once_and_skip_unpaired_images(spark, scratch, monkeypatch):
    # Made-up annotations: "twice" has two images, "empty" an empty one and "alone" none; "ok" repeats a box.
    box = (0, 10, 20, 26, 36)
    docs = [(stem, voc(f"{stem}.png", 640, 480, [box, box])) for stem in ("ok", "twice", "empty", "alone")]
    images = [(f"images/session={s}/{stem}.png", s, T0, size, b"png"[:size])
              for stem, s, size in (("ok", "s1", 3), ("twice", "s1", 3), ("twice", "s2", 3), ("empty", "s1", 0))]
    root = write_tables(spark, os.path.join(scratch, "in"), label_rows(docs), images, catalog=MINI_CATALOG)
    plans, split_by_ratio = [], splits.split_by_ratio

    def spied(paired, *args):
        plans.append(paired._jdf.queryExecution().optimizedPlan().toString())
        return split_by_ratio(paired, *args)

    monkeypatch.setattr(splits, "split_by_ratio", spied)
    assert [tuple(r) for r in jobs.box_counts(spark, root).collect()] == [(1, "train2018", 2)]
    # The split reads its images several times, so they must be a stored table by then.
    assert len(plans) == 1 and "Join" not in plans[0]


def test_distribution_and_worst_delta(spark, mini):
    ds = Dataset(spark, mini)
    assignment = spark.createDataFrame([("a", "train", 1, 1), ("b", "train", 1, 2), ("c", "val", 2, 3),
                                        ("d", "val", 2, 4)], "stem string, split string, split_pos int, pos bigint")
    counts = stat_ops.box_counts(ds.surviving(), assignment)
    dist = stat_ops.class_distribution(counts, ds.resolution(), ["train", "val"], [0.5, 0.5])
    rows = {(r["class_id"], r["split"]): r for r in dist.collect()}
    assert rows[(5, "train")]["n_boxes"] == 2 and rows[(5, "train")]["total"] == 3
    assert rows[(5, "train")]["delta"] == pytest.approx(50 - 200 / 3)
    assert rows[(6, "val")]["fraction"] == 0 and rows[(6, "val")]["delta"] == 0
    worst = stat_ops.worst_class_delta(dist, "train", min_boxes=2).collect()
    assert [(r["class_id"], round(r["delta"], 6)) for r in worst] == [(5, round(50 - 200 / 3, 6))]
    assert stat_ops.worst_class_delta(dist, "train", min_boxes=99).count() == 0


def test_stats_by_split_has_full(spark, mini):
    ds = Dataset(spark, mini)
    assignment = spark.createDataFrame([("a", "train"), ("b", "val"), ("a", "val")], "stem string, split string")
    rows = {r["split"]: r for r in stat_ops.stats_by_split(ds.surviving(), assignment).collect()}
    assert set(rows) == {"train", "val", "full"}
    assert rows["full"]["images"] == 2
    one = spark.createDataFrame([("a", "train")], "stem string, split string")
    assert {r["split"] for r in stat_ops.stats_by_split(ds.surviving(), one).collect()} == {"train"}


def test_unknown_classes_reported(spark, mini):
    assert jobs.unknown_class_boxes(spark, mini).count() == 0
    ds = Dataset(spark, mini)
    narrow = ds.resolution(ClassMap()).where(F.col("raw_id") != 5)
    assert box_ops.unknown_class_boxes(ds.boxes, narrow).count() == 0
    assert os.path.isdir(mini)
