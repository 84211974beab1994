import json
import os

import pytest
from helpers import MINI_CATALOG, T0, label_rows, voc, write_tables
from pyspark.sql import functions as F

from boxwright import jobs
from boxwright.sinks import exports
from boxwright.sinks.files import UnsafePath, check_rel_path, write_named_files
from boxwright.sinks.media import read_tfrecord_file
from boxwright.sources.split_lists import split_list_assignment


def test_rel_paths_are_checked():
    assert check_rel_path("a/b.txt") == "a/b.txt"
    for bad in ("/etc/x", "../x", "a/../b", "", "a//b"):
        with pytest.raises(UnsafePath):
            check_rel_path(bad)


def test_named_files(spark, scratch):
    df = spark.createDataFrame([("a/x.txt", b"1"), ("b/y.txt", b""), ("a/z.txt", b"zz")], "rel_path string, content binary")
    write_named_files(df.repartition(2), scratch)
    assert open(os.path.join(scratch, "a/x.txt"), "rb").read() == b"1"
    assert os.path.getsize(os.path.join(scratch, "b/y.txt")) == 0
    assert not os.path.exists(os.path.join(scratch, "_staging"))


def test_csv_round_trip(spark, small, scratch):
    rows = jobs.write_csv_export(spark, small, out=scratch)
    for split in ("train2018", "val2018"):
        back = exports.read_csv_export(spark, scratch, split)
        mine = rows.where(F.col("split") == split).drop("split")
        assert back.exceptAll(mine).count() == 0 and mine.exceptAll(back).count() == 0
        with open(os.path.join(scratch, f"{split}_labels.csv"), encoding="utf-8") as fh:
            assert fh.readline() == "filename,width,height,class,xmin,ymin,xmax,ymax\n"


def test_split_lists_round_trip(spark, small, scratch):
    lines = jobs.write_split_lists(spark, small, out=scratch)
    assignment = jobs.split_by_ratio(spark, small)
    text = []
    for split in ("train2018", "val2018"):
        with open(os.path.join(scratch, f"{split}_file_list.txt"), encoding="utf-8") as fh:
            body = fh.read().split("\n")[:-1]
        assert body[0] == f"Set={split}"
        text += [(f"lists/{split}.txt", i + 1, t) for i, t in enumerate(body)]
    back = split_list_assignment(spark.createDataFrame(text, "list_file string, line_no int, text string"))
    assert sorted((r["split"], r["stem"]) for r in back.collect()) == \
        sorted((r["split"], r["stem"]) for r in assignment.collect())
    assert lines.count() == assignment.count() + 2


def test_coco_export_loads(spark, small, scratch):
    summary = {r["split"]: r for r in jobs.write_coco_export(spark, small, out=scratch).collect()}
    for split, row in summary.items():
        with open(os.path.join(scratch, "annotations", f"instances_{split}.json"), encoding="utf-8") as fh:
            doc = json.load(fh)
        assert set(doc) == {"info", "licenses", "images", "annotations", "categories"}
        assert len(doc["images"]) == row["images"] and len(doc["annotations"]) == row["annotations"]
        ids = [a["id"] for a in doc["annotations"]]
        if ids:
            assert min(ids) == row["min_annotation_id"] and max(ids) == row["max_annotation_id"]
        assert [i["id"] for i in doc["images"]] == list(range(1, len(doc["images"]) + 1))
    index = jobs.verify_coco_export(spark, small, out=os.path.join(scratch, "v")).orderBy("idx").collect()
    assert index[0]["name"] == "__background__" and index[1]["idx"] == 1


def test_yolo_export(spark, small, scratch):
    files = jobs.write_yolo_export(spark, small, out=scratch).collect()
    for r in files[:50]:
        with open(os.path.join(scratch, r["rel_path"]), encoding="utf-8") as fh:
            assert fh.read() == r["content"]
    with open(os.path.join(scratch, "dataset.names"), encoding="utf-8") as fh:
        names = fh.read()
    assert not names.endswith("\n")
    with open(os.path.join(scratch, "dataset.data"), encoding="utf-8") as fh:
        data = fh.read()
    assert "valid = data/val2018.txt" in data and data.startswith("classes = ")
    with open(os.path.join(scratch, "train2018.txt"), encoding="utf-8") as fh:
        assert all(line.startswith("data/train2018/") for line in fh.read().splitlines())


def test_yolo_export_converts_texts_once_and_keeps_odd_images(spark, scratch):
    # Made-up annotations: a repeated box, one outside its image, an unknown image width, and no objects.
    box, outside = (0, 10, 20, 26, 36), (0, 600, 400, 700, 500)
    docs = [("a", voc("a.png", 640, 480, [box, outside, box])), ("b", voc("b.png", "", 480, [box])),
            ("c", voc("c.png", 640, 480, []))]
    images = [(f"images/session=s1/{stem}.png", "s1", T0, 3, b"png") for stem, _ in docs]
    root = write_tables(spark, os.path.join(scratch, "in"), label_rows(docs), images, catalog=MINI_CATALOG)
    out = os.path.join(scratch, "out")
    files = jobs.write_yolo_export(spark, root, out=out)
    line = "0 0.028125 0.058333 0.025000 0.033333\n"
    assert sorted((r["stem"], r["content"], r["n_lines"]) for r in files.collect()) == [
        ("a", line + line, 2), ("b", "", 0), ("c", "", 0)]
    rejects = spark.read.csv(os.path.join(out, "bounds_rejects"), header=True).collect()
    assert [tuple(r) for r in rejects] == [("train2018", "x", "2")]
    # The result is read from the stored label files, not made from annotation texts again.
    assert "rlike" not in files._jdf.queryExecution().optimizedPlan().toString().lower()


def test_label_map_round_trip(spark, small, scratch):
    rows = jobs.write_label_map(spark, small, out=scratch)
    back = exports.read_label_map(spark, os.path.join(scratch, "label_map.json"), id_base=1)
    assert sorted(back.collect()) == sorted(rows.collect())
    with open(os.path.join(scratch, "label_id_mapping.json"), encoding="utf-8") as fh:
        assert "old_id_to_new_id" in json.load(fh)


def test_tfrecord_records_read_back(spark, small, scratch):
    counts = {r["split"]: r["records"] for r in jobs.write_tfrecord_export(spark, small, out=scratch).collect()}
    for split, n in counts.items():
        folder = os.path.join(scratch, split)
        records = sum(len(read_tfrecord_file(os.path.join(folder, f))) for f in os.listdir(folder))
        assert records == n
    assert open(os.path.join(scratch, "label_map.pbtxt"), encoding="utf-8").read().startswith("item {\n  id: 1\n")


def test_export_images_restarts(spark, small, scratch):
    first = jobs.export_images(spark, small, out=scratch).collect()
    assert {r["action"] for r in first} == {"copied"}
    second = jobs.export_images(spark, small, out=scratch).collect()
    assert {r["action"] for r in second} == {"skipped"}
    assert len(first) == len(second)


def test_conversion_over_predefined_lists(spark, small, scratch):
    from boxwright.dataset import Dataset, ListSplit
    from boxwright.operators.taxonomy import ClassMap
    from boxwright.plans.prepare import Conversion, prepare_dataset
    out = os.path.join(scratch, "lists")
    boxes = prepare_dataset(spark, small, out, Conversion(class_map=ClassMap(remap=("id", "dedupe")),
                                                          split=ListSplit()))
    listed = Dataset(spark, small, persist=False).assignment(ListSplit())
    sets = sorted(r[0] for r in listed.select("split").distinct().collect())
    assert sorted(r[0] for r in boxes.select("split").distinct().collect()) == sets
    for name in sets:
        assert os.path.exists(os.path.join(out, f"{name}_labels.csv"))
        assert os.path.exists(os.path.join(out, f"{name}_file_list.txt"))
    # Every converted box belongs to a stem listed in its set.
    assert boxes.join(listed, ["stem", "split"], "left_anti").count() == 0
