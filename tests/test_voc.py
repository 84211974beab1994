import os
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from boxwright import jobs
from boxwright.dataset import Dataset
from boxwright.sources.voc import explode_boxes, parse_annotations
from helpers import label_rows, voc, write_tables

DOCS = [
    ("plain", voc("plain.png", 640, 480, [("3", 1, 2, 30, 40), ("007", 5, 5, 9, 9)])),
    ("padded", voc("padded.png", " 640 ", "480", [(" 3 ", 1, 2, 3, 4), ("car", 1, 2, 3, 4), ("-1", 1, 2, 3, 4),
                                                  ("", 1, 2, 3, 4), ("4.0", 1, 2, 3, 4),
                                                  ("99999999999", 1, 2, 3, 4)])),
    ("corners", voc("corners.png", 100, 100, [("1", "10.5", 2, " 7 ", "-3")])),
    ("reordered", '<annotation><filename>r.png</filename><size><height>5</height><width>6</width></size>'
                  '<object><bndbox><ymax>4</ymax><xmax>3</xmax><ymin>2</ymin><xmin>1</xmin></bndbox>'
                  '<name>2</name></object></annotation>'),
    ("noname", '<annotation verified="no"><filename>n.png</filename><object><bndbox><xmin>1</xmin>'
               '<ymin>1</ymin><xmax>2</xmax><ymax>2</ymax></bndbox></object></annotation>'),
    ("emptyattr", voc("e.png", 10, 10, [], verified="")),
    ("unverified", voc("u.png", 10, 10, [], verified=None)),
    ("empty", ""),
    ("blank", "  \n "),
    ("truncated", '<annotation><filename>t.png</filename><size><width>1'),
    ("otherroot", '<annotation_v2 verified="yes"><filename>z.png</filename></annotation_v2>'),
]


def _parsed(spark, tmp):
    root = write_tables(spark, os.path.join(tmp, "t"), label_rows(DOCS))
    ds = Dataset(spark, root)
    return {r["stem"]: r for r in ds.annotations.collect()}, ds.boxes.collect()


def test_annotation_fields(spark, scratch):
    ann, _ = _parsed(spark, scratch)
    assert ann["empty"]["reason"] == "empty" and ann["blank"]["reason"] == "empty"
    assert ann["truncated"]["reason"] == "malformed"
    assert ann["otherroot"]["reason"] == "wrong_root"
    for stem in ("empty", "blank", "truncated", "otherroot"):
        assert ann[stem]["corrupt"] and ann[stem]["width"] is None and ann[stem]["n_objects"] is None
    assert ann["padded"]["width"] == 640 and ann["padded"]["height"] == 480
    assert ann["reordered"]["width"] == 6 and ann["reordered"]["height"] == 5
    assert ann["emptyattr"]["verified"] is True and ann["noname"]["verified"] is True
    assert ann["unverified"]["verified"] is False
    assert ann["emptyattr"]["n_objects"] == 0
    assert ann["plain"]["filename"] == "plain.png"


def test_box_fields(spark, scratch):
    _, boxes = _parsed(spark, scratch)
    by = {(r["stem"], r["obj_pos"]): r for r in boxes}
    assert by[("plain", 1)]["raw_id"] == 7
    texts = [by[("padded", i)]["name_text"] for i in range(6)]
    assert texts == [" 3 ", "car", "-1", "", "4.0", "99999999999"]
    assert all(by[("padded", i)]["raw_id"] is None for i in range(6))
    c = by[("corners", 0)]
    assert (c["xmin"], c["ymin"], c["xmax"], c["ymax"]) == (None, 2, 7, -3)
    r = by[("reordered", 0)]
    assert (r["xmin"], r["ymin"], r["xmax"], r["ymax"], r["raw_id"]) == (1, 2, 3, 4, 2)
    assert by[("noname", 0)]["name_text"] == "" and by[("noname", 0)]["raw_id"] is None


def test_validators(spark, scratch):
    root = write_tables(spark, os.path.join(scratch, "t"), label_rows(DOCS))
    bad = {(r["path"].split("/")[-1], r["obj_pos"]): r["bad_fields"] for r in jobs.bad_corner_boxes(spark, root).collect()}
    assert bad[("corners.xml", 0)] == "xmin"
    tokens = jobs.class_token_violations(spark, root).collect()
    assert len(tokens) == 7
    unverified = sorted(r["stem"] for r in jobs.unverified_annotations(spark, root).collect())
    assert unverified == ["reordered", "unverified"]


def _et_parse(content):
    """Straightforward single-file parse with the standard library."""
    if not content.strip():
        return None
    try:
        root = ET.fromstring(content)
    except ET.ParseError:
        return None
    if root.tag != "annotation":
        return None
    objs = []
    for o in root.findall("object"):
        bb = o.find("bndbox")

        def num(tag):
            t = None if bb is None else bb.findtext(tag)
            t = None if t is None else t.strip()
            if t is None or not t.lstrip("+-").isdigit() or t.count("-") + t.count("+") > 1:
                return None
            if t[0] in "+-" and not t[1:].isdigit():
                return None
            return int(t)
        name = o.findtext("name") or ""
        raw = int(name) if name.isascii() and name.isdigit() and int(name) < 2 ** 31 else None
        objs.append((name, raw, num("xmin"), num("ymin"), num("xmax"), num("ymax")))
    return root.get("verified") is not None, root.findtext("filename"), objs


def test_parse_matches_standard_library(spark, small):
    table = pq.read_table(os.path.join(small, "label_files.parquet")).to_pylist()
    newest = {}
    for r in table:
        if r["path"] not in newest or r["modified_at"] > newest[r["path"]]["modified_at"]:
            newest[r["path"]] = r
    ds = Dataset(spark, small)
    ann = {r["path"]: r for r in ds.annotations.collect()}
    boxes = {}
    for r in ds.boxes.collect():
        boxes.setdefault(r["path"], []).append(r)
    assert set(ann) == set(newest)
    for path, row in newest.items():
        expected = _et_parse(row["content"])
        got = ann[path]
        assert got["corrupt"] == (expected is None), path
        if expected is None:
            continue
        assert got["verified"] == expected[0] and got["filename"] == expected[1]
        mine = [(b["name_text"], b["raw_id"], b["xmin"], b["ymin"], b["xmax"], b["ymax"])
                for b in sorted(boxes.get(path, []), key=lambda b: b["obj_pos"])]
        assert mine == expected[2], path


def test_current_version_is_newest(spark, scratch):
    old = voc("x.png", 10, 10, [("1", 0, 0, 5, 5)])
    new = voc("x.png", 10, 10, [("2", 0, 0, 5, 5), ("3", 1, 1, 4, 4)])
    rows = label_rows([("x", new)], minutes=10) + label_rows([("x", old)]) + label_rows([("x", new)], minutes=10)
    root = write_tables(spark, os.path.join(scratch, "t"), rows)
    cur = jobs.voc_annotations(spark, root).collect()
    assert len(cur) == 1 and cur[0]["n_objects"] == 2
    revs = jobs.label_file_revisions(spark, root).collect()
    assert revs[0]["versions"] == 2 and revs[0]["first_objects"] == 1 and revs[0]["current_objects"] == 2
    assert revs[0]["changed_boxes"] == 2


def test_contents_are_not_broadcast(spark, scratch):
    write_tables(spark, scratch, label_files=label_rows([(f"a{i}", voc("a.png", 10, 10, [])) for i in range(5)]))
    current = Dataset(spark, scratch).current
    # Even a small table: its contents take far more room than its files.
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_parse_runs_once_per_row(spark, small):
    boxes = Dataset(spark, small, persist=False).boxes
    plan = boxes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_xml(") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert F is not None
