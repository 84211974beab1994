"""Unusual XML documents, image twins, set names and defaults."""

import os

import numpy as np
import pytest
from helpers import MINI_CATALOG, T0, label_rows, mini_dataset, png_bytes, voc, write_tables

from boxwright import jobs
from boxwright.dataset import ListSplit
from boxwright.plans.prepare import Conversion, prepare_dataset

BOX = "<object><name>1</name><bndbox><xmin>1</xmin><ymin>2</ymin><xmax>50</xmax><ymax>60</ymax></bndbox></object>"
DOCUMENTS = {
    "comment_after": (f"<annotation>{BOX}</annotation>\n<!-- checked -->\n<?done?>", None),
    "two_roots": (f"<annotation>{BOX}</annotation><annotation/>", "malformed"),
    "text_after": (f"<annotation>{BOX}</annotation>junk", "malformed"),
    "junk_after_other_root": ("<foo></foo>junk", "malformed"),
    "other_root": ("<foo><annotation/></foo>", "wrong_root"),
    "crossed_tags": ("<annotation><a><b></a></b></annotation>", "malformed"),
    "bare_ampersand": ("<annotation><filename>a&b</filename></annotation>", "malformed"),
    "declared_otherwise": (f'﻿<?xml version="1.0" encoding="latin-1"?><!DOCTYPE annotation><annotation>{BOX}</annotation>', None),
    "commented_tags": (f"<annotation><!-- <object> --><![CDATA[</annotation>]]>{BOX}</annotation>", None),
    "other_second_root": ("<annotation/><!-- a --><foo/><!-- b -->", "malformed"),
    "two_other_roots": ("<foo/><foo/>", "malformed"),
    "repeated_attribute": ('<annotation a="1" a="2"/>', "malformed"),
    "nested_name": (f"<annotation><annotation/>{BOX}</annotation >", None),
    "text_only": ("annotation", "malformed"),
    "blank": (" \n", "empty"),
}


def test_form_of_documents(spark, scratch):
    rows = label_rows([(stem, text) for stem, (text, _) in DOCUMENTS.items()])
    root = write_tables(spark, scratch, rows, catalog=MINI_CATALOG)
    corrupt = {r.stem: r.reason for r in jobs.corrupt_label_files(spark, root, out=f"{scratch}/out").collect()}
    assert corrupt == {stem: reason for stem, (_, reason) in DOCUMENTS.items() if reason}
    kept = spark.read.parquet(f"{scratch}/out/quarantine")
    assert {r.stem: r.content for r in kept.collect()} == {stem: DOCUMENTS[stem][0] for stem in corrupt}
    boxes = {r.path for r in jobs.voc_boxes(spark, root).collect()}
    assert len(boxes) == len(DOCUMENTS) - len(corrupt)


def test_crops_come_from_the_twin_that_decodes(spark, scratch):
    image = png_bytes(np.arange(64 * 64 * 3, dtype=np.uint8).reshape(64, 64, 3))
    files = [(f"images/session=s/{name}", "s", T0, len(data), data)
             for name, data in (("a.PNG", b""), ("a.png", image), ("b.png", b"broken"))]
    labels = label_rows([(stem, voc(f"{stem}.png", 64, 64, [(1, 0, 0, 60, 60)])) for stem in "ab"])
    root = write_tables(spark, scratch, labels, files, catalog=MINI_CATALOG)
    assert [(r.stem, r.crop_width) for r in jobs.crop_objects(spark, root).collect()] == [("a", 60)]


def test_reports_over_set_names_with_dots(spark, scratch):
    root = mini_dataset(spark, scratch)
    lines = [("l", 1, "Set=v1.0"), ("l", 2, "a"), ("l", 3, "b"), ("m", 1, "Set=no boxes"), ("m", 2, "d")]
    spark.createDataFrame(lines, "list_file string, line_no int, text string").write.mode("overwrite").parquet(
        f"{root}/split_lines.parquet")
    written = {r.report: r.rows for r in jobs.write_reports(spark, root, out=f"{scratch}/out", split=ListSplit()).collect()}
    assert written == {"class_distribution": 6, "image_stats": 3, **{
        f"{s}_{kind}_stats": n for s in ("v1.0", "no boxes", "full") for kind, n in (("general", 1), ("class", 6))}}
    with open(f"{scratch}/out/class_distribution.csv", encoding="utf-8") as file:
        assert file.readline().startswith("class id,class,#bbox,#bbox in no boxes,")
    with open(f"{scratch}/out/no boxes_general_stats.csv", encoding="utf-8") as file:
        assert file.read().splitlines()[1] == "0,,,,,,"


def test_yolo_conversion_with_default_classes(spark, small, scratch):
    out = os.path.join(scratch, "yolo")
    boxes = prepare_dataset(spark, small, out, Conversion(export="yolo", reports=False))
    ids = {r[0] for r in boxes.select("class_id").distinct().collect()}
    with open(f"{out}/dataset.names", encoding="utf-8") as file:
        assert max(ids) <= len(file.read().split("\n"))
    assert os.path.isdir(f"{out}/bounds_rejects")
    with pytest.raises(ValueError, match="unknown export format"):
        prepare_dataset(spark, small, os.path.join(scratch, "none"), Conversion(export="xml"))
    assert not os.path.exists(os.path.join(scratch, "none"))
