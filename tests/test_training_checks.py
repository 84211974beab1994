"""Detector scores, tiles, near-identical frames and exports read back, against plain Python."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from helpers import T0, label_rows, png_bytes, voc, write_tables

from boxwright import jobs
from boxwright.functions import png
from boxwright.operators.frames import alike_pairs, choose_frames, fingerprint
from boxwright.operators.pixels import crop_objects
from boxwright.operators.suspects import box_looks, suspect_labels
from boxwright.operators.tiles import tile_boxes

BOX = "stem string, class_id int, obj_pos int, xmin int, ymin int, xmax int, ymax int"


def iou(a, b):
    w, h = min(a[2], b[2]) - max(a[0], b[0]), min(a[3], b[3]) - max(a[1], b[1])
    shared = max(w, 0) * max(h, 0)
    return shared / ((a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - shared)


def test_boxes_by_tile(spark):
    draw = random.Random(5)
    rows = []
    for i in range(200):
        w, h = draw.choice([(50, 300), (128, 129), (400, 97), (1, 1), (224, 320)])
        x, y = draw.randrange(-40, w + 20), draw.randrange(-40, h + 20)
        rows.append((i, w, h, x, y, x + draw.choice([-3, 0, 1, 20, 90, 500]), y + draw.choice([1, 15, 60, 300])))
    rows.append((999, 224, 320, -2**31, -2**31, 2**31 - 1, 2**31 - 1))
    table = spark.createDataFrame(rows, "id int, image_width int, image_height int, xmin int, ymin int, xmax int, ymax int")

    def starts(n, side, step):
        return sorted({*(a for a in range(0, n, step) if a + side < n), max(n - side, 0)})

    for side, step, share in ((128, 96, 0.5), (64, 64, 0.2), (100, 7, 1.0)):
        wanted = set()
        for i, w, h, x0, y0, x1, y1 in rows:
            for tx in starts(w, side, step):
                for ty in starts(h, side, step):
                    a, b = max(x0, tx), max(y0, ty)
                    c, d = min(x1, tx + side, w), min(y1, ty + side, h)
                    if x0 < x1 and y0 < y1 and a < c and b < d and (c - a) * (d - b) >= share * (x1 - x0) * (y1 - y0):
                        wanted.add((i, tx, ty, a - tx, b - ty, c - tx, d - ty))
        got = tile_boxes(table, side, step, share).select("id", "tile_x", "tile_y", "xmin", "ymin", "xmax", "ymax").collect()
        assert len(got) == len(wanted) and {tuple(r) for r in got} == wanted


def test_fingerprint_compares_cell_means():
    draw = np.random.default_rng(2)
    for h, w in ((1, 1), (3, 5), (8, 9), (20, 31), (64, 64)):
        rgb = draw.integers(0, 4, (h, w, 3), np.uint8)
        cells = {}
        for y in range(h):
            for x in range(w):
                cells.setdefault((8 * y // h, 9 * x // w), []).append(int(rgb[y, x].sum()))

        def mean(row, column):
            own = cells.get((row, column), [0])
            return sum(own) / len(own)

        assert fingerprint(rgb) == "".join("01"[mean(r, c) > mean(r, c + 1)] for r in range(8) for c in range(8))


def test_pieces_of_fingerprints_are_not_broadcast(spark):
    # A table of known, small size, as a stored one is.
    prints = spark.range(1000).selectExpr("lpad(bin(xxhash64(id)), 64, '0') as fingerprint")
    plan = alike_pairs(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_alike_frames_leave_one(spark):
    draw = random.Random(7)
    prints = []
    for _ in range(12):
        centre = draw.getrandbits(64)
        for _ in range(25):
            prints.append(centre)
            for _ in range(draw.randrange(4)):
                prints[-1] ^= 1 << draw.randrange(64)
    # A chain in which only neighbours are alike, and exact copies.
    prints += [(1 << 3 * i) - 1 for i in range(21)] + [prints[0]] * 30
    images = spark.createDataFrame([(f"f{i}", f"{p:064b}") for i, p in enumerate(prints)], "stem string, fingerprint string")
    rows = {r.stem: r for r in choose_frames(images).collect()}
    kept = [int(r.fingerprint, 2) for r in rows.values() if r.kept]
    assert len(rows) == len(prints)
    assert all((a ^ b).bit_count() > 3 for i, a in enumerate(kept) for b in kept[:i])
    for r in rows.values():
        other = rows[r.kept_stem]
        assert other.kept and (int(r.fingerprint, 2) ^ int(other.fingerprint, 2)).bit_count() <= 3
        assert r.kept == (r.stem == r.kept_stem)
    again = choose_frames(images.join(spark.createDataFrame([(s,) for s, r in rows.items() if r.kept], "stem string"), "stem"))
    assert again.where("not kept").isEmpty() and again.count() == len(kept)
    assert choose_frames(images.where("false")).isEmpty()


@pytest.fixture()
def street(spark, tmp_path):
    """Six images, two of them alike, with boxes of every kind."""
    draw = np.random.default_rng(4)
    pixels = [draw.integers(0, 255, (90, 150, 3), np.uint8) for _ in range(5)]
    pixels.append(pixels[0].copy())
    boxes = [(0, 5, 5, 30, 40), (1, 5, 5, 30, 40), (1, 5, 5, 30, 40), (1, 100, 50, 149, 90), (0, 140, 80, 170, 99), (0, 9, 9, 9, 12)]
    stems = ["_a", ".b", "c d", "é", "e.x", "f"]
    docs = [(s, voc(f"{s}.png", 150, 90, boxes[i % 3:])) for i, s in enumerate(stems)]
    images = []
    for stem, rgb in zip(stems, pixels):
        data = png_bytes(rgb)
        images.append((f"images/session=s1/{stem}.png", "s1", T0, len(data), data))
    return write_tables(spark, str(tmp_path / "tables"), label_rows(docs), images, catalog=[(0, "car"), (1, "bus")]), stems, pixels


def test_exports_hold_the_converted_boxes(spark, street):
    rows = jobs.export_reports_roundtrip(spark, street[0]).collect()
    assert {r.stem for r in rows} == set(street[1]) and sum(r.n_boxes for r in rows) == 2 * (6 + 5 + 4)
    for r in rows:
        inside = r.xmax > r.xmin and r.xmin < 140
        assert (r.n_csv, r.n_coco) == (r.n_boxes, r.n_boxes) and (r.n_yolo == r.n_boxes or not inside)
        if r.xmin == r.xmax:
            assert r.n_yolo == 0


def test_crops_leave_their_task_as_files(spark, street):
    root, stems, pixels = street
    boxes = spark.createDataFrame([("a.png", stems[0], 3, 5, 40, 30), ("none.png", stems[0], 7, 7, 7, 9)],
                                  "rel_path string, stem string, xmin int, ymin int, xmax int, ymax int")
    crops = crop_objects(boxes, spark.read.parquet(os.path.join(root, "image_files.parquet")), as_png=True)
    files = {r.rel_path: bytes(r.content) for r in crops.collect()}
    assert (png.decode(files["a.png"])[0] == pixels[0][5:30, 3:40]).all() and files["none.png"] == b""


def test_tiles_are_cut_and_exported(spark, street, scratch):
    root, stems, pixels = street
    out = os.path.join(scratch, "tiles")
    rows = jobs.tile_dataset(spark, root, out=out, side=64, step=48).collect()
    files = {(r.split, r.stem, r.tile_x, r.tile_y) for r in rows}
    for split, stem, x, y in files:
        with open(f"{out}/{split}/{stem}_{x}_{y}.png", "rb") as file:
            assert (png.decode(file.read())[0] == pixels[stems.index(stem)][y:y + 64, x:x + 64]).all()
    written = Counter()
    for split in ("train2018", "val2018"):
        assert len(os.listdir(f"{out}/{split}")) == sum(f[0] == split for f in files)
        with open(f"{out}/{split}_labels.csv", encoding="utf-8") as file:
            written.update((split, line.strip()) for line in file.readlines()[1:])
    assert written == Counter((r.split, f"{r.stem}_{r.tile_x}_{r.tile_y}.png,64,64,{r.class_id},{r.xmin},{r.ymin},{r.xmax},{r.ymax}")
                              for r in rows)


def test_copies_are_not_converted(spark, street, scratch):
    out = os.path.join(scratch, "frames")
    rows = {r.stem: r for r in jobs.deduplicate_frames(spark, street[0], out=out).collect()}
    assert [s for s, r in rows.items() if not r.kept] in (["_a"], ["f"]) and rows["_a"].kept_stem == rows["f"].kept_stem
    listed = []
    for split in ("train2018", "val2018"):
        with open(f"{out}/{split}_file_list.txt", encoding="utf-8") as file:
            listed += file.read().splitlines()[1:]
    assert sorted(listed) == sorted(s for s, r in rows.items() if r.kept)
    dropped = spark.read.parquet(f"{out}/dropped").collect()
    assert [(r.stem, r.kept_stem) for r in dropped] == [(s, r.kept_stem) for s, r in rows.items() if not r.kept]


def test_swapped_labels_are_suspect(spark, tmp_path):
    draw = np.random.default_rng(8)
    tones = {1: (200, 40, 40), 2: (40, 200, 40), 3: (40, 40, 200)}
    images, boxes = [], []
    for i in range(20):
        rgb = np.zeros((30, 90, 3), np.uint8)
        for pos, c in enumerate(tones):
            rgb[:, 30 * pos:30 * pos + 30] = np.clip(draw.normal(tones[c], 25), 0, 255)
            # One label is wrong, and one box lies outside the image.
            boxes.append((f"i{i}", 3 if (i, c) == (4, 1) else c, pos, 30 * pos, 0, 30 * pos + 30, 30))
        data = png_bytes(rgb, filters=[1])
        images.append((f"images/session=s1/i{i}.png", "s1", T0, len(data), data))
    boxes += [("i0", 1, 9, 500, 500, 600, 600), ("i0", 4, 10, 0, 0, 1, 1)]
    root = write_tables(spark, str(tmp_path), image_files=images)
    looks = box_looks(spark.createDataFrame(boxes, BOX), spark.read.parquet(f"{root}/image_files.parquet"))
    assert looks.count() == 61
    assert [tuple(r)[:4] for r in suspect_labels(looks).collect()] == [("i4", 0, 3, 1)]
    assert suspect_labels(looks.where("false")).isEmpty()
