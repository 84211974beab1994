"""Folds, anchors, confusions, grown lists, repeats and doubles against plain Python."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from helpers import MINI_CATALOG, label_rows, voc, write_tables

from boxwright import jobs
from boxwright.dataset import Dataset
from boxwright.operators import rebalance
from boxwright.operators.anchors import anchor_boxes
from boxwright.operators.splits import shuffle_images


def lines_of(path):
    with open(path, encoding="utf-8") as file:
        return file.read().splitlines()


def test_folds_keep_sessions_whole(spark, small, scratch):
    rows = jobs.cross_validation_export(spark, small, out=scratch, k=3).collect()
    sizes, held, wanted = Counter(r.session for r in rows), [0] * 3, {}
    for session in sorted(sizes, key=lambda s: (-sizes[s], s.encode())):
        fold = held.index(min(held))
        held[fold] += sizes[session]
        wanted[session] = fold + 1
    assert {(r.session, r.fold) for r in rows} == set(wanted.items())
    assert {r.stem for r in rows} == {r.stem for r in Dataset(spark, small, persist=False).paired.collect()}
    boxes = 0
    for fold in (1, 2, 3):
        folder = os.path.join(scratch, f"round_{fold}")
        train, val = lines_of(f"{folder}/train2018_file_list.txt"), lines_of(f"{folder}/val2018_file_list.txt")
        assert (train[0], val[0]) == ("Set=train2018", "Set=val2018")
        assert set(val[1:]) == {r.stem for r in rows if r.fold == fold}
        assert set(train[1:]) == {r.stem for r in rows if r.fold != fold}
        table = [line.split(",") for line in lines_of(f"{folder}/class_distribution.csv")[1:]]
        for name in ("train2018", "val2018"):
            exported = len(lines_of(f"{folder}/{name}_labels.csv")) - 1
            assert sum(int(r[3]) for r in table if r[1] == name) == exported
            boxes += exported
    assert boxes == 3 * jobs.prepare_dataset(spark, small).count()


def test_class_confusions(spark, scratch):
    a, b, c, d = (0, 0, 9, 9), (1, 1, 8, 8), (2, 2, 7, 7), (3, 3, 6, 6)
    versions = [[(1, *a), (1, *b), (2, *c), (2, *c), (1, *d)], None, [(3, *a), (1, *b), (4, *c), (1, 3, 3, 6, 5)], [(1, *a), (9, *b)]]
    rows = []
    for i, objects in enumerate(versions):
        text = "<annotation>" if objects is None else voc("x.png", 10, 10, objects)
        rows += label_rows([("x", text)], minutes=10 * i)
    rows += [rows[-1], *label_rows([("once", voc("once.png", 10, 10, [(1, *a)]))])]
    root = write_tables(spark, scratch, rows[::-1], catalog=MINI_CATALOG)
    got = {(r.from_id, r.to_id): (r.changed, r.compared, r.from_name, r.to_name) for r in jobs.class_confusions(spark, root).collect()}
    names = dict(MINI_CATALOG)
    assert got == {(1, 3): (1, 3, names[1], names[3]), (3, 1): (1, 1, names[3], names[1]), (1, 9): (1, 3, names[1], None)}


def test_anchors_are_stable(spark):
    draw = np.random.default_rng(1)
    sizes = np.vstack([draw.normal(m, 0.03, (300, 2)) for m in ((0.1, 0.2), (0.5, 0.4), (0.3, 0.8))]).clip(0.001, 1)
    table = spark.createDataFrame(sizes.tolist() * 2, "w double, h double")
    rows = anchor_boxes(table, k=4, side=100).orderBy("anchor").collect()
    anchors, boxes = np.array([(r.width, r.height) for r in rows]), sizes * 100
    shared = np.minimum(boxes[:, None, 0], anchors[:, 0]) * np.minimum(boxes[:, None, 1], anchors[:, 1])
    iou = shared / (boxes.prod(1)[:, None] + anchors.prod(1) - shared)
    own = iou.argmax(1)
    assert len(rows) == 4 and sorted(anchors.prod(1)) == list(anchors.prod(1))
    for i, r in enumerate(rows):
        assert r.boxes == 2 * (own == i).sum() and r.mean_iou == pytest.approx(iou[own == i, i].mean())
        assert boxes[own == i].mean(0) == pytest.approx(anchors[i], rel=0.01)
    few = anchor_boxes(table.limit(3), k=4, side=1).collect()
    assert sorted((r.width, r.height) for r in few) == sorted(map(tuple, sizes[:3])) and {r.mean_iou for r in few} == {1.0}
    assert anchor_boxes(table.where("false")).count() == 0


def test_lists_grow_in_proportion(spark):
    paired = spark.createDataFrame([(f"s{i:03d}",) for i in range(100)], "stem string")
    listed = [("b", f"s{i:03d}") for i in range(20)] + [("a", f"s{i:03d}") for i in range(15, 25)] + [("c", "gone"), ("a", "s099")]
    result = rebalance.extended_lists(spark.createDataFrame(listed, "split string, stem string"), paired).collect()
    named = {stem for _, stem in listed}
    order = [r.stem for r in shuffle_images(paired, 42).orderBy("pos").collect() if r.stem not in named]
    share = len(order) * 11 // 31
    cut = len(order) - share
    assert {tuple(r) for r in result} == ({(s, x, False) for s, x in listed if x != "gone"}
                                         | {("b", x, True) for x in order[:cut]} | {("a", x, True) for x in order[cut:]})
    again = rebalance.extended_lists(spark.createDataFrame(result).select("split", "stem"), paired)
    assert again.where("added").isEmpty() and again.count() == len(result)


def test_extended_lists_are_read_back(spark, small, scratch):
    result = jobs.extend_split_lists(spark, small, out=scratch)
    pairs = {(r.split, r.stem.rstrip()) for r in result.collect()}
    files = [f for f in os.listdir(scratch) if f.endswith("_file_list.txt")]
    read = {(lines[0][4:], stem) for lines in (lines_of(os.path.join(scratch, f)) for f in files) for stem in lines[1:]}
    assert read == pairs and {r.stem for r in Dataset(spark, small, persist=False).paired.collect()} == {r.stem for r in result.collect()}


def test_repeats_follow_the_rarest_class(spark):
    images = spark.createDataFrame([(f"i{i}",) for i in range(1000)], "stem string")
    held = {1: 900, 2: 7, 3: 2, 5: 1, 6: 10}
    boxes = [(f"i{i}", c) for c, n in held.items() for i in range(n) for _ in range(1 + i % 2)]
    rows = {r.stem: tuple(r)[1:] for r in rebalance.image_repeats(
        images, spark.createDataFrame(boxes, "stem string, class_id int"), 0.05).collect()}
    classes = defaultdict(set)
    for stem, c in boxes:
        classes[stem].add(c)
    for i in range(1000):
        own = classes[f"i{i}"]
        rarest = min(own, key=lambda c: (held[c], c)) if own else None
        repeats = next(r for r in range(1, 100) if r * r * held[rarest] >= 0.05 * 1000) if own else 1
        assert rows[f"i{i}"] == (rarest, held.get(rarest), repeats)


def test_repeated_training_list(spark, small, scratch):
    repeats = {r.stem: r.repeats for r in jobs.repeat_rare_images(spark, small, out=scratch, share=0.2).collect()}
    assert max(repeats.values()) > 1
    assert Counter(lines_of(f"{scratch}/train2018.txt")) == {f"data/train2018/{s}.png": n for s, n in repeats.items()}
    assert max(Counter(lines_of(f"{scratch}/val2018.txt")).values()) == 1


def test_every_remap_counts_all_boxes(spark, small):
    rows = jobs.compare_remaps(spark, small).collect()
    assert len({r.boxes + r.dropped + r.unknown for r in rows}) == 1
    assert {(r.kind, r.rule_set) for r in rows} >= {("none", ""), ("id", "dedupe"), ("substring", "groups")}
    plain = next(r for r in rows if r.kind == "none")
    assert (plain.classes, plain.excluded, plain.shared_names) == (206, 0, 1)
