from boxwright.dataset import Dataset, RatioSplit
from boxwright.operators import stats as stat_ops
from boxwright.operators.search import search_balanced_split
from boxwright.operators.taxonomy import ClassMap


def test_winning_seed_reproduces_its_score(spark, data_root):
    ds = Dataset(spark, f"{data_root}/sf0.01")
    surviving = ds.surviving(ClassMap(), 256)
    best = search_balanced_split(ds.paired.select("stem"), surviving, range(1, 40), (0.7, 0.3), min_boxes=40).first()
    assert best is not None
    split = RatioSplit(weights=(0.7, 0.3), seed=int(best["seed"]))
    counts = stat_ops.box_counts(surviving, ds.assignment(split))
    dist = stat_ops.class_distribution(counts, ds.resolution(), split.split_names, split.weights)
    worst = stat_ops.worst_class_delta(dist, split.split_names[0], min_boxes=40).first()
    assert round(worst["delta"], 2) == best["score"] and worst["class_id"] == best["class_id"]
    # Brute force over the same seeds: no accepted seed has a smaller magnitude.
    for seed in range(1, 40):
        s = RatioSplit(weights=(0.7, 0.3), seed=seed)
        d = stat_ops.class_distribution(stat_ops.box_counts(surviving, ds.assignment(s)), ds.resolution(),
                                        s.split_names, s.weights)
        w = stat_ops.worst_class_delta(d, s.split_names[0], min_boxes=40).first()
        score = round(w["delta"], 2)
        if abs(score) < 15:
            assert (abs(score), seed) >= (abs(best["score"]), best["seed"])


def _brute_force(stems, boxes, seeds, weights, min_boxes, max_delta, non_negative):
    """Score every seed in plain Python, exactly as the split definition reads."""
    import hashlib
    import math
    from decimal import ROUND_HALF_UP, Decimal

    totals = {}
    for _, c in boxes:
        totals[c] = totals.get(c, 0) + 1
    eligible = {c for c, t in totals.items() if t >= min_boxes}
    n = len(stems)
    total_w = float(sum(weights))
    n_first = n - sum(math.floor(n * float(w) / total_w) for w in weights[1:])
    target = float(weights[0]) / total_w * 100.0
    best = None
    for seed in seeds:
        order = sorted(stems, key=lambda s: (hashlib.md5(f"{seed}:{s}".encode()).hexdigest(), s.encode()))
        first = set(order[:n_first])
        worst = None
        for c in sorted(eligible):
            inside = sum(1 for s, k in boxes if k == c and s in first)
            delta = target - inside / totals[c] * 100.0
            if worst is None or abs(delta) > abs(worst[1]):
                worst = (c, delta)
        if worst is None:
            continue
        score = float(Decimal(repr(worst[1])).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        if abs(score) >= max_delta or (non_negative and score < 0):
            continue
        if best is None or (abs(score), seed) < (abs(best[2]), best[0]):
            best = (seed, worst[0], score)
    return best


def test_digests_of_many_texts_equal_hashlib():
    import hashlib

    from boxwright.functions.digests import PrefixedDigests

    # Up to three blocks of 64 bytes, with every length around their borders.
    texts = [("é" * (i // 2) + "x" * (i % 2)).encode() for i in range(140)]
    hashed = PrefixedDigests(texts)
    for prefixes in ([b"1:", b"9:"], [b"-1234:"], [b"7" * 70 + b":", b"8" * 70 + b":"]):
        digests = hashed.of(prefixes).transpose(1, 2, 0).astype("<u4").tobytes()
        assert digests == b"".join(hashlib.md5(p + t).digest() for p in prefixes for t in texts)


def test_images_near_the_border_travel_without_absent_classes():
    import pyarrow as pa

    from boxwright.operators import search

    images = pa.RecordBatch.from_pylist([{"stem": f"img_{i}", "classes": [{"class": i, "n": 2}]} for i in range(200)])
    # All images lie in the window, and each has boxes of one class.
    (part,) = search._scan([images], [5], 200, (0, 2**64 - 1))
    assert part.nbytes < 200 * 100


def test_window_holds_few_images_and_nearly_every_border():
    import numpy as np
    import pyarrow as pa

    from boxwright.operators import search

    n, n_first, seeds = 10_000, 7_000, range(1, 161)
    images = pa.RecordBatch.from_pylist([{"stem": f"img_{i}", "classes": [{"class": 0, "n": 1}]} for i in range(n)])
    before, inside = [], []
    for part in search._scan([images], seeds, 1, search._window(n, n_first, search.WINDOW)):
        before += np.frombuffer(part.column("before")[0].as_py(), np.int64).tolist()
        inside += np.bincount(np.frombuffer(part.column("seeds")[0].as_py(), np.int32), minlength=search.BLOCK).tolist()
    assert sum(inside) < 0.03 * n * len(seeds)
    assert sum(b <= n_first <= b + i for b, i in zip(before, inside)) >= 0.98 * len(seeds)


def test_search_equals_brute_force_over_many_tasks(spark, monkeypatch):
    import random

    from boxwright.operators import search

    # Many tasks, and a window so narrow that many borders lie outside it.
    monkeypatch.setattr(search, "IMAGES_PER_TASK", 5)
    monkeypatch.setattr(search, "WINDOW", 0.3)
    rnd = random.Random(7)
    # Made-up image names, with non-ASCII, a leading underscore and a long one.
    stems = [f"img_{i:03d}" for i in range(60)] + ["_lead", "ünïcode", "z" * 200, "Ab", "ab"]
    boxes = [(s, rnd.choice([1, 2, 2, 3, 3, 3, 9])) for s in stems for _ in range(rnd.randint(0, 4))]
    stem_df = spark.createDataFrame([(s,) for s in stems], "stem string")
    box_df = spark.createDataFrame(boxes, "stem string, class_id int")
    cases = [
        dict(seeds=range(1, 60), weights=(0.7, 0.3), min_boxes=10, max_delta=15.0, non_negative=False),
        dict(seeds=[31, 4, 1000003, 27, -5, -5, 4, 31], weights=(0.5, 0.2, 0.3), min_boxes=5, max_delta=40.0,
             non_negative=True),
        dict(seeds=range(3, 25), weights=(0.2, 0.8), min_boxes=1, max_delta=100.0, non_negative=False),
    ]
    for case in cases:
        got = search.search_balanced_split(stem_df, box_df, **case).collect()
        expected = _brute_force(stems, boxes, **case)
        if expected is None:
            assert got == []
        else:
            assert [(r["seed"], r["class_id"], r["score"]) for r in got] == [expected]
