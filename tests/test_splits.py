import hashlib
import os

from pyspark.sql import functions as F

from boxwright.operators import splits
from boxwright.operators.ranking import rank_within


def _stems(spark, names, parts=3):
    return spark.createDataFrame([(n,) for n in names], "stem string").repartition(parts)


def test_quotas_give_remainder_to_first_set(spark):
    four = splits.split_by_ratio(_stems(spark, list("abcd")), ("train", "val"), (0.7, 0.3), seed=1, suffix="")
    counts = {r["split"]: r["count"] for r in four.groupBy("split").count().collect()}
    assert counts == {"train": 3, "val": 1}
    eleven = splits.split_by_ratio(_stems(spark, [f"s{i}" for i in range(11)]), ("a", "b", "c"), (1, 1, 1), seed=None,
                                   suffix="")
    counts = {r["split"]: r["count"] for r in eleven.groupBy("split").count().collect()}
    assert counts == {"a": 5, "b": 3, "c": 3}


def test_shuffle_matches_digest_order(spark):
    names = [f"img_{i:04d}" for i in range(300)] + ["_odd", "ünï", "a" * 200]
    got = {r["stem"]: r["pos"] for r in splits.shuffle_images(_stems(spark, names, 7), seed=42).collect()}
    expected = sorted(names, key=lambda s: (hashlib.md5(f"42:{s}".encode()).hexdigest(), s.encode()))
    assert [got[s] for s in expected] == list(range(1, len(names) + 1))
    plain = {r["stem"]: r["pos"] for r in splits.shuffle_images(_stems(spark, names, 2), seed=None).collect()}
    assert [plain[s] for s in sorted(names, key=lambda s: s.encode())] == list(range(1, len(names) + 1))


def test_split_is_independent_of_partitioning(spark):
    names = [f"x{i}" for i in range(200)]
    a = splits.split_by_ratio(_stems(spark, names, 1), seed=7).collect()
    b = splits.split_by_ratio(_stems(spark, names, 13), seed=7).collect()
    assert sorted(a) == sorted(b)
    sizes = {}
    for r in a:
        sizes.setdefault(r["split"], []).append(r["pos"])
    assert sorted(len(v) for v in sizes.values()) == [20, 180]
    assert max(sizes["train2018"]) < min(sizes["val2018"])


def test_rank_within_equals_global_rank(spark):
    rows = [(g, i * 7 % 101, f"k{i}") for g in ("p", "q") for i in range(150)]
    df = spark.createDataFrame(rows, "g string, v int, k string").repartition(5)
    ranked = rank_within(df, ["g"], ["v", "k"], [F.floor(F.col("v") / 10)], out="r").collect()
    for g in ("p", "q"):
        got = sorted((r["v"], r["k"], r["r"]) for r in ranked if r["g"] == g)
        assert [x[2] for x in got] == list(range(1, 151))


def test_split_summary(spark):
    df = spark.createDataFrame([("a", "s1"), ("b", "s1"), ("c", "s2"), ("a", "s2")], "stem string, split string")
    got = {r["split"]: (r["images"], r["percent"]) for r in splits.split_summary(df).collect()}
    assert got == {"s1": (2, 50.0), "s2": (2, 50.0)}


def test_split_lists_from_data(spark, small):
    from boxwright import jobs
    lists = jobs.split_list_assignment(spark, small).collect()
    assert lists and all(r["stem"] == r["stem"].rstrip() and r["stem"] for r in lists)
    assert os.path.basename(small)
