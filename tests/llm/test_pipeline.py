"""The whole corpus pipeline on odd rows, and large groups of similar documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from boxwright.llm import near_copies, quality
from boxwright.llm.languages import profiles


def prose(seed, size=160):
    draw = random.Random(seed)
    common = ("the", "and", "of", "to", "in")
    return " ".join(draw.choice(common) if i % 3 == 0 else "".join(draw.choices("aeinorst", k=5)) for i in range(size)) + "."


def test_clashing_and_dotted_columns_go_through_every_stage(spark, scratch):
    # Made-up texts and a made-up password for this test only.
    rows = [(i, prose(i), "en", f"s{i % 2}") for i in range(40)]
    rows += [(40, rows[0][1], "en", "s0"), rows[1], (None, prose(99), None, None), (41, None, "en", "s0"), (42, " ", "en", None),
             (43, prose(7, 100) + " password = hunter2hunter2 " + prose(8, 60_000), "en", "s1")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns(
        {"n_chars": F.length("text").cast("long"), "quality": F.lit("own"), "secrets": F.lit("own"), "mix": F.lit(7), "a.b": F.lit("dot")})
    docs = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.schema.simpleString() == table.schema.simpleString(), name
        assert [tuple(r) for r in docs.select("quality", "secrets", "mix", "`a.b`").distinct().collect()] == [("own", "own", 7, "dot")]
    assert not docs.where(F.col("text").contains("hunter2")).count()
    table.write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).select("doc_id").distinct().count() > 20


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


@pytest.mark.parametrize("part", [2048, 50])
def test_groups_inside_a_large_family_of_similar_texts(spark, monkeypatch, part):
    draw, base = random.Random(4), prose(1, 120).split()
    texts = []
    for _ in range(260):
        words = list(base)
        for at in draw.sample(range(0, 120, 6), draw.choice((0, 2, 3, 4, 6, 9))):
            words[at] = draw.choice(("one", "two"))
        texts.append(" ".join(words))
    monkeypatch.setattr(near_copies, "UNIT_SETS", part)
    got = {r.doc_id: r.component_id for r in near_copies.group_near_copies(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    root = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j in range(i):
            if root[i] != root[j] and 4 * len(x & sets[j]) >= 3 * len(x | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert len(set(root)) > 3 and got == dict(enumerate(root))


def test_different_windows_of_a_very_long_text_are_no_repeats(spark):
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(1_000_000)), lambda i: F.concat(F.lit("w"), i)), " ")
    table = spark.range(1).select(F.concat(text, F.lit(" w1 w2 w3")).alias("text"), F.lit("en").alias("lang"))
    assert quality.measure(table).select("quality.n_repeat_words").first()[0] == 6


def test_profiles_of_a_large_alphabet_do_not_depend_on_their_company():
    draw = random.Random(6)
    texts = ["".join(chr(draw.randrange(0x4E00, 0x9FFF)) for _ in range(1000)) for _ in range(300)]
    together = profiles(texts)
    assert all((profiles([t])[0] == together[i]).all() for i, t in enumerate(texts[:5]))
