"""Ranked search against a plain scorer that looks at every document."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from boxwright.llm import lexical_search
from boxwright.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def plain(docs, items, most=10):
    counted = [(i, terms(text)) for i, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    found = {}
    for item, text in items:
        scores = []
        for i, c in counted:
            part = 25 + 75 * c.total() * n_docs // max(1, n_words)
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * part)) for t, n in terms(text).items() if c[t])
            scores += [(-score, i)] if score else []
        found[item] = [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)]
    return {item: best for item, best in found.items() if best}


def searched(table, items, **names):
    found = defaultdict(list)
    for r in rank_documents(table, items, **names).collect():
        found[r.item_id].append((r.rank, r[2], r.score))
    return {item: sorted(best) for item, best in found.items()}


@pytest.fixture(scope="module")
def words():
    draw = random.Random(11)
    return lambda n: " ".join(f"w{int(draw.paretovariate(0.6)) % 900}" for _ in range(n))


def test_every_score_and_tie_as_in_a_full_scan(spark, words, monkeypatch):
    docs = [(i, words(1 + i * 7 % 120)) for i in range(3000)]
    docs += [(i, docs[i % 5][1]) for i in range(3000, 3400)]  # a large group of equal texts
    items = [(i, words(12)) for i in range(40)] + [(40, docs[1][1]), (41, "w1 w1 w1 unseen")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3, "doc_id")
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert searched(table, asked) == plain(docs, items)
    monkeypatch.setattr(lexical_search, "ASKED_BYTES", 400)  # several passes
    assert searched(table, asked) == plain(docs, items)


def test_odd_texts_and_clashing_columns(spark):
    docs = [(1, None), (2, ""), (3, "..., !"), (4, "Été É1 é1"), (5, "one two"), (6, "One-two_ONE"), (7, "one " * 300_000)]
    items = [(1, "one"), (2, None), (3, "?"), (4, "é1 É1"), (5, "ONE two"), (6, "absent")]
    table = spark.createDataFrame(docs, "`doc.id` long, text string").withColumns({"score": F.lit("x"), "rank": F.lit(0)})
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string").withColumn("sizes", F.lit(1))
    assert searched(table, asked, doc_id="doc.id") == plain(docs, items)
    assert searched(table.where("false"), asked, doc_id="doc.id") == {}
    assert searched(table, asked.where("false"), doc_id="doc.id") == {}
