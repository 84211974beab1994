"""Best-fit packing against the tokenizers library and the smallest possible number of sequences."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boxwright.llm.best_fit import OpenBins, cut, pack_best_fit


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_only_the_first_piece_may_be_short():
    assert list(cut(2500, 1024)) == [(0, 452), (452, 1024), (1476, 1024)]
    assert list(cut(2048, 1024)) == [(0, 1024), (1024, 1024)] and list(cut(5, 1024)) == [(0, 5)]


def test_the_fullest_bin_with_room_is_taken():
    bins = OpenBins(10)
    for room in (7, 3, 5):
        bins.add(room, f"room {room}")
    assert [bins.take(4), bins.take(4), bins.take(4), bins.take(3)] == [(5, "room 5"), (7, "room 7"), None, (3, "room 3")]


def check(pieces, texts, vocabulary, capacity):
    library, own, ends = Tokenizer.from_file(vocabulary), defaultdict(list), Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += len(p.ids) // 4
        own[p.key].append(p)
    assert max(ends.values()) <= capacity
    for key, text in texts.items():
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        parts = sorted(own[key], key=lambda p: p.piece)
        assert b"".join(bytes(p.ids) for p in parts) == ids.tobytes()
        assert [(p.start, p.length) for p in parts] == list(cut(len(ids), capacity))
    return len(ends), -(-sum(ends.values()) // capacity)


def test_odd_texts_and_clashing_columns(spark, vocabulary):
    # "<|endoftext|>" stands in these made-up texts as the vocabulary's special string.
    texts = {0: None, 1: "", 2: " \n\t ", 3: "a <|endoftext|> b", 4: "it's 1/2 é 中文 " * 400, 5: "word " * 60_000, None: "no id",
             6: "same", 7: "same"}
    table = spark.createDataFrame(list(texts.items()), "key long, `text.body` string").withColumns(
        {"bin": F.lit("x"), "offset": F.lit(1), "sequence_id": F.lit(2)})
    packed = pack_best_fit(table, vocabulary, capacity=512, doc_id="key", text="text.body")
    assert packed.columns == ["key", "piece", "start", "length", "ids", "sequence_id", "offset"]
    used, least = check(packed.collect(), texts, vocabulary, 512)
    assert used <= least + 1
    assert pack_best_fit(table.where("false"), vocabulary, doc_id="key", text="text.body").count() == 0


def test_sequences_of_many_tasks_are_merged(spark, vocabulary):
    texts = {i: "w " * (i * 37 % 300) for i in range(400)}
    table = spark.createDataFrame(list(texts.items()), "key long, text string").repartition(40, "key")
    used, least = check(pack_best_fit(table, vocabulary, doc_id="key").collect(), texts, vocabulary, 1024)
    # Forty tasks alone would leave up to forty sequences open.
    assert used <= least + 4
