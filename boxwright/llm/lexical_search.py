"""Ranked search over whole texts: term lists in blocks, searched by Block-Max MaxScore.

The documents are indexed in shards.  For every asked term a shard lists the
documents that hold it, in blocks of 64.  Bounds on the score that a list or a
block can add are read without opening the block.  For one item a shard

1. adds up its lists, strongest first, until those left cannot lift a new
   document to the tenth score found so far.  The lists so far are essential;
2. adds the block bounds of the other lists to the documents found, which
   rejects most documents before any of these blocks is opened;
3. opens the blocks of the remaining documents, list by list, and rejects more
   of them after each list.

The best of every shard are merged into the best of all.  Scores are whole
numbers, so they do not depend on the order of addition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxwright.llm.common import stored
from boxwright.llm.textscan import words_of
from boxwright.worker import provide_package

# Bytes between terms: all of ASCII but digits and letters.
BREAKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
# A shard closes at this many documents or bytes of text.
SHARD_ROWS = 1 << 14
SHARD_BYTES = 8 << 20
BLOCK = 64
# Bytes of item texts searched for in one pass over the documents.
ASKED_BYTES = 16 << 20

# Lists of a shard follow each other in "docs" and "often"; list i has
# "counts[i]" documents.  "docs" holds the distance from the document before
# in the same block, and "block_first" the place of each block's first one.
INDEX = ("sizes array<int>, terms array<long>, counts array<int>, docs array<short>, often array<int>, "
         "block_first array<int>, block_most array<int>, block_shortest array<int>")


def _index_shard(ids: pa.Array, texts: pa.Array, asked: np.ndarray) -> pa.RecordBatch:
    """One row with the lists of all asked terms over these documents, in order of their ids."""
    order = pc.sort_indices(ids, null_placement="at_start")
    words = words_of(texts.take(order), BREAKS)
    sizes = np.diff(words.first)
    place = np.minimum(np.searchsorted(asked, words.hashes), len(asked) - 1)
    hit = asked[place] == words.hashes
    pairs, often = np.unique(place[hit] * len(ids) + np.repeat(np.arange(len(ids)), sizes)[hit], return_counts=True)
    term, doc = np.divmod(pairs, len(ids))
    lists = np.flatnonzero(np.diff(term, prepend=-1))
    counts = np.diff(lists, append=len(term))
    inside = np.arange(len(term)) - np.repeat(lists, counts)
    blocks = np.flatnonzero(inside % BLOCK == 0)
    steps = np.diff(doc, prepend=0)
    steps[blocks] = 0
    most, shortest = ((np.maximum.reduceat(often, blocks), np.minimum.reduceat(sizes[doc], blocks)) if len(blocks)
                      else (blocks, blocks))
    columns = [(sizes, np.int32), (asked[term[lists]].view(np.int64), np.int64), (counts, np.int32), (steps, np.int16),
               (often, np.int32), (doc[blocks], np.int32), (most, np.int32), (shortest, np.int32)]
    arrays = [ids.take(order), *(pa.array(values.astype(kind)) for values, kind in columns)]
    names = ["ids", *(part.split()[0] for part in INDEX.split(", "))]
    return pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a) for a in arrays], names)


class Shard:
    """The lists of one shard and the scores that the whole corpus gives them."""

    def __init__(self, row: dict[str, np.ndarray], asked: np.ndarray, corpus: tuple[int, int]) -> None:
        self._row, self._corpus = row, corpus
        self._length_part = self._length_parts(row["sizes"])
        self._list_of = np.full(len(asked), -1)
        self._list_of[np.searchsorted(asked, row["terms"].view(np.uint64))] = np.arange(len(row["terms"]))
        self._starts = np.append(0, np.cumsum(row["counts"], dtype=np.int64))
        self._blocks = np.append(0, np.cumsum(-(-row["counts"] // BLOCK), dtype=np.int64))
        self._bounds = self._gains(row["block_most"], self._length_parts(row["block_shortest"]))
        self._best = np.maximum.reduceat(self._bounds, self._blocks[:-1]) if len(self._bounds) else self._bounds

    def _length_parts(self, sizes: np.ndarray) -> np.ndarray:
        n_docs, n_words = self._corpus
        return 25 + 75 * sizes.astype(np.int64) * n_docs // max(1, n_words)

    @staticmethod
    def _gains(often: np.ndarray, length_part: np.ndarray) -> np.ndarray:
        often = often.astype(np.int64)
        return 1_000_000_000 * often // (1000 * often + 8 * length_part)

    def _opened(self, one: int, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents in some blocks of a list, and what the term gains them."""
        at = self._starts[one] + blocks[:, None] * BLOCK + np.arange(BLOCK)
        real = at < self._starts[one + 1]
        at = np.minimum(at, self._starts[one + 1] - 1)
        docs = self._row["block_first"][self._blocks[one] + blocks][:, None] + np.cumsum(self._row["docs"][at], 1)
        docs = docs[real]
        return docs, self._gains(self._row["often"][at][real], self._length_part[docs])

    def _block_of(self, one: int, docs: np.ndarray) -> np.ndarray:
        """Block of a list that would hold each document, -1 before the first."""
        return np.searchsorted(self._row["block_first"][self._blocks[one]:self._blocks[one + 1]], docs, "right") - 1

    def best(self, terms: np.ndarray, weights: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the best documents, highest first, equal ones in order of their ids."""
        lists = self._list_of[terms]
        lists, weights = lists[lists >= 0], weights[lists >= 0]
        highest = weights * self._best[lists]
        order = np.argsort(-highest, kind="stable")
        lists, weights = lists[order], weights[order]
        left = np.cumsum(highest[order][::-1])[::-1]
        score, found, limit, done = np.zeros(len(self._length_part), np.int64), [], 0, 0
        while done < len(lists) and left[done] >= limit:
            one = lists[done]
            docs, gains = self._opened(one, np.arange(self._blocks[one + 1] - self._blocks[one]))
            score[docs] += weights[done] * gains
            found.append(docs)
            if len(docs) >= most:
                limit = max(limit, np.partition(score[docs], -most)[-most])
            done += 1
        docs = np.unique(np.concatenate([np.zeros(0, np.int64), *found]))
        rest = [(one, weight, self._block_of(one, docs)) for one, weight in zip(lists[done:], weights[done:])]
        # The last place of the bounds stands for "no block".
        can_add = [weight * np.append(self._bounds[self._blocks[one]:self._blocks[one + 1]], 0)[block]
                   for one, weight, block in rest]
        open_sum = np.sum(can_add, 0, np.int64) if rest else np.zeros(len(docs), np.int64)
        alive = np.arange(len(docs))
        for (one, weight, block), bound in zip(rest, can_add):
            alive = alive[score[docs[alive]] + open_sum[alive] >= limit]
            needed = np.unique(block[alive])
            held, gains = self._opened(one, needed[needed >= 0])
            wanted = np.isin(held, docs[alive])
            score[held[wanted]] += weight * gains[wanted]
            open_sum -= bound
            if len(alive) >= most:
                limit = max(limit, np.partition(score[docs[alive]], -most)[-most])
        docs = docs[alive]
        docs = docs[score[docs] > 0]
        docs = docs[np.lexsort((docs, -score[docs]))[:most]]
        return docs, score[docs]


def _build_index(docs: DataFrame, asked: np.ndarray, id_type: str) -> DataFrame:
    """Index rows of ``_bw_id, _bw_text`` for the asked terms (sorted hashes)."""
    terms = docs.sparkSession.sparkContext.broadcast(asked)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, size = [], 0, 0
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(batch):
                before = int(ends[start - 1]) if start else 0
                stop = int(np.searchsorted(ends, before + SHARD_BYTES - size)) + 1
                stop = min(len(batch), max(stop, start + 1), start + SHARD_ROWS - rows)
                held.append(batch.slice(start, stop - start))
                rows, size, start = rows + stop - start, size + int(ends[stop - 1]) - before, stop
                if rows >= SHARD_ROWS or size >= SHARD_BYTES:
                    yield whole(held)
                    held, rows, size = [], 0, 0
        if held:
            yield whole(held)

    def whole(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        return _index_shard(*(table.column(i).combine_chunks() for i in (0, 1)), terms.value)

    return stored(docs.mapInArrow(build, f"ids array<{id_type}>, {INDEX}"), "term-lists")


def _search(index: DataFrame, asked: np.ndarray, items: pa.Table, words, id_type: str, item_type: str,
            most: int) -> DataFrame:
    """The best documents of every shard for every item: ``_bw_item, item, doc, score``."""
    corpus = index.select(F.explode("sizes").alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    n_docs, n_words = corpus[0], corpus[1] or 0
    # One row per asked term at most.
    listed = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts"))
    weights = np.zeros(len(asked), np.int64)
    for term, holding in listed.collect():
        weights[np.searchsorted(asked, np.uint64(term % 2**64))] = math.floor(
            1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
    queries = []
    for first, last in zip(words.first[:-1], words.first[1:]):
        terms, repeats = np.unique(np.searchsorted(asked, words.hashes[first:last]), return_counts=True)
        queries.append((terms, repeats * weights[terms]))
    sent = index.sparkSession.sparkContext.broadcast((asked, queries, items.column(0).combine_chunks()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, queries, item_ids = sent.value
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].values for name in batch.schema.names}
                ids = row.pop("ids")
                shard = Shard({k: v.to_numpy() for k, v in row.items()}, asked, (n_docs, n_words))
                found = [shard.best(*query, most) for query in queries]
                owner = np.repeat(np.arange(len(found)), [len(docs) for docs, _ in found])
                places = np.concatenate([docs for docs, _ in found])
                yield pa.record_batch([pa.array(owner), item_ids.take(pa.array(owner)), ids.take(pa.array(places)),
                                       pa.array(np.concatenate([scores for _, scores in found]))],
                                      ["_bw_item", "item", "doc", "score"])

    return index.mapInArrow(search, f"_bw_item long, item {item_type}, doc {id_type}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 10, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``most`` best documents for each item: ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and non-ASCII characters, without regard
    to A-Z case.  An item's score is the sum over its terms, repeats included,
    of rarity times saturated frequency, damped for long documents.  Equal
    scores go by ascending document id.  Null and empty texts have no terms:
    such documents are never found and such items find nothing.  Repeated
    documents are ranked each; equal items are searched once, and different
    items under one id each get ranks of their own.  Empty tables give an
    empty result.  Terms are told apart by 64-bit hashes.
    """
    provide_package(docs.sparkSession)
    wanted = items.select(F.col(f"`{item_id}`").alias("item"), F.col(f"`{item_text}`").alias("text")).where(
        "text is not null").distinct()
    body = docs.select(F.col(f"`{doc_id}`").alias("_bw_id"), F.col(f"`{text}`").alias("_bw_text"))
    id_type, item_type = body.schema[0].dataType.simpleString(), wanted.schema[0].dataType.simpleString()
    passes = max(1, -(-(wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ASKED_BYTES))
    best = Window.partitionBy("_bw_item").orderBy(F.col("score").desc(), F.col("doc").asc_nulls_first())
    results = []
    for number in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).toArrow()
        words = words_of(part.column("text"), BREAKS)
        asked = np.unique(words.hashes)
        if len(asked):
            found = _search(_build_index(body, asked, id_type), asked, part, words, id_type, item_type, most)
            results.append(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most))
    result = docs.sparkSession.createDataFrame([], f"item {item_type}, rank int, doc {id_type}, score long")
    for found in results:
        result = result.unionByName(found.select("item", "rank", "doc", "score"))
    return result.select(F.col("item").alias(item_id), "rank", F.col("doc").alias(doc_id), "score")
