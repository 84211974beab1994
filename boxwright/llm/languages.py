"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  Three letters in a row
are bound into one vector: the first two letters' vectors are permuted
(rotated) by their position, and all three are multiplied.  A text is the sum
of its trigrams' vectors; so is a language, over its example texts.  The
language with the largest cosine wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.worker import provide_package

DIMENSIONS = 1024
# Letter vectors.  Letters of ASCII and Latin-1 have their own; those of other
# scripts share the rest.
SYMBOLS = 128
UNDETERMINED = "und"
# Most examples per language that a model learns from (expected number; chosen by a hash of the text).
EXAMPLES = 4000
# Characters turned into vectors at a time.
BLOCK = 1 << 20
# Distinct trigrams whose vectors are held at a time.
GRAMS = 1 << 13

_VECTORS = np.random.Generator(np.random.PCG64(77)).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
_symbols: list[np.ndarray] = []


def _symbol_table() -> np.ndarray:
    """Symbol of every lower-case letter; 0 for all other characters."""
    if not _symbols:
        table = np.zeros(sys.maxunicode + 1, np.uint8)
        letters = np.array([i for i in range(sys.maxunicode + 1) if chr(i).isalpha()])
        table[letters] = 60 + letters % (SYMBOLS - 60)
        table[97:123] = np.arange(1, 27)
        table[0xDF:0x100] = np.arange(27, 60)
        table[[0xD7, 0xF7]] = 0
        _symbols.append(table)
    return _symbols[0]


def profiles(texts: list[str | None]) -> np.ndarray:
    """One vector per text: the sum of its trigrams' vectors (zero without letters)."""
    out = np.zeros((len(texts), DIMENSIONS), np.float64)
    held, size, first = [], 0, 0
    for i, text in enumerate(texts):
        held.append(f" {text or ''} ".lower())
        size += len(held[-1])
        if size >= BLOCK or i == len(texts) - 1 or len(held) == 1000:
            out[first:i + 1] = _bundle(held)
            held, size, first = [], 0, i + 1
    return out


def _bundle(texts: list[str]) -> np.ndarray:
    letters = _symbol_table()[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)].astype(np.int32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    # Runs of other characters count as one word boundary, and so does the start of a text.
    keep = (letters > 0) | np.append(True, letters[:-1] > 0) | np.append(True, owner[1:] > owner[:-1])
    letters, owner = letters[keep], owner[keep]
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    whole = (owner[:-2] == owner[2:]) & (b > 0)
    grams, owner = ((a * SYMBOLS + b) * SYMBOLS + c)[whole], owner[:-2][whole]
    pairs, counts = np.unique(grams.astype(np.int64) * len(texts) + owner, return_counts=True)
    grams, owner = np.divmod(pairs, len(texts))
    # Texts of large alphabets hold hundreds of thousands of trigrams, so these are bound a block at a time.
    distinct, place = np.unique(grams, return_inverse=True)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for first in range(0, len(distinct), GRAMS):
        part = distinct[first:first + GRAMS]
        a, b, c = part // SYMBOLS**2, part // SYMBOLS % SYMBOLS, part % SYMBOLS
        bound = np.roll(_VECTORS, 2, 1)[a] * np.roll(_VECTORS, 1, 1)[b] * _VECTORS[c]
        inside = slice(*np.searchsorted(place, (first, first + GRAMS)))
        held = np.zeros((len(texts), len(part)), np.float32)
        held[owner[inside], place[inside] - first] = counts[inside]
        out += held @ bound.astype(np.float32)
    return out


class Model(NamedTuple):
    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and cosine (0 to 1) of each text."""
        vectors = profiles(texts)
        sizes = np.linalg.norm(vectors, axis=1)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        cosines = vectors @ self.prototypes.T / np.maximum(sizes, 1e-9)[:, None]
        best = cosines.argmax(1)
        score = np.clip(np.where(sizes > 0, cosines.max(1), 0.0), 0.0, 1.0)
        table = _symbol_table()
        known = [size > 0 or any(table[ord(c)] for c in (text or "").lower()) for size, text in zip(sizes, texts)]
        return [self.languages[b] if k else UNDETERMINED for b, k in zip(best.tolist(), known)], score


def learn(examples: DataFrame, text: str = "text", lang: str = "lang", most: int = EXAMPLES) -> Model:
    """Prototypes from labelled texts, about ``most`` per language; null labels are left out.

    The model has one vector per language, so it is gathered on the driver.
    """
    provide_package(examples.sparkSession)
    labelled = examples.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros((0, DIMENSIONS)))
    draw = F.pmod(F.xxhash64("text", F.lit("example")), F.lit(1 << 30)) / float(1 << 30)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, most / n))]), F.col("lang"))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, vectors = np.array(batch.column("lang").to_pylist(), object), profiles(batch.column("text").to_pylist())
            for one in sorted(set(langs)):
                # Whole numbers, so the sum is the same in any order.
                total = np.rint(vectors[langs == one].sum(0)).astype(np.int64)
                yield pa.record_batch([pa.array([one] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)), pa.array(total)],
                                      ["lang", "i", "v"])

    rows = (labelled.where(draw < share).mapInArrow(bundle, "lang string, i long, v long")
            .groupBy("lang", "i").agg(F.sum("v").alias("v")).groupBy("lang")
            .agg(F.sort_array(F.collect_list(F.struct("i", "v"))).alias("p")).orderBy("lang").collect())
    prototypes = np.array([[x["v"] for x in r["p"]] for r in rows], float).reshape(len(rows), DIMENSIONS)
    return Model([r["lang"] for r in rows],
                 prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9))


def identify(docs: DataFrame, model: Model, text: str = "text", out: str = "language") -> DataFrame:
    """Add ``out``: struct ``lang, score``.

    Null texts and texts without letters are ``und`` with score 0; so is
    everything if the model knows no language.  Equal texts get equal results.
    An empty table gives an empty result.
    """
    provide_package(docs.sparkSession)

    def predict(column: pa.Array) -> pa.Array:
        langs, scores = model.predict(column.to_pylist())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return docs.withColumn(out, F.arrow_udf(predict, "struct<lang: string, score: double>")(F.col(text)))

