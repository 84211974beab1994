"""Near-identical camera frames, found by a fingerprint of their brightness."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.functions import png
from boxwright.operators.pixels import limit_image_batches, spread
from boxwright.worker import ship_by_value

COLUMNS, ROWS = 9, 8
BITS = (COLUMNS - 1) * ROWS
# Pieces of a fingerprint that two alike ones must share for a comparison.
SHARED = 3

ship_by_value(png, sys.modules[__name__])


def fingerprint(rgb: np.ndarray) -> str:
    """``1`` for each cell of a 9 by 8 grid that is brighter than its right neighbour, else ``0``."""
    def edges(size: int, cells: int) -> np.ndarray:
        return -(-np.arange(cells + 1) * size // cells)

    rows, columns = edges(rgb.shape[0], ROWS), edges(rgb.shape[1], COLUMNS)
    sums = np.zeros((rgb.shape[0] + 1, rgb.shape[1] + 1), np.int64)
    sums[1:, 1:] = rgb.sum(2, dtype=np.int64).cumsum(0).cumsum(1)
    cells = np.diff(np.diff(sums[np.ix_(rows, columns)], axis=0), axis=1)
    pixels = np.maximum(np.outer(np.diff(rows), np.diff(columns)), 1)
    # Means are compared as fractions, so rounding cannot decide.
    brighter = cells[:, :-1] * pixels[:, 1:] > cells[:, 1:] * pixels[:, :-1]
    return "".join("01"[int(b)] for b in brighter.ravel())


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        decoded = (png.try_decode(data.as_py() or b"") for data in batch.column("content"))
        prints = [None if image is None else fingerprint(image[0]) for image in decoded]
        yield pa.record_batch([batch.column("path"), pa.array(prints, pa.string())], ["image_path", "fingerprint"])


def image_fingerprints(paired: DataFrame, image_files: DataFrame) -> DataFrame:
    """``stem, fingerprint`` of every paired image that decodes.

    Images are decoded where they are read; only their fingerprints are joined.
    """
    limit_image_batches(paired.sparkSession)
    prints = spread(image_files.select("path", "content")).mapInArrow(_fingerprints, "image_path string, fingerprint string")
    return prints.where("fingerprint is not null").join(paired, "image_path").select("stem", "fingerprint")


def alike_pairs(prints: DataFrame, most: int = 3) -> DataFrame:
    """Both directions ``a, b`` of all pairs of different fingerprints with at most ``most`` unequal characters.

    Cut into ``most + SHARED`` pieces, such fingerprints agree in ``SHARED`` pieces
    at least.  A pair is compared only under the first pieces that it shares.
    """
    pieces = most + SHARED
    cuts = [BITS * i // pieces for i in range(pieces + 1)]
    piece = [F.substring("fingerprint", a + 1, b - a) for a, b in zip(cuts, cuts[1:])]
    keys = F.array(*[F.struct(F.lit(i).alias("i"), F.concat(*[piece[p] for p in chosen]).alias("bits"))
                     for i, chosen in enumerate(combinations(range(pieces), SHARED))])
    # As a number, a fingerprint is compared with one instruction.
    bits = F.conv("fingerprint", 2, -10).cast("long")
    rows = prints.select("fingerprint", bits.alias("n"), F.explode(keys).alias("key"))
    left, right = (rows.select("key", F.col("fingerprint").alias(name), F.col("n").alias(f"n_{name}")) for name in "ab")
    # Each fingerprint became many rows, which size estimates do not know: unhinted, one side could be broadcast.
    near = left.join(right.hint("merge"), "key").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("n_a").bitwiseXOR(F.col("n_b"))) <= most))
    pairs = near.select("a", "b").distinct()
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def choose_frames(images: DataFrame, most: int = 3) -> DataFrame:
    """``stem, fingerprint, kept, kept_stem``: no two kept images are alike, and each dropped one is like a kept one.

    Images with equal fingerprints are decided together.  In every pass the
    fingerprints whose hash is least among their undecided neighbours stay, and
    those neighbours go; a few passes decide all, whatever the number of images.
    """
    first = images.groupBy("fingerprint").agg(F.min("stem").alias("first_stem")).checkpoint()
    pairs = alike_pairs(first, most).checkpoint()
    lonely = first.join(pairs.select(F.col("a").alias("fingerprint")), "fingerprint", "left_anti")
    decided = lonely.select("fingerprint", F.col("fingerprint").alias("kept_print"))

    def order(name: str):
        return F.struct(F.xxhash64(name), F.col(name))

    while not pairs.isEmpty():
        kept = pairs.groupBy("a").agg(F.min(order("b")).alias("next")).where(order("a") < F.col("next")).select("a")
        kept = kept.checkpoint()
        gone = pairs.join(kept, "a").groupBy("b").agg(F.min("a").alias("kept_print")).checkpoint()
        decided = decided.unionByName(kept.select(F.col("a").alias("fingerprint"), F.col("a").alias("kept_print")))
        decided = decided.unionByName(gone.select(F.col("b").alias("fingerprint"), "kept_print"))
        settled = kept.unionByName(gone.select(F.col("b").alias("a"))).checkpoint()
        left = pairs.join(settled, "a", "left_anti")
        rest = left.join(settled.select(F.col("a").alias("b")), "b", "left_anti").select("a", "b").checkpoint()
        # Fingerprints that lost all their neighbours stay.
        alone = left.select("a").distinct().join(rest.select("a"), "a", "left_anti")
        decided = decided.unionByName(alone.select(F.col("a").alias("fingerprint"), F.col("a").alias("kept_print")))
        pairs = rest
    keepers = first.select(F.col("fingerprint").alias("kept_print"), F.col("first_stem").alias("kept_stem"))
    # Tables of fingerprints compress well, so estimates are too low here as well.
    return images.join(decided.join(keepers.hint("merge"), "kept_print").hint("merge"), "fingerprint").select(
        "stem", "fingerprint", (F.col("stem") == F.col("kept_stem")).alias("kept"), "kept_stem")
