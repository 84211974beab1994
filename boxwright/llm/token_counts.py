"""Count tokens of pieces that a finite-state transducer cuts from all parts of the texts at once.

A byte-level vocabulary first cuts a text into pieces.  Here that rule is a
small deterministic transducer over character classes.  Its transitions
tell only where a piece starts.  The tokens of each distinct piece are counted
by merging its bytes with the vocabulary, outside the transducer.

Texts are read in chunks of equal length, all in step.  A chunk's first state
is unknown, so it runs from every state and gives a map from first to last
state.  The maps are composed by a parallel prefix scan, which tells every
chunk its first state; a second run then marks the pieces.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.llm.textscan import span_hashes
from boxwright.llm.tokens import REMEMBERED, Vocabulary, worker_copy
from boxwright.worker import provide_package

# Character classes.  White space is LAST when visible text follows: a plain
# space then belongs to the next piece.  MORE is all other white space.
LETTER, NUMBER, OTHER, SPACE_LAST, WHITE_LAST, MORE, QUOTE_1, QUOTE_2, TEXT_END = range(9)
# States: what the open piece can still take.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_SPACE, IN_WHITE, TAKE_1, TAKE_2 = range(8)
# The texts after an apostrophe that form a piece with it.
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
CHUNK = 128
# Characters handled at a time.
BLOCK = 1 << 20


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a piece starts here", by class and state."""
    opened = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, SPACE_LAST: AFTER_SPACE, WHITE_LAST: FRESH,
              MORE: IN_WHITE, QUOTE_1: TAKE_1, QUOTE_2: TAKE_2, TEXT_END: FRESH}
    state = np.array([[opened[c]] * 8 for c in range(9)])
    starts = np.ones((9, 8), bool)
    joins = [(LETTER, IN_LETTERS, (IN_LETTERS, AFTER_SPACE)), (NUMBER, IN_NUMBERS, (IN_NUMBERS, AFTER_SPACE)),
             (MORE, IN_WHITE, (IN_WHITE,)), (LETTER, FRESH, (TAKE_1,)), (LETTER, TAKE_1, (TAKE_2,)),
             *((c, IN_OTHER, (IN_OTHER, AFTER_SPACE)) for c in (OTHER, QUOTE_1, QUOTE_2))]
    for kind, after, before in joins:
        for s in before:
            state[kind, s], starts[kind, s] = after, False
    return state.astype(np.uint8), starts


STATE, STARTS = _transitions()


def _unicode_classes() -> np.ndarray:
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for i in range(sys.maxunicode + 1):
        c = chr(i)
        if c.isspace() and not 0x1C <= i <= 0x1F:
            kinds[i] = MORE
        elif (major := unicodedata.category(c)[0]) in "LN":
            kinds[i] = LETTER if major == "L" else NUMBER
    return kinds


class TokenCounter:
    """Token counts of texts for a byte-level vocabulary given as the content of its file."""

    def __init__(self, spec: str) -> None:
        import json

        self._vocabulary = Vocabulary(spec)
        self._special = [t["content"] for t in json.loads(spec)["added_tokens"]]
        self._kinds = _unicode_classes()
        self._known: dict[int, int] = {}

    def _classes(self, chars: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        kinds = self._kinds[chars]
        kinds[text_ends] = TEXT_END
        following = np.append(kinds[1:], TEXT_END)
        last = (kinds == MORE) & (following != MORE) & (following != TEXT_END)
        for at in np.flatnonzero(chars == ord("'")).tolist():
            after = "".join(map(chr, chars[at + 1:at + 3].tolist()))
            if after[:1] in CONTRACTIONS[:4] and after:
                kinds[at] = QUOTE_1
            elif after in CONTRACTIONS:
                kinds[at] = QUOTE_2
        kinds[last] = np.where(chars[last] == 32, SPACE_LAST, WHITE_LAST)
        return kinds

    @staticmethod
    def _piece_starts(kinds: np.ndarray) -> np.ndarray:
        """Whether a piece starts at each character."""
        n = -(-len(kinds) // CHUNK)
        steps = np.full(n * CHUNK, TEXT_END, np.uint8)
        steps[:len(kinds)] = kinds
        steps = np.ascontiguousarray(steps.reshape(n, CHUNK).T)
        maps = np.tile(np.arange(8, dtype=np.uint8), (n, 1))
        for step in steps:
            maps = STATE[step[:, None], maps]
        # Prefix scan: afterwards map i leads from the first chunk's start to the end of chunk i.
        reach = 1
        while reach < n:
            maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], 1)
            reach *= 2
        state = np.append(np.uint8(FRESH), maps[:-1, FRESH])
        starts = np.empty((CHUNK, n), bool)
        for i, step in enumerate(steps):
            starts[i] = STARTS[step, state]
            state = STATE[step, state]
        return starts.T.reshape(-1)[:len(kinds)]

    def _count(self, texts: list[str]) -> np.ndarray:
        chars = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        kinds = self._classes(chars, text_ends)
        starts = np.flatnonzero(self._piece_starts(kinds))
        ends = np.append(starts[1:], len(chars))
        inside = kinds[starts] != TEXT_END
        starts, ends = starts[inside], ends[inside]
        names = span_hashes((chars.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F), starts, ends)
        distinct, first, which = np.unique(names, return_index=True, return_inverse=True)
        if len(self._known) + len(distinct) > REMEMBERED:
            self._known.clear()
        counts = list(map(self._known.get, distinct.tolist()))
        for i in [i for i, n in enumerate(counts) if n is None]:
            piece = chars[starts[first[i]]:ends[first[i]]].tobytes().decode("utf-32-le")
            counts[i] = self._known[int(distinct[i])] = len(self._vocabulary.ids(piece.encode()))
        sums = np.concatenate([[0], np.cumsum(np.array(counts, np.int64)[which])]) if len(which) else np.zeros(1, int)
        return np.diff(sums[np.searchsorted(starts, text_ends)], prepend=0)

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; special strings inside a text count as one token each."""
        parts, owner, total, held = [], [], np.zeros(len(texts), np.int64), 0

        def flush() -> None:
            if parts:
                np.add.at(total, owner, self._count(parts))

        for i, text in enumerate(texts):
            pieces = [text or ""]
            for special in self._special:
                if text and special in text:
                    pieces = [q for p in pieces for q in p.split(special)]
            total[i] += len(pieces) - 1
            parts += pieces
            owner += [i] * len(pieces)
            held += len(text or "")
            if held >= BLOCK:
                flush()
                parts, owner, held = [], [], 0
        flush()
        return total


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", out: str = "tokens") -> DataFrame:
    """Add ``out``: the number of tokens of each text (long).

    ``tokenizer`` is the path of a byte-level ``tokenizers`` file on the
    driver.  Null and empty texts have 0 tokens.  Repeated rows count alike.
    An empty table gives an empty result.
    """
    provide_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def tokens(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = worker_copy(TokenCounter, spec.value)
        for column in columns:
            yield pa.array(counter.count(column.to_pylist()), pa.int64())

    return docs.withColumn(out, tokens(F.col(text)))
