"""MD5 digests of many short texts at once, with NumPy.

``hashlib`` takes one text per call, which costs more than the hashing itself.
Here every step of MD5 is one array operation over all texts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

_SINES = [int(abs(math.sin(i + 1)) * 2**32) for i in range(64)]
_TURNS = [turns[i % 4] for turns in ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)) for i in range(16)]
_WORDS = [(start + step * i) % 16 for start, step in ((0, 1), (1, 5), (5, 3), (0, 7)) for i in range(16)]
_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)


def _padded(texts: Sequence[bytes], before: int) -> tuple[np.ndarray, np.ndarray]:
    """Words ``(block, word, text)`` of padded messages that leave ``before`` bytes free in front, and their numbers of blocks."""
    blocks = np.array([(before + len(text) + 8) // 64 + 1 for text in texts])
    size = 64 * int(blocks.max())
    rows = []
    for text, n in zip(texts, blocks.tolist()):
        bits = 8 * (before + len(text))
        rows.append((bytes(before) + text + b"\x80").ljust(64 * n - 8, b"\0") + bits.to_bytes(8, "little") + bytes(size - 64 * n))
    words = np.frombuffer(b"".join(rows), "<u4").reshape(len(texts), -1, 16)
    return np.ascontiguousarray(words.transpose(1, 2, 0)), blocks


def _block(state: np.ndarray, words: Sequence[np.ndarray]) -> list[np.ndarray]:
    """The state after one more block of 16 words."""
    a, b, c, d = (part.copy() for part in state)
    mix, spare = np.empty_like(a), np.empty_like(a)
    for i in range(64):
        if i < 16:
            np.bitwise_xor(c, d, out=mix)
            mix &= b
            mix ^= d
        elif i < 32:
            np.bitwise_xor(b, c, out=mix)
            mix &= d
            mix ^= c
        elif i < 48:
            np.bitwise_xor(b, c, out=mix)
            mix ^= d
        else:
            np.invert(d, out=mix)
            mix |= b
            mix ^= c
        mix += a
        mix += words[_WORDS[i]] + np.uint32(_SINES[i])
        np.left_shift(mix, np.uint32(_TURNS[i]), out=spare)
        mix >>= np.uint32(32 - _TURNS[i])
        mix |= spare
        mix += b
        # The array of the oldest part is free for the next step.
        a, b, c, d, mix = d, mix, b, c, a
    return [old + new for old, new in zip(state, (a, b, c, d))]


class PrefixedDigests:
    """MD5 of every prefix followed by every text."""

    def __init__(self, texts: Sequence[bytes]):
        self.texts = texts
        self._ready: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def of(self, prefixes: Sequence[bytes]) -> np.ndarray:
        """Digests as four little-endian words: ``(4, prefix, text)``.  All prefixes have one length."""
        size = len(prefixes[0])
        if size not in self._ready:
            self._ready[size] = _padded(self.texts, size)
        padded, blocks = self._ready[size]
        front = b"".join(prefix.ljust(64 * len(padded), b"\0") for prefix in prefixes)
        heads = np.frombuffer(front, "<u4").reshape(len(prefixes), len(padded), 16)
        state = np.empty((4, len(prefixes), len(self.texts)), np.uint32)
        state[:] = np.array(_START, np.uint32)[:, None, None]
        for number, block in enumerate(padded):
            # Few texts are longer than one block; only they go on.
            going = np.flatnonzero(blocks > number) if number else slice(None)
            words = [word | heads[:, number, i, None] if 64 * number + 4 * i < size else word
                     for i, word in enumerate(block[:, going])]
            state[:, :, going] = _block(state[:, :, going], words)
        return state
