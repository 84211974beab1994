"""Token ids and counts of public byte-pair vocabularies, with a memory for words seen before.

Both vocabularies split a text into pieces and merge bytes inside each piece
only, so a piece always gives the same tokens.  Most of a corpus repeats
pieces, and each worker encodes a piece once for all its tasks.
"""

from __future__ import annotations

import json
import struct
import unicodedata

import regex
import tiktoken
from tokenizers import Tokenizer

# Remembered pieces per worker; the memory starts anew when it is full.
REMEMBERED = 500_000
# Ends a piece in vocabularies that mark word ends; no UTF-8 text contains it.
END = b"\xff"


def _letter_bytes() -> dict[str, int]:
    """Byte of each letter in byte-level vocabularies: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merges of one piece of text, given the content of a ``tokenizers`` file."""

    def __init__(self, spec: str) -> None:
        model = json.loads(spec)["model"]
        suffix, letters = model.get("end_of_word_suffix") or "", _letter_bytes()
        ranks = {}
        for token, number in model["vocab"].items():
            ends = bool(suffix) and token.endswith(suffix)
            body = token[:-len(suffix)] if ends else token
            if all(c in letters for c in body):
                ranks[bytes(letters[c] for c in body) + (END if ends else b"")] = number
        merges = tiktoken.Encoding("pieces", pat_str=".", mergeable_ranks=ranks, special_tokens={})
        # Ids of one piece, given as bytes.
        self.ids = merges._core_bpe.encode_single_piece


class WordEncoder:
    """Ids of whole texts for vocabularies that drop white space and mark word ends."""

    def __init__(self, spec: str) -> None:
        self._library = Tokenizer.from_str(spec)
        self._vocabulary = Vocabulary(spec)
        self._pieces = regex.compile(json.loads(spec)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._known: dict[bytes, bytes] = {}
        self.largest_id = self._library.get_vocab_size(with_added_tokens=True) - 1

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if max(text) < "\u0300" and "<|" not in text:
            text = unicodedata.normalize("NFC", text).lower()
            pieces = (text,) if text.isalpha() else self._pieces.findall(text)
            ids = [i for piece in pieces for i in self._vocabulary.ids(piece.encode() + END)]
        else:
            # Other scripts have casing and composition rules best left to the library.
            ids = self._library.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        words, known = (text or "").encode().split(), self._known
        for word in set(words).difference(known):
            if len(known) >= REMEMBERED:
                known.clear()
                return self._encode_afresh(words)
            known[word] = self._word(word)
        return b"".join(map(known.__getitem__, words))

    def _encode_afresh(self, words: list[bytes]) -> bytes:
        own = {word: self._word(word) for word in set(words)}
        return b"".join(map(own.__getitem__, words))


class ByteEncoder:
    """Ids of whole texts for byte-level vocabularies; strings of added tokens count as these tokens."""

    # How such vocabularies split a text before they merge bytes.
    PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, spec: str) -> None:
        content, letters = json.loads(spec), _letter_bytes()
        added = {token["content"]: token["id"] for token in content["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): number for token, number in content["model"]["vocab"].items()
                 if token not in added}
        self._encoding = tiktoken.Encoding("texts", pat_str=self.PIECES, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return self._encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes()


_encoders: dict[tuple[type, int], object] = {}


def worker_copy(kind: type, spec: str):
    """The worker's one instance of ``kind`` for this vocabulary."""
    key = (kind, hash(spec))
    if key not in _encoders:
        _encoders[key] = kind(spec)
    return _encoders[key]
