"""Fast token ids for a public byte-level vocabulary inside Spark's Python workers."""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

ID_BYTES = 4  # ids are kept as little-endian unsigned 32-bit integers
_ID = "<u4"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Tokens never reach across a blank that is followed by a word character.
_CHUNKS = re.compile(r" (?=\w)")
_OTHER_BLANK = re.compile(r" (?!\w)")
# Character classes of these are the same in every Unicode version; others, and the
# control string of the vocabulary, go to the reference encoder.
_RARE = re.compile(r"[^\0-ɏ‐-›€]|<\|endoftext\|>")


class PackedEncoder:
    """Encodes texts to packed ids, equal to those of the ``tokenizers`` file
    ``byte_bpe_50k.json`` without added special tokens.

    Texts are cut at word starts and each distinct piece is encoded once. The pieces
    already seen are forgotten when there are more than ``max_cached`` of them, so
    memory stays bounded.
    """

    def __init__(self, folder: str, max_cached: int = 1_000_000):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self._fast = tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks,
                                       special_tokens={})
        self._widths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self._widths[list(ranks.values())] = [len(t) for t in ranks]
        self._exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self._cache: dict[str, bytes] = {}
        self._max_cached = max_cached

    def _exactly(self, text: str) -> bytes:
        if _RARE.search(text):
            ids = self._exact.encode(text, add_special_tokens=False).ids
        else:
            ids = self._fast.encode_ordinary(text)
        return np.array(ids, dtype=_ID).tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of pieces, each with the blank before it."""
        joined = list(pieces)
        if _RARE.search(" ".join(joined)):
            joined = [p for p in joined if not _RARE.search(p)]
            for piece in pieces.difference(joined):
                self._cache[piece] = self._exactly(f" {piece}")
        if joined:
            ids = np.array(self._fast.encode_ordinary(" " + " ".join(joined)), dtype=_ID)
            ends = np.cumsum([len(p.encode()) + 1 for p in joined])
            cuts = ID_BYTES * (np.searchsorted(np.cumsum(self._widths[ids]), ends, side="left") + 1)
            packed, start = ids.tobytes(), 0
            for piece, stop in zip(joined, cuts.tolist()):
                self._cache[piece] = packed[start:stop]
                start = stop

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, ``ID_BYTES`` bytes each."""
        if not text:
            return b""
        # A plain split is several times faster, and right unless a blank precedes a
        # blank or a sign.
        first, *pieces = _CHUNKS.split(text) if _OTHER_BLANK.search(text) else text.split(" ")
        cache = self._cache
        if unseen := set(pieces).difference(cache):
            if len(cache) > self._max_cached:
                cache.clear()
                unseen = set(pieces)
            self._learn(unseen)
        return self._exactly(first) + b"".join(map(cache.__getitem__, pieces))


@functools.lru_cache(maxsize=2)
def encoder(folder: str | None = None) -> PackedEncoder:
    """One encoder per worker process; ``folder`` defaults to ``TOKENIZER_DIR`` there."""
    return PackedEncoder(folder or os.environ["TOKENIZER_DIR"])
