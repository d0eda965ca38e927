"""Token ids of whole text columns, computed once per distinct word.

Both kinds of byte-pair vocabulary used here cut a text into words before they
merge anything, so the ids of a text are the ids of its words in a row.  An
encoder therefore hands each distinct word to the tokenizers library once and
assembles every text from a bounded table of known words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gantry.llm.words import BLANK, slices, span_hashes

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, bool)
_STOP[[ord("."), ord(",")]] = True


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or, by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their ids: a word keeps the blanks before it.

    Cuts lie before a run of ASCII blanks, and before a full stop or comma that
    follows an ASCII letter.  There is no cut after characters that may
    themselves be non-ASCII blanks, as those join the run.
    """
    before = np.zeros(len(data) + 3, np.uint8)
    before[3:] = data
    last, lead2, lead3 = before[2:-1], before[1:-2], before[:-3]
    plain = (last < 0x80) | ((lead2 >= 0xC3) & (lead2 <= 0xDF)) | (lead3 >= 0xE4)
    cut = (BLANK[data] & ~BLANK[last] & plain) | (_STOP[data] & _LETTER[last])
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes text columns with a tokenizer file; ``words`` bounds the table of known words."""

    def __init__(self, path: str, words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # such strings in a text are ordinary text
        self.words = words
        self._forget()

    def _forget(self) -> None:
        self.slot: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.first = np.zeros(1 << 14, np.int64)
        self.count = np.zeros(1 << 14, np.int64)
        self.used = 0

    def _learn(self, keys: list[int], words: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        flat = np.array([i for ids in encoded for i in ids], np.uint32)
        known = len(self.slot)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while known + len(keys) > len(self.first):
            self.first = np.concatenate([self.first, np.zeros_like(self.first)])
            self.count = np.concatenate([self.count, np.zeros_like(self.count)])
        counts = np.array([len(ids) for ids in encoded], np.int64)
        self.count[known : known + len(keys)] = counts
        self.first[known : known + len(keys)] = self.used + np.cumsum(counts) - counts
        self.ids[self.used : self.used + len(flat)] = flat
        self.used += len(flat)
        self.slot.update(zip(keys, range(known, known + len(keys))))

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order, as unsigned 32-bit integers; null texts have none."""
        for data, offsets in slices(column):
            starts = word_starts(data, offsets)
            ends = np.append(starts[1:], len(data))[: len(starts)]
            keys, where, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            keys = keys.tolist()
            if len(self.slot) + len(keys) > self.words:
                self._forget()
            new = [k for k, key in enumerate(keys) if key not in self.slot]
            if new:
                raw = data.tobytes()
                self._learn([keys[k] for k in new], [raw[starts[where[k]] : ends[where[k]]].decode() for k in new])
            slots = np.array([self.slot[key] for key in keys], np.int64)[word]
            counts = self.count[slots]
            total = np.concatenate([[0], np.cumsum(counts)])
            ids = self.ids[np.repeat(self.first[slots] - total[:-1], counts) + np.arange(total[-1])]
            at = total[np.searchsorted(starts, offsets)]
            yield from (ids[a:b] for a, b in zip(at[:-1], at[1:]))


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file; tasks that share a worker share its known words."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
