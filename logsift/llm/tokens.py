"""Token ids of whole texts by a lower-casing tokenizer that drops white space.

Such a tokenizer cuts a text into words and encodes each by itself, so each
Python worker encodes a word once and then copies its ids. Blank-separated
pieces with characters whose cutting is less plain (apostrophes, special strings,
other scripts) are encoded whole; both ways give the tokenizer's own ids.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from logsift.llm.spans import BLANKS, Known, offsets, ragged, rolling, span_hashes, text_bytes, words

# Words a worker remembers; when more have been seen it starts over, which changes its speed only.
REMEMBERED = 600_000


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves, the others for U+0100 and on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def default_tokenizer(name: str) -> str:
    """Path of the tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


LETTER, SIGN, DIGIT, ODD = 1, 2, 3, 5


def byte_kinds(odd: str) -> np.ndarray:
    """The kind of each byte; those in ``odd``, control characters and most of other scripts are ``ODD``.

    Two-byte letters from U+00C0 to U+00FF count as letters.
    """
    kinds = np.full(256, ODD, np.uint8)
    for b in range(33, 127):
        kinds[b] = LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit() else SIGN
    kinds[[*map(ord, odd)]] = ODD
    kinds[list(BLANKS)] = 0
    kinds[128:192] = kinds[0xC3] = LETTER
    return kinds


def cut(data: np.ndarray, at: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """The kind of each byte of ``data``; pieces between blanks that hold an odd byte are odd as a whole."""
    out = kinds[data]
    signs = np.flatnonzero(data == 0xC3)
    signs = signs[(data[signs + 1] == 0x97) | (data[signs + 1] == 0xB7)]  # the signs for times and divided by
    out[signs] = ODD
    if (odd := np.flatnonzero(out == ODD)).size:
        starts, ends, _ = words(data, at)
        found = np.unique(np.searchsorted(starts, odd, "right") - 1)
        out[ragged(starts[found], ends[found] - starts[found])] = ODD
    return out


class WordEncoder:
    """Encodes texts with the tokenizer file at ``path`` (byte-level BPE per lower-cased word, no white space)."""

    _open: dict[str, WordEncoder] = {}

    def __init__(self, path: str, remembered: int = REMEMBERED) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.remembered = Tokenizer.from_file(path), remembered
        self.symbols, self.kinds = dict(enumerate(byte_symbols())), byte_kinds("'<|>")
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32
        self._forget()

    @classmethod
    def shared(cls, path: str) -> WordEncoder:
        """One encoder per worker and file, so that tasks of a worker share what it remembers."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def _forget(self) -> None:
        self.known, self.ids, self.starts, self.lengths = Known(), np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, found: list[tuple[bytes, bool]]) -> None:
        """Encode words: pairs of the bytes and whether they are a plain word."""
        plain = self.tokenizer.model.tokenize
        ids = [[t.id for t in plain(w.decode("latin-1").translate(self.symbols))] if simple else self.tokenizer.encode(w.decode(), add_special_tokens=False).ids for w, simple in found]
        more = np.fromiter(map(len, ids), np.int64, len(ids))
        self.starts = np.concatenate([self.starts, len(self.ids) + offsets(more)[:-1]])
        self.lengths = np.concatenate([self.lengths, more])
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.uint32, int(more.sum()))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, and how many each has. A null text counts as empty."""
        if len(self.known) > self.remembered:
            self._forget()
        raw, at = text_bytes(texts)
        kinds = cut(raw, at, self.kinds)
        data = self.lower[raw]
        capital = np.flatnonzero(raw == 0xC3) + 1
        data[capital[raw[capital] < 0x9F]] += 32
        odd = kinds == ODD
        data[odd] = raw[odd]
        digits = np.flatnonzero(kinds == DIGIT)
        kinds[digits] = DIGIT + (digits & 1)  # each digit is a word
        starts, ends, counts = words(raw, at, kinds)
        codes, new = self.known.lookup(span_hashes(rolling(data), starts, ends) + (kinds[starts] == ODD))
        if len(new):
            every = data.tobytes()
            self._learn([(every[a:b], k != ODD) for a, b, k in zip(starts[new].tolist(), ends[new].tolist(), kinds[starts[new]].tolist())])
        lengths = self.lengths[codes]
        per_text = np.diff(offsets(lengths)[offsets(counts)])
        return self.ids[ragged(self.starts[codes], lengths)], per_text
