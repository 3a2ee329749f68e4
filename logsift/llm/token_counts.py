"""Token counts of whole texts under a byte-level BPE vocabulary, without building the tokens.

Each task cuts its texts into pre-tokens, and merges those it has not met yet
as ragged arrays: in every step each pre-token joins its pair of lowest rank,
all pre-tokens at once, until none has a known pair. The symbols left are its
tokens. A text's count is the sum over its pre-tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.spans import Known, offsets, rolling, slices, span_hashes, text_bytes, words
from logsift.llm.tokens import ODD, REMEMBERED, byte_kinds, byte_symbols, cut, default_tokenizer
from logsift.session import read_table, ship_package

# White space other than the six ASCII blanks; texts that hold it are cut by the tokenizer itself.
_OTHER_BLANKS = re.compile("[\x1c-\x1f\x85\xa0  -     　]")


class Merges:
    """The merge rules of a byte-level BPE tokenizer file, as sorted arrays."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        vocab, pairs = model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.joined = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.of_byte = np.array([vocab[s] for s in byte_symbols()], np.int64)

    def count(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each of the byte sequences that ``data`` holds one after another. None may be empty."""
        out, none = np.array(lengths, np.int64), len(self.joined)
        symbols, own = self.of_byte[data], np.repeat(np.arange(len(lengths)), lengths)
        while len(symbols) > 1:
            keys = symbols[:-1] << 32 | symbols[1:]
            place = np.minimum(np.searchsorted(self.keys, keys), none - 1)
            rank = np.where((self.keys[place] == keys) & (own[:-1] == own[1:]), self.ranks[place], none)
            rank = np.append(rank, none)
            first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            sizes = np.diff(np.append(first, len(own)))
            lowest = np.minimum.reduceat(rank, first)
            hit = (rank == np.repeat(lowest, sizes)) & (rank < none)
            # Of overlapping pairs (as in "aaa"), every other one is joined, from the left.
            at = np.arange(len(hit))
            hit &= (at - np.maximum.accumulate(np.where(hit, -1, at))) % 2 == 1
            where = np.flatnonzero(hit)
            np.subtract.at(out, own[where], 1)
            symbols[where] = self.joined[rank[where]]
            keep = np.repeat(lowest < none, sizes)  # pre-tokens without a known pair are done
            keep[where + 1] = False
            symbols, own = symbols[keep], own[keep]
        return out


class TokenCounter:
    """Counts the tokens of texts as the tokenizer file at ``path`` gives them, special strings included."""

    _open: dict[str, TokenCounter] = {}

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.merges, self.cutter = Merges(path), tokenizer.pre_tokenizer
        special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.kinds = byte_kinds("'<|>")
        self.byte_of = {s: b for b, s in enumerate(byte_symbols())}
        self.known, self.counts = Known(), np.zeros(0, np.int64)

    @classmethod
    def shared(cls, path: str) -> TokenCounter:
        """One counter per worker and file, so that tasks of a worker share what it remembers."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def _whole(self, text: str) -> int:
        """The count of a text of any kind, cut by the tokenizer's own rule."""
        plain = self.special.split(text)
        found = [[self.byte_of[c] for c in w] for part in plain if part for w, _ in self.cutter.pre_tokenize_str(part)]
        total = len(plain) - 1
        return total + int(self.merges.count(np.array([b for w in found for b in w], np.int64), np.array([len(w) for w in found], np.int64)).sum())

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null and empty texts have none."""
        if len(self.known) > REMEMBERED:
            self.known, self.counts = Known(), np.zeros(0, np.int64)
        data, at = text_bytes(texts)
        kinds = cut(data, at, self.kinds)
        out = np.zeros(len(texts), np.int64)
        whole = [k for k in np.unique(np.searchsorted(at, np.flatnonzero(kinds == ODD), "right") - 1).tolist() if _OTHER_BLANKS.search(texts[k].as_py())]
        for k in whole:
            out[k] = self._whole(texts[k].as_py())
        starts, ends, _ = words(data, at, kinds)
        ends_here = np.zeros(len(data) + 1, bool)
        ends_here[at] = True
        # A word takes one space before it along; the rest of the white space stands alone,
        # and its last character too if that is no space.
        led = (starts > 0) & ~ends_here[starts] & (data[np.maximum(starts, 1) - 1] == 32)
        blanks, stops, _ = words(data, at, (kinds == 0).astype(np.uint8))
        inner = ~ends_here[stops]
        last = inner & (stops - blanks > 1) & (data[np.maximum(stops, 1) - 1] != 32)
        shorter = inner & ((data[np.maximum(stops, 1) - 1] == 32) | last)
        spans = np.concatenate([starts - led, blanks, stops[last] - 1]), np.concatenate([ends, stops - shorter, stops[last]])
        odd = np.concatenate([kinds[starts] == ODD, np.zeros(len(spans[0]) - len(starts), bool)])
        some = spans[1] > spans[0]
        starts, ends, odd = spans[0][some], spans[1][some], odd[some]
        codes, new = self.known.lookup(span_hashes(rolling(data), starts, ends))
        if len(new):
            lengths = ends[new] - starts[new]
            fresh = np.zeros(len(new), np.int64)
            plain = np.flatnonzero(~odd[new])
            if len(plain):
                bytes_of = data[np.arange(int(lengths[plain].sum())) + np.repeat(starts[new[plain]] - offsets(lengths[plain])[:-1], lengths[plain])]
                fresh[plain] = self.merges.count(bytes_of, lengths[plain])
            for k in np.flatnonzero(odd[new]).tolist():
                fresh[k] = self._whole(data[starts[new[k]] : ends[new[k]]].tobytes().decode())
            self.counts = np.concatenate([self.counts, fresh])
        sums = np.bincount(np.searchsorted(at, starts, "right") - 1, self.counts[codes], len(texts)).astype(np.int64)
        sums[whole] = out[whole]
        return sums


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """The size of every text in ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and
    over_limit (n_tokens > ``limit``). Null and empty texts have no tokens.
    """
    path = tokenizer or default_tokenizer("byte_bpe_50k.json")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter.shared(path)
        for batch in slices(batches):
            _, at = text_bytes(batch.column("text"))
            tokens = counter.count(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(at)), pa.array(tokens), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def run_count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
