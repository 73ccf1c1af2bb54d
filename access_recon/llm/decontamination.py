"""Verbatim benchmark passages in documents, by suffix arrays over the documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from access_recon.llm.texts import as_bytes, map_texts, slices, unused_name

# Words are runs of 0-9, letters and everything outside ASCII; A-Z is lower-cased.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
MATCH = "ARRAY<STRUCT<item_id: BIGINT, start: INT, item_start: INT, length: INT>>"
PAIR_BITS = 22
BLOCK_WORDS = 1_000_000
SHARD_BYTES = 4_000_000  # of documents that share a suffix array


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class TestSuffixes:
    """Every window of a block of benchmark items, as keys of word numbers."""

    __test__ = False

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int):
        self.window, self.numbers = window, {}
        rows, self.items, self.starts, self.lengths = [], [], [], []
        for item, words in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                rows.append(ids[i:i + window])
                self.items.append(item)
                self.starts.append(i)
                self.lengths.append(len(rows[-1]))
        self.items = pa.array(self.items, pa.int64())
        self.starts, self.lengths = np.array(self.starts, np.int64), np.array(self.lengths, np.int64)
        low, high = (np.array([r + [pad] * (window - len(r)) for r in rows], ">u4").reshape(-1, window)
                     for pad in (0, 2**32 - 1))
        self.low, self.high = self.keys(low), self.keys(high)
        # A suffix can only match if its first two words start some window.
        self.pairs = np.zeros(1 << PAIR_BITS, bool)
        if rows:
            self.pairs[self.pair(low[:, 0], low[:, min(1, window - 1)])] = True
            single = np.isin(np.arange(len(self.numbers) + 1), low[self.lengths == 1, 0])
            self.single = single if single.any() else None

    @staticmethod
    def keys(rows: np.ndarray) -> np.ndarray:
        """Rows of word numbers as byte strings that sort in the same order."""
        return np.ascontiguousarray(rows).view(f"S{4 * rows.shape[1]}").ravel()

    @staticmethod
    def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        mixed = (first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                 + second.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        return (mixed >> np.uint64(64 - PAIR_BITS)).astype(np.int64)

    def search(self, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``shard`` at which a window occurs, and the window there.

        ``shard`` holds the word numbers of many documents with a 0 after each.
        """
        if not len(self.low):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        padded = np.concatenate([shard, np.zeros(self.window, np.uint32)])
        wanted = self.pairs[self.pair(padded[:-1], padded[1:] if self.window > 1 else padded[:-1])][:len(shard)]
        if self.single is not None:
            wanted |= self.single[shard]
        suffixes = np.flatnonzero(wanted & (shard > 0))
        keys = self.keys(padded[suffixes[:, None] + np.arange(self.window)].astype(">u4"))
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        first, last = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        counts = last - first
        which = np.repeat(np.arange(len(counts)), counts)
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return suffixes[first[which] + inside], which

    def matches(self, shard: np.ndarray, doc_starts: np.ndarray) -> pa.ListArray:
        """For each document its longest verbatim matches with each item."""
        at, which = self.search(shard)
        # Windows that follow each other in the document and in the item are one match.
        row, item_start = which - self.starts[which], self.starts[which]  # row: the item's first window
        order = np.lexsort((at, at - item_start, row))
        at, which, row, item_start = at[order], which[order], row[order], item_start[order]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(row) != 0) | (np.diff(at) != 1) | (np.diff(item_start) != 1)
        begin = np.flatnonzero(new)
        end = np.append(begin, len(at))[1:] - 1
        start, length = at[begin], at[end] - at[begin] + self.lengths[which[end]]
        order = np.argsort(start, kind="stable") if len(begin) else np.empty(0, np.int64)
        begin, start, length = begin[order], start[order], length[order]
        doc = np.searchsorted(doc_starts, start, "right") - 1
        offsets = np.searchsorted(doc, np.arange(len(doc_starts) + 1), "left")
        found = pa.StructArray.from_arrays(
            [self.items.take(pa.array(which[begin])), pa.array((start - doc_starts[doc]).astype(np.int32)),
             pa.array(item_start[begin].astype(np.int32)), pa.array(length.astype(np.int32))],
            ["item_id", "start", "item_start", "length"])
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), found)


def blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[TestSuffixes]:
    """The benchmark in blocks of about ``block_words`` words; at least one block."""
    items, n = [], 0
    for r in benchmark.select("item_id", "text").toLocalIterator():
        words = words_of((r.text or "").encode())
        items.append((r.item_id, words))
        n += len(words)
        if n >= block_words:
            yield TestSuffixes(items, window)
            items, n = [], 0
    yield TestSuffixes(items, window)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``: where benchmark items occur verbatim.

    A match is a longest run of equal words, of at least ``window`` words or a
    whole shorter item: item_id, its first word in the document, its first word
    in the item and its length. Each batch of documents is a shard with its
    own suffix array, in which every suffix of the benchmark is searched; no
    document leaves its task. A benchmark of any size goes over the documents
    in blocks, one after the other in the same task.

    Null and empty texts have no words and no matches; an empty benchmark
    matches nothing. Items may repeat. Columns n_words and matches of ``docs``
    are replaced.
    """
    kept = docs.drop(*[c for c in docs.columns if c.lower() in ("n_words", "matches")])
    rows, found = search_blocks(kept, benchmark, window, block_words)
    return rows.select(*[f"`{c}`" for c in kept.columns], "n_words", F.concat(*found).alias("matches"))


def search_blocks(rows: DataFrame, benchmark: DataFrame, window: int,
                  block_words: int) -> tuple[DataFrame, list[str]]:
    """``rows`` with one column of matches for each block, and these columns' names;
    also with n_words, unless there is such a column."""
    found = []
    for block in blocks(benchmark, window, block_words):
        found.append(unused_name(rows, "matches"))
        counted = "" if "n_words" in map(str.lower, rows.columns) else ", n_words INT"
        schema = T.StructType(rows.schema.fields + T.StructType.fromDDL(f"`{found[-1]}` {MATCH}{counted}").fields)
        rows = map_texts(rows, partial(search_batches, block, found[-1], bool(counted)), schema)
    return rows, found


def search_batches(block: TestSuffixes, column: str, count: bool,
                   batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=SHARD_BYTES):
        # One text at a time, as words take ten times the memory of their numbers.
        texts = [np.fromiter(chain(map(block.numbers.get, words_of(t), repeat(0)), [0]), np.uint32)
                 for t in as_bytes(batch.column("text"))]
        lengths = np.array([len(t) - 1 for t in texts], np.int64)
        starts = np.cumsum(lengths + 1) - lengths - 1
        batch = batch.append_column(column, block.matches(np.concatenate(texts), starts))
        yield batch.append_column("n_words", pa.array(lengths.astype(np.int32))) if count else batch


def hit_words() -> Column:
    """Number of words of a document that lie inside any of its matches."""
    inside = F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1))
    return F.size(F.array_distinct(F.flatten(inside))).cast("long")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item occurs."""
    rows, found = search_blocks(docs, benchmark, window, BLOCK_WORDS)
    return rows.where(F.size(F.concat(*found)) == 0).select(*[f"`{c}`" for c in docs.columns])
