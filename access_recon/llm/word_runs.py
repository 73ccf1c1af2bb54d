"""Stretches of words that repeat with a fixed period, in every document.

The documents of a batch form one sequence of numbers in which no two
documents share one, so one suffix array serves them all and no repeat
crosses from one document into the next. Suffixes that share their first d
words are neighbours in it: an interval. If the suffixes at i and i + d lie
in the same interval, the d words at i stand twice in a row. Only the
suffixes outside an interval's largest part are looked up, so each takes part
in few intervals. The squares found this way end where their run ends;
turning them to the left, by whole powers of two, gives the run's start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from access_recon.llm.texts import map_texts, slices

BATCH_BYTES = 2_000_000
PORTION = 4_000_000  # suffixes looked up at a time


def batch_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words between ASCII white space, each document's number of words,
    and per word a number that only equal words of one document share."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.string()))
    words, doc = split.flatten(), pc.list_parent_indices(split).to_numpy()
    real = pc.greater(pc.binary_length(words), 0)
    words, doc = words.filter(real), doc[real.to_numpy(zero_copy_only=False)]
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy() + doc * max(1, len(coded.dictionary))
    return words, np.bincount(doc, minlength=len(texts)), codes


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffixes in order, and for each power of two a list of ranks:
    two positions have the same rank if that many words from there on are equal.

    Each turn orders only the suffixes that are still tied, by what follows them.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable").astype(np.int32)
    tied, keys, place = np.arange(n), codes[order], order
    ranks, width = [np.zeros(n, np.int32)], 0
    while True:
        first = np.append(True, keys[1:] != keys[:-1])
        starts = np.flatnonzero(first)
        ranks[-1][place] = tied[starts][np.cumsum(first) - 1]
        size = np.diff(np.append(starts, len(keys)))
        tied = tied[np.repeat(size > 1, size)]
        if not len(tied):
            return order, ranks
        width = width * 2 or 1
        place, rank = order[tied], ranks[-1]
        after = place.astype(np.int64) + width
        keys = rank[place].astype(np.int64) * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        turn = np.argsort(keys, kind="stable")
        keys, place = keys[turn], place[turn]
        order[tied] = place
        ranks.append(rank.copy())


def shared_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words are equal from positions ``a`` and ``b`` on, or before them."""
    n, shared = len(ranks[0]), np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        step = 1 << level
        x, y = (a - shared - step, b - shared - step) if back else (a + shared, b + shared)
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < n)
        shared[inside & (ranks[level][np.clip(x, 0, n - 1)] == ranks[level][np.clip(y, 0, n - 1)])] += step
    return shared


def intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Depth of each interval of the suffix array, its number of parts, and the
    places that bound the parts, those of all intervals one after the other.

    ``shared`` has, for each place, how many words its suffix shares with the
    one before. A part ends where neighbours share no more than the depth.
    """
    depth_at = np.append(shared, 0)
    places = np.flatnonzero(depth_at | np.append(0, shared))
    depths, parts, bounds = [], [], []
    unfinished: list[tuple[int, list[int]]] = []  # outermost first: depth, bounds so far
    for place, depth in zip(places.tolist(), depth_at[places].tolist()):
        first = place - 1
        while unfinished and unfinished[-1][0] > depth:
            inner_depth, inner = unfinished.pop()
            first = inner[0]
            depths.append(inner_depth)
            parts.append(len(inner))
            bounds += inner
            bounds.append(place)
        if depth:
            if unfinished and unfinished[-1][0] == depth:
                unfinished[-1][1].append(place)
            else:
                unfinished.append((depth, [first, place]))
    return np.array(depths, np.int64), np.array(parts, np.int64), np.array(bounds, np.int64)


def smaller_parts(parts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of every interval all parts but a largest: the interval's number, the
    part's first place and its size. Also each interval's first and last place."""
    ends = np.cumsum(parts + 1)
    first, last = bounds[ends - parts - 1], bounds[ends - 1] - 1
    inside = np.ones(len(bounds), bool)
    inside[ends - 1] = False
    start = bounds[inside]
    size = np.diff(bounds, append=0)[inside]
    owner = np.repeat(np.arange(len(parts)), parts)
    by_size = np.lexsort((size, owner))
    keep = np.ones(len(start), bool)
    keep[by_size[np.cumsum(parts) - 1]] = False
    return owner[keep], start[keep], size[keep], first, last


def squares(codes: np.ndarray, order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Rows (start, period) of every stretch that stands twice in a row and
    whose next word ends the repetition."""
    n, place_of = len(codes), ranks[-1]
    shared = np.zeros(n, np.int64)
    alike = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    shared[alike] = shared_words(ranks, order[alike - 1].astype(np.int64), order[alike].astype(np.int64))
    depth, parts, bounds = intervals(shared)
    if not len(depth):
        return np.empty((0, 2), np.int64)
    owner, start, size, first, last = smaller_parts(parts, bounds)
    found = []
    # Portions of bounded size, since the parts of all intervals have up to n log n suffixes.
    portion = np.cumsum(size) // PORTION
    for lo, hi in zip(*(np.searchsorted(portion, np.unique(portion), side) for side in ("left", "right"))):
        sizes = size[lo:hi]
        places = np.arange(sizes.sum()) + np.repeat(start[lo:hi] - np.cumsum(sizes) + sizes, sizes)
        at, which = order[places].astype(np.int64), np.repeat(owner[lo:hi], sizes)
        period = depth[which]
        for left in (at, at - period):
            right = left + period
            other = right if left is at else left
            inside = (other >= 0) & (other < n)
            there = place_of[np.clip(other, 0, n - 1)]
            hit = inside & (there >= first[which]) & (there <= last[which])
            s, p = left[hit], period[hit]
            after = s + 2 * p
            ends = (after >= n) | (codes[s + p] != codes[np.minimum(after, n - 1)])
            found.append(np.stack([s[ends], p[ends]], 1))
    return np.unique(np.concatenate(found), axis=0)


def word_runs(codes: np.ndarray, least: int) -> np.ndarray:
    """Rows (start, length, period) of all runs of at least ``least`` words, by start and period."""
    if len(codes) < 2:
        return np.empty((0, 3), np.int64)
    order, ranks = suffix_array(codes)
    start, period = squares(codes, order, ranks).T
    turns = shared_words(ranks, start, start + period, back=True)
    runs = np.stack([start - turns, turns + 2 * period, period], 1)
    runs = runs[runs[:, 1] >= least]
    runs = runs[np.lexsort(runs.T[::-1])]
    # Twice a run's period gives the same stretch again: the smallest period counts.
    same = np.append(False, (runs[1:, :2] == runs[:-1, :2]).all(1)) if len(runs) else np.empty(0, bool)
    runs = runs[~same]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def batch_runs(least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=BATCH_BYTES):
        words, counts, codes = batch_words(batch["text"])
        runs = word_runs(codes, least)
        start, length, period = runs.T
        ends = np.append(0, np.cumsum(counts))
        doc = np.searchsorted(ends, start, "right") - 1
        change = np.bincount(start + period, minlength=len(codes) + 1) - np.bincount(
            start + length, minlength=len(codes) + 1)
        kept = np.cumsum(change)[:len(codes)] == 0
        kept_ends = np.append(0, np.cumsum(kept))[ends]
        collapsed = pc.binary_join(pa.ListArray.from_arrays(kept_ends.astype(np.int32), words.filter(pa.array(kept))), " ")
        found = pa.StructArray.from_arrays([pa.array(x) for x in (start - ends[doc], length, period)],
                                           ["start", "length", "period"])
        per_doc = np.append(0, np.cumsum(np.bincount(doc, minlength=len(counts))))
        yield pa.record_batch([batch["doc_id"], pa.array(counts), pa.ListArray.from_arrays(per_doc.astype(np.int32), found),
                               collapsed.cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def find_word_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Every run of every text, and the text without the repetitions.

    A run is a stretch of at least ``least`` words in which words ``period``
    apart are equal, which holds its smallest period at least twice and which
    no neighbouring word continues. Returns, per row of ``docs``,

    * ``doc_id`` and ``n_words``, the words between ASCII white space;
    * ``runs``: start (number of the first word, from 0), length and period,
      in words, by start and period;
    * ``collapsed``: the words outside runs and the first period of each run,
      joined by one space. A word that any run repeats is left out.

    Null and empty texts have no words, no runs and an empty ``collapsed``.
    Repeated rows stay; columns other than doc_id and text aren't read.
    """
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_texts(rows, partial(batch_runs, least),
                     f"doc_id {kind}, n_words LONG, runs ARRAY<STRUCT<start: LONG, length: LONG, period: LONG>>, "
                     "collapsed STRING")
