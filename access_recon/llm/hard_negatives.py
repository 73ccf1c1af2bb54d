"""Hard negatives of embedding vectors, searched in cover trees.

A positive of an anchor is one of its best rows of the same label. Its hard
negatives are rows of other labels that score nearly as high. Scores are inner
products, which no tree of distances can search directly. So each candidate
gets one more component that brings all of a tree to the same length; as
anchors have 0 there, their scores stay as they are, and the angle between an
anchor and a node's centre, give or take the node's covering radius, bounds the
scores of all rows below it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import dataset, fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from access_recon.llm import texts  # its import lets this package's functions travel to the workers
from access_recon.llm.tables import scratch_path, stored

BLOCK_ROWS = 16_384   # candidates in memory at a time, and anchors searched at a time
LEAF_ROWS = 512
FANOUT = 16
SAME = 1e-6  # rows within this angle aren't told apart


@dataclass
class Node:
    """A part of a tree's rows: all lie within ``radius`` (an angle) of ``centre``."""
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node]


def angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Angles between unit vectors."""
    return np.arccos(np.clip(a @ b.T, -1, 1))


def cover_tree(units: np.ndarray, rows: np.ndarray, centre: int) -> Node:
    """The tree of ``rows`` of ``units``. Children's centres are rows far from
    each other, added until they cover the rows at half the node's radius."""
    away = angles(units[rows], units[centre])
    node = Node(units[centre], float(away.max()), rows, [])
    if len(rows) <= LEAF_ROWS or node.radius < SAME:
        return node
    centres, nearest, owner = [centre], away, np.zeros(len(rows), np.int64)
    while len(centres) < FANOUT and nearest.max() > node.radius / 2:
        centres.append(int(rows[nearest.argmax()]))
        away = angles(units[rows], units[centres[-1]])
        owner[away < nearest] = len(centres) - 1
        nearest = np.minimum(away, nearest)
    parts = [rows[owner == i] for i in range(len(centres))]
    node.children = [cover_tree(units, part, c) for part, c in zip(parts, centres) if len(part)]
    return node


class Best:
    """The ``keep`` best candidates of every window met so far: by score, then by smaller id."""

    def __init__(self, windows: int, keep: int):
        self.keep, self.least = keep, np.full(windows, -np.inf)
        self.window, self.score, self.id = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)

    def add(self, window: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        window, score, ids = (np.concatenate(x) for x in (
            (self.window, window), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, window))
        window = window[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        kept = order[place < self.keep]
        self.window, self.score, self.id = window[place < self.keep], score[kept], ids[kept]
        full = place == self.keep - 1
        self.least[window[full]] = score[order[full]]


@dataclass
class Anchors:
    """Anchors and their windows: the scores from ``low`` to ``high`` of anchor ``owner``."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    owner: np.ndarray
    low: np.ndarray
    high: np.ndarray


def search(tree: Node, length: float, ids: np.ndarray, vectors: np.ndarray, anchors: Anchors,
           windows: np.ndarray, best: Best) -> None:
    """Add the rows of one tree to the best of the given windows.

    The node with the highest bound comes first. A window passes over a node
    whose scores all lie outside it, or below its best ones so far.
    """
    sizes = np.linalg.norm(anchors.vectors, axis=1)
    units = np.hstack([anchors.vectors / np.maximum(sizes, 1e-300)[:, None], np.zeros((len(sizes), 1))])
    slack = 1e-7 * length * sizes + 1e-9  # for rounding; leaves are compared exactly

    def visit(node: Node, windows: np.ndarray) -> None:
        who = anchors.owner[windows]
        angle = angles(units[who], node.centre)
        upper = length * sizes[who] * np.cos(np.maximum(angle - node.radius, 0)) + slack[who]
        lower = length * sizes[who] * np.cos(np.minimum(angle + node.radius, np.pi)) - slack[who]
        inside = (upper >= anchors.low[windows]) & (lower <= anchors.high[windows])
        if inside.any():
            heapq.heappush(waiting, (-upper[inside].max(), len(nodes)))
            nodes.append((node, windows[inside], upper[inside]))

    nodes, waiting = [], []
    visit(tree, windows)
    while waiting:
        node, windows, upper = nodes[heapq.heappop(waiting)[1]]
        windows = windows[upper >= best.least[windows]]
        if node.children:
            for child in node.children:
                visit(child, windows)
            continue
        owners, which = np.unique(anchors.owner[windows], return_inverse=True)
        for start in range(0, len(node.rows), LEAF_ROWS):
            rows = node.rows[start:start + LEAF_ROWS]
            scores = (anchors.vectors[owners] @ vectors[rows].T)[which]
            fits = ((scores >= np.maximum(anchors.low, best.least)[windows, None])
                    & (scores <= anchors.high[windows, None]) & (ids[rows] != anchors.ids[anchors.owner[windows], None]))
            window, row = np.nonzero(fits)
            best.add(windows[window], scores[window, row], ids[rows[row]])


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def anchor_blocks(folder: str, width: int) -> Iterator[tuple[pa.RecordBatch, Anchors]]:
    """The stored anchors whose vectors have ``width`` components, block by block."""
    store, root = fs.FileSystem.from_uri(folder)
    for batch in dataset.dataset(root, filesystem=store, format="parquet").to_batches(batch_size=BLOCK_ROWS // 16):
        batch = batch.filter(pc.equal(pc.list_value_length(batch["vector"]), width))
        if batch.num_rows:
            bounds = batch["windows"].flatten()
            yield batch, Anchors(batch["id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["vector"]),
                                 pc.list_parent_indices(batch["windows"]).to_numpy(),
                                 bounds.field("low").to_numpy(), bounds.field("high").to_numpy())


def search_block(block: pa.Table, folder: str, same_label: bool, keep: int) -> Iterator[pa.RecordBatch]:
    """The best rows of a block of candidates for all windows of all anchors."""
    widths = pc.list_value_length(block["vector"]).to_numpy()
    for width in np.unique(widths):
        rows = block.filter(pa.array(widths == width)).combine_chunks()
        ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"].combine_chunks())
        squared = (vectors ** 2).sum(1)
        length = max(float(np.sqrt(squared.max())), 1e-300)
        units = np.hstack([vectors, np.sqrt(np.maximum(length ** 2 - squared, 0))[:, None]]) / length
        trees = {}
        for label in np.unique(labels):
            members = np.flatnonzero(labels == label)
            trees[label] = cover_tree(units, members, int(members[0]))
        for batch, anchors in anchor_blocks(folder, width):
            best = Best(len(anchors.low), keep)
            for label, tree in trees.items():
                windows = np.flatnonzero((anchors.labels[anchors.owner] == label) == same_label)
                search(tree, length, ids, vectors, anchors, windows, best)
            owner = anchors.owner[best.window]
            first = np.searchsorted(anchors.owner, anchors.owner)
            yield pa.record_batch([anchors.ids[owner], best.window - first[best.window], best.id, best.score],
                                  ["anchor_id", "place", "id", "score"])


def search_blocks(folder: str, same_label: bool, keep: int,
                  batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block: list[pa.RecordBatch] = []
    for batch in batches:
        block.append(batch)
        if sum(b.num_rows for b in block) >= BLOCK_ROWS:
            yield from search_block(pa.Table.from_batches(block), folder, same_label, keep)
            block = []
    if any(b.num_rows for b in block):
        yield from search_block(pa.Table.from_batches(block), folder, same_label, keep)


def best_rows(candidates: DataFrame, anchors: DataFrame, same_label: bool, keep: int) -> DataFrame:
    """For each window of each anchor its ``keep`` best candidates of the
    anchor's label or of others: anchor_id, ``place`` of the window, ``found``
    (id, score).

    The anchors lie in the shared folder, where every task reads them block by
    block, so none needs to hold them all. Each block of candidates sends on at
    most ``keep`` rows per window.
    """
    folder = scratch_path(candidates.sparkSession, "anchors")
    anchors.select("id", "label", "vector", "windows").write.parquet(folder)
    found = candidates.mapInArrow(partial(search_blocks, folder, same_label, keep),
                                  "anchor_id LONG, place LONG, id LONG, score DOUBLE")
    ranked = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))), 1, keep)
    return found.groupBy("anchor_id", "place").agg(
        F.transform(ranked, lambda r: F.struct(r["id"].alias("id"), (-r["below"]).alias("score"))).alias("found"))


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                        percent: tuple[int, int] = (80, 100)) -> DataFrame:
    """For each anchor and each of its positives the hard negatives, best first.

    ``rows`` has a whole number ``id``, a ``label`` and a ``vector`` of doubles;
    ``anchors`` tells which rows are anchors. The positives are the anchor's
    ``positives`` best other rows of its label. Hard negatives are the
    ``negatives`` best rows of other labels that score between the two
    ``percent`` of the positive's score, ends included. Equal scores go by the
    smaller id; where there are fewer rows, fewer are returned. Scores are inner
    products, and only vectors of one length are compared.

    Rows with a null or an infinite or undefined component take no part; of
    rows with the same id one does. Returns anchor_id, positive_id, rank from 1,
    negative_id, positive_score and negative_score.
    """
    whole = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where("id IS NOT NULL AND label IS NOT NULL").where(whole & (F.size("vector") > 0))
    # One row per id; the same shuffle spreads the candidates evenly, whatever their labels.
    candidates = stored(usable.select("id", F.struct("label", "vector").alias("row")).groupBy("id")
                        .agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")
    queries = candidates.where(anchors)
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    best = best_rows(candidates, queries.withColumn("windows", everything), True, positives)
    low, high = percent
    found = stored(queries.join(best.select(F.col("anchor_id").alias("id"), F.col("found").alias("positives")), "id")
                   .withColumn("windows", F.transform("positives", lambda p: F.struct(
                       (p["score"] * low / 100).alias("low"), (p["score"] * high / 100).alias("high")))), "positives")
    near = best_rows(candidates, found, False, negatives)
    pairs = found.select(F.col("id").alias("anchor_id"), F.posexplode("positives").alias("place", "positive"))
    return (near.join(pairs, ["anchor_id", "place"])
            .select("anchor_id", F.col("positive.id").alias("positive_id"),
                    F.col("positive.score").alias("positive_score"), F.posexplode("found").alias("rank", "negative"))
            .select("anchor_id", "positive_id", (F.col("rank") + 1).alias("rank"),
                    F.col("negative.id").alias("negative_id"), "positive_score",
                    F.col("negative.score").alias("negative_score")))
