"""Main text of web pages: a linear-chain random field over the leaf blocks of the page."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Container, Iterator
from functools import partial
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_recon.llm.labelled_pages import labelled_pages
from access_recon.llm.texts import map_texts

VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("script style template noscript head title svg select textarea iframe object".split())
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
tfoot th thead tr ul head title""".split())
# A start tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
IN_HEAD = set("base basefont bgsound html link meta noframes noscript script style template title".split())
LINKS = {"a", "button"}
HOLDS_ITEMS = {"ul", "ol", "menu", "dl", "table"}
NAME_PART = re.compile(r"[a-z]+")


class LeafBlocks(HTMLParser):
    """The texts between the borders of block elements, with their features.

    ``known`` features are the only ones noted of the elements around a block;
    by default all are. Buttons count as links.
    """

    def __init__(self, page: str, known: Container[str] | None = None):
        super().__init__(convert_charrefs=True)
        self.known = known
        self.open: list[tuple[str, list[str], str]] = []  # tag, features and nearest block of each open element
        self.tags: Counter[str] = Counter()  # of the open elements
        self.around: dict[str, int] = {}  # open elements with each feature
        self.blocks: list[tuple[str, list[str]]] = []
        self.parts: list[str] = []
        self.linked = self.hidden = 0
        self.link_depth: int | None = None  # open elements where the open link began
        self.feed(page)
        self.close()
        self.end_block()
        if self.blocks:
            max(self.blocks, key=lambda block: len(block[0]))[1].append("longest")

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.features(text)))
        self.parts, self.linked = [], 0

    def features(self, text: str) -> list[str]:
        near = self.open[-1][2] if self.open else "none"
        return [*sorted(self.around), f"in {near}", f"length {min(5, int(math.log2(len(text)) / 1.5))}",
                f"linked {round(4 * min(1, self.linked / len(text)))}",
                "sentence" if text[-1] in ".!?…。\"”»" else "no sentence",
                "names" if any(f.startswith("named") for f in self.around) else "no names", "any"]

    def enter(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        found = {f"under {tag}"}
        for name in " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower().split():
            parts = NAME_PART.findall(name)
            # In share-price or top-story a word says less than alone.
            found.update(f"named {part}" if len(parts) == 1 else f"named {part} and more" for part in parts)
        features = [f for f in found if self.known is None or f in self.known]
        near = tag if tag in BLOCKS else self.open[-1][2] if self.open else "none"
        self.open.append((tag, features, near))
        self.tags[tag] += 1
        self.hidden += tag in UNSEEN
        for f in features:
            self.around[f] = self.around.get(f, 0) + 1

    def leave(self, tag: str) -> None:
        """Close the last open element ``tag``, if there is one, and all inside it."""
        last = None
        while self.tags[tag] and last != tag:
            last, features, _ = self.open.pop()
            self.tags[last] -= 1
            self.hidden -= last in UNSEEN
            for f in features:
                self.around[f] -= 1
                if not self.around[f]:
                    del self.around[f]
        if self.link_depth is not None and len(self.open) < self.link_depth:
            self.link_depth = None

    def end_item(self, tag: str) -> None:
        """Close the list item or table cell that a new one ends."""
        ended = ENDS.get(tag, ())
        if any(self.tags[t] for t in ended):
            for open_tag, _, _ in reversed(self.open):
                if open_tag in HOLDS_ITEMS:
                    break
                if open_tag in ended:
                    self.leave(open_tag)
                    break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.leave("head")
        if tag in BLOCKS:
            self.end_block()
            self.leave("p")
            self.end_item(tag)
        elif tag == "br":
            self.parts.append(" ")
        elif tag in LINKS:  # also ends an open one; an anchor without href is no link
            self.link_depth = len(self.open) if tag == "button" or any(k == "href" for k, _ in attrs) else None
        if tag not in VOID and (tag in BLOCKS or tag in UNSEEN):
            self.enter(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if tag in LINKS:
            self.link_depth = None
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.leave("head")
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) if self.link_depth is not None else 0


class BlockField:
    """Whether each block of a page is main text: scores of a block's features
    and of neighbouring labels, fitted to labelled pages by likelihood."""

    def __init__(self, pages: list[tuple[str, list[int]]], rounds: int = 6, rate: float = 0.3):
        self.weights: dict[str, float] = {}
        self.after = np.zeros((2, 2))  # score of a label after another
        squares: dict[str, float] = {}
        after_squares = np.full((2, 2), 1e-6)
        parsed = [(LeafBlocks(page).blocks, np.array(labels)) for page, labels in pages]
        for _ in range(rounds):
            for blocks, labels in parsed:
                single, double = self.marginals([self.emission(f) for _, f in blocks])
                for (_, features), error in zip(blocks, labels - single):
                    for f in features:
                        squares[f] = squares.get(f, 1e-6) + error * error
                        self.weights[f] = self.weights.get(f, 0.0) + rate * error / math.sqrt(squares[f])
                seen = np.zeros((2, 2))
                np.add.at(seen, (labels[:-1], labels[1:]), 1)
                after_squares += (seen - double) ** 2
                self.after += rate * (seen - double) / np.sqrt(after_squares)

    def emission(self, features: list[str]) -> float:
        weights = self.weights
        return sum(weights[f] for f in features if f in weights)

    def marginals(self, scores: list[float]) -> tuple[np.ndarray, np.ndarray]:
        """Chance of label 1 for each block, and expected counts of label pairs."""
        n, step = len(scores), np.exp(self.after)
        local = np.array([[1.0, math.exp(max(-30.0, min(30.0, s)))] for s in scores]).reshape(n, 2)
        forward, backward = np.ones((n, 2)), np.ones((n, 2))
        for i in range(n):
            forward[i] = local[i] * (forward[i - 1] @ step if i else 1)
            forward[i] /= forward[i].sum()
        for i in range(n - 2, -1, -1):
            backward[i] = step @ (local[i + 1] * backward[i + 1])
            backward[i] /= backward[i].sum()
        single = forward * backward
        pairs = forward[:-1, :, None] * step * (local[1:] * backward[1:])[:, None, :]
        return (single[:, 1] / single.sum(axis=1),
                (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0))

    def decode(self, features: list[list[str]]) -> list[int]:
        """The most likely labels of a page's blocks."""
        (a, b), (c, d) = self.after.tolist()
        out, text, back = 0.0, 0.0, []
        for i, f in enumerate(features):
            score = self.emission(f)
            if not i:
                text = score
                continue
            back.append((text + c > out + a, text + d > out + b))
            out, text = max(out + a, text + c), score + max(out + b, text + d)
        labels = [int(text > out)] if features else []
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return labels[::-1]

    def main_text(self, page: str) -> str:
        blocks = LeafBlocks(page, self.weights).blocks
        labels = self.decode([f for _, f in blocks])
        return "\n\n".join(text for (text, _), label in zip(blocks, labels) if label)


def extract_batches(model: BlockField, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [model.main_text(page or "") for page in batch["html"].to_pylist()]
        keep = [c for c in batch.schema.names if c != "html"]
        yield batch.select(keep).append_column("text", pa.array(texts, pa.string()))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the article of each page, in place of ``html``.

    Character references are decoded once and white space inside a block is one
    space; blocks are joined by two line ends. Null, empty and damaged pages
    give what text they hold, or an empty one. Repeated rows stay repeated. A
    column text of ``pages`` is replaced.
    """
    rows = pages.drop(*[c for c in pages.columns if c.lower() == "text"])
    return map_texts(rows, partial(extract_batches, BlockField(labelled_pages())),
                     rows.drop("html").withColumn("text", F.lit("")).schema, "html")
