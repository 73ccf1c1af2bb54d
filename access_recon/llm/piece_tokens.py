"""Token ids of texts in a SentencePiece vocabulary of merges, and back.

The merges give every prefix of a word exactly one last piece. Of the pieces
that end a prefix, found by an automaton over the whole vocabulary, it is the
longest one that the merges leave apart from the last piece of what stands
before it. So one pass forwards fills a table of last pieces, and one pass
backwards reads the ids off it.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import partial
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from access_recon.llm.texts import map_texts

SPACE = "▁"  # how the vocabulary writes a space
CACHED_WORDS = 500_000
CACHED_PAIRS = 2_000_000


class PieceEncoder:
    """Encodes texts by a model's pieces and scores, and decodes ids."""

    def __init__(self, model: bytes):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor
        self.library = sp = SentencePieceProcessor(model_proto=model)
        special = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        pieces = {i: sp.id_to_piece(i) for i in range(sp.vocab_size()) if not any(kind(i) for kind in special)}
        self.pieces, self.end = pieces, sp.eos_id()
        self.order = {piece: -sp.get_score(i) for i, piece in pieces.items()}  # the lowest merges first
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.matches = Automaton()
        for i, piece in pieces.items():
            if self.merged(piece) == [piece]:
                self.matches.add_word(piece, (len(piece), i))
        self.matches.make_automaton()
        self.apart: dict[tuple[int, int], bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        self.parts = re.compile(self.part_pattern())

    def part_pattern(self) -> str:
        """A pattern that cuts a text where no piece can cross, if the vocabulary allows it."""
        every = "\n".join(self.pieces.values())
        if re.search(f"[^{SPACE}\n]{SPACE}", every) or every.count("\n") >= len(self.pieces):
            return r"(?s).+"
        return f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging neighbours, the best pair first, then the leftmost."""
        parts, never = list(text), float("inf")
        costs = [self.order.get(a + b, never) for a, b in zip(parts, parts[1:])]
        while costs and (least := min(costs)) < never:
            i = costs.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            if i:
                costs[i - 1] = self.order.get(parts[i - 1] + parts[i], never)
            if i < len(costs):
                costs[i] = self.order.get(parts[i] + parts[i + 1], never)
        return parts

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the merges of the two pieces' joint text end in these two pieces."""
        pair = left, right
        if pair not in self.apart:
            if len(self.apart) >= CACHED_PAIRS:
                self.apart.clear()
            a, b = self.pieces[left], self.pieces[right]
            self.apart[pair] = self.merged(a + b) == [a, b]
        return self.apart[pair]

    def word_ids(self, word: str) -> tuple[int, ...]:
        last: list[tuple[int, int] | None] = [None] * len(word)
        for end, match in self.matches.iter(word):  # the longest match of an end comes first
            if last[end] is None:
                before = last[end - match[0]] if end >= match[0] else None
                if before is None or self.stay_apart(before[1], match[1]):
                    last[end] = match
        ids, end = [], len(word) - 1
        while end >= 0:
            if last[end] is None:  # a character without a piece is written as its bytes
                ids.extend(self.bytes[b] for b in reversed(word[end].encode()))
                end -= 1
            else:
                length, piece = last[end]
                ids.append(piece)
                end -= length
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, then the end id."""
        ids, known = [], self.words
        for word in self.parts.findall(self.library.normalize(text)):
            found = known.get(word)
            if found is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                found = known[word] = self.word_ids(word)
            ids.extend(found)
        ids.append(self.end)
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


def worker_encoder(model: bytes) -> PieceEncoder:
    """The encoder of this worker process: what it has met serves later tasks too."""
    state = sys.modules.setdefault("access_recon_piece_state", ModuleType("access_recon_piece_state"))
    if getattr(state, "model", None) != model:
        state.model, state.encoder = model, PieceEncoder(model)
    return state.encoder


def encode_batches(model: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = worker_encoder(model)
    for batch in batches:
        ids = [encoder.encode(text or "") for text in batch["text"].to_pylist()]
        ends = np.cumsum([0, *map(len, ids)])
        flat = np.fromiter((i for x in ids for i in x), np.int32, ends[-1])
        yield pa.record_batch([batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                               pa.array(map(encoder.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, the ``ids`` of the whole text with an end id behind them, and the text ``decoded`` from them.

    ``model`` is the content of a SentencePiece model file trained by merges
    (BPE). Null and empty texts have only the end id. Equal texts have equal
    ids. Repeated rows stay, and columns other than doc_id and text aren't read.
    """
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_texts(rows, partial(encode_batches, model), f"doc_id {kind}, ids ARRAY<INT>, decoded STRING")
