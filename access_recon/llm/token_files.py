"""Token ids as Arrow files of equal-length sequences.

A folder of token files holds, for each part of the corpus,

* ``tokens-<part>.arrow``: an Arrow file with the columns ``ids`` (fixed-size
  lists of token ids) and ``mask`` (fixed-size lists of booleans, false
  behind the last id of the part). All batches but the last have
  BATCH_ROWS sequences, so sequence i is row i % BATCH_ROWS of batch
  i // BATCH_ROWS and is read from a memory map without copying.
* ``documents-<part>.arrow``: doc_id, start in the part's run of ids, n_tokens.

Parts follow each other in ascending order of doc_id.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator
from functools import partial
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from access_recon.llm.tables import stored
from access_recon.llm.texts import map_texts, slices

BATCH_ROWS = 256
CACHED_WORDS = 1_000_000
WORDS_AT_ONCE = 30         # the tokenizer takes longer for each word of a long text
ENCODED_BYTES = 4_000_000  # of texts whose words are looked up together
# A space belongs to the word after it. Before more white space or the end it
# doesn't, and such a text can't be encoded word by word.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
SPACE = "Ġ"  # how byte-level vocabularies write a space


class WordEncoder(dict):
    """Ids of `` word`` for each word met, so that common words are encoded once.

    The tokenizer never joins a space with what stands before it, so the ids
    of a text are those of its words, each with its leading space.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        tokens = map(self.tokenizer.id_to_token, range(size))
        self.starts_word = np.array([bool(t) and t.startswith(SPACE) for t in tokens])

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)

    def learn(self, words: list[str]) -> None:
        """Encode different words in few calls, and cut the ids where a token starts with a space."""
        if len(self) >= CACHED_WORDS:
            self.clear()
        for i in range(0, len(words), WORDS_AT_ONCE):
            part = words[i:i + WORDS_AT_ONCE]
            ids = self.ids(" " + " ".join(part))
            starts = (np.flatnonzero(self.starts_word[ids]) * ids.itemsize).tolist()
            data = ids.tobytes()
            self.update(zip(part, map(data.__getitem__, map(slice, starts, [*starts[1:], len(data)])), strict=True))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. A word is looked up once, however often the texts hold it."""
        loose = [bool(LOOSE_SPACE.search(x)) for x in texts]
        parts = pc.split_pattern(pa.array(["" if a else x for x, a in zip(texts, loose)], pa.string()), " ")
        begin, after_space = parts.offsets.to_numpy(), np.ones(len(parts.values), bool)
        after_space[begin[:-1]] = False
        words = parts.values.filter(pa.array(after_space)).dictionary_encode()
        # Words hold no space, and one text is converted much faster than many words.
        distinct = pc.binary_join(pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary), " ")[0]
        distinct = distinct.as_py().split(" ") if len(words.dictionary) else []
        found = list(map(self.get, distinct))
        if new := [w for w, ids in zip(distinct, found) if ids is None]:
            self.learn(new)
            found = [self[w] if ids is None else ids for w, ids in zip(distinct, found)]
        size = self.dtype.itemsize
        ends = np.cumsum([0, *map(len, found)]) // size
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), self.dtype)))
        ids = ids.take(words.indices)
        data = ids.values.to_numpy().tobytes()
        # Each text before has one word more than are counted here.
        cuts = (ids.offsets.to_numpy()[begin - np.arange(len(begin))] * size).tolist()
        heads = [x if a else x.partition(" ")[0] for x, a in zip(texts, loose)]
        return [(self.ids(head).tobytes() if head else b"") + data[i:j] for head, i, j in zip(heads, cuts, cuts[1:])]

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]


def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this worker process: what it has met serves later tasks too."""
    state = sys.modules.setdefault("access_recon_worker_state", ModuleType("access_recon_worker_state"))
    if getattr(state, "tokenizer_json", None) != tokenizer_json:
        state.tokenizer_json, state.encoder = tokenizer_json, WordEncoder(tokenizer_json)
    return state.encoder


class TokenFile:
    """Random access to the sequences of one token file on a local disk."""

    def __init__(self, path: str):
        self.file = pa.ipc.open_file(pa.memory_map(path))

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """The ids of sequence ``i``, without a copy, and its mask."""
        batch, row = self.file.get_batch(i // BATCH_ROWS), i % BATCH_ROWS
        return batch["ids"][row].values.to_numpy(), batch["mask"][row].values


def write_part(tokenizer_json: str, folder: str, end_id: int, length: int,
               batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the documents of one task; return one row about the part.

    Files appear under their names only when they are complete, and a task
    that runs again writes the same names.
    """
    encoder, part = worker_encoder(tokenizer_json), TaskContext.get().partitionId()
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    attempt = f"{root}/.{part}-{uuid.uuid4().hex}"
    ids_type = pa.from_numpy_dtype(encoder.dtype)
    schema = pa.schema([("ids", pa.list_(ids_type, length)), ("mask", pa.list_(pa.bool_(), length))])
    doc_schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
    end, full = np.array([end_id], encoder.dtype).tobytes(), BATCH_ROWS * length * encoder.dtype.itemsize
    waiting, total = bytearray(), 0

    def sequences(data: bytes) -> pa.RecordBatch:
        ids = np.frombuffer(data, encoder.dtype)
        rows = -(-len(ids) // length)
        mask = np.arange(rows * length) < len(ids)
        ids = np.concatenate([ids, np.zeros(rows * length - len(ids), encoder.dtype)])
        return pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(ids), type=schema.field(0).type),
                                pa.FixedSizeListArray.from_arrays(pa.array(mask), type=schema.field(1).type)],
                               schema=schema)

    with store.open_output_stream(f"{attempt}-t") as t, store.open_output_stream(f"{attempt}-d") as d, \
            pa.ipc.new_file(t, schema) as tokens, pa.ipc.new_file(d, doc_schema) as documents:
        for batch in slices(batches, limit=ENCODED_BYTES):
            encoded = [x + end for x in encoder.encode_all([x or "" for x in batch["text"].to_pylist()])]
            counts = np.array([len(x) for x in encoded], np.int64) // encoder.dtype.itemsize
            documents.write_batch(pa.record_batch(
                [batch["doc_id"].cast(pa.int64()), pa.array(total + np.cumsum(counts) - counts), pa.array(counts)],
                schema=doc_schema))
            total += int(counts.sum())
            for x in encoded:
                waiting += x
                while len(waiting) >= full:
                    tokens.write_batch(sequences(bytes(waiting[:full])))
                    del waiting[:full]
        if waiting:
            tokens.write_batch(sequences(bytes(waiting)))
    store.move(f"{attempt}-t", f"{root}/tokens-{part:06}.arrow")
    store.move(f"{attempt}-d", f"{root}/documents-{part:06}.arrow")
    yield pa.record_batch([pa.array([part]), pa.array([total])], ["part", "n_tokens"])


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int,
                      sequence_length: int = 2048) -> DataFrame:
    """Encode whole texts into token files below ``folder``; one row per part.

    Each document's ids end with ``end_id``; null and empty texts have that
    id only. Documents stand in ascending order of doc_id, null ids first,
    rows with the same id in any order. ``tokenizer_json`` is the text of a
    byte-level tokenizer's file. ``folder`` must be one that all executors
    share. Returns part, n_tokens and ``start``, the ids in earlier parts.
    Columns other than doc_id and text are not written.
    """
    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts = stored(map_texts(rows, partial(write_part, tokenizer_json, folder, end_id, sequence_length),
                             "part BIGINT, n_tokens BIGINT"), "token-parts")
    return parts.withColumn("start", F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens"))


def read_part(folder: str, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    for batch in parts:
        for part, before in zip(batch["part"].to_pylist(), batch["start"].to_pylist()):
            with store.open_input_file(f"{root}/tokens-{part:06}.arrow") as t, \
                    store.open_input_file(f"{root}/documents-{part:06}.arrow") as d:
                tokens, documents = pa.ipc.open_file(t), pa.ipc.open_file(d)
                ids, read = np.empty(0, np.uint32), 0
                for i in range(documents.num_record_batches):
                    docs = documents.get_batch(i)
                    chunks, have = [ids], len(ids)
                    while have < pc.sum(docs["n_tokens"]).as_py():
                        rows = tokens.get_batch(read)
                        chunks.append(rows["ids"].flatten().filter(rows["mask"].flatten()).to_numpy().astype("<u4"))
                        have, read = have + len(chunks[-1]), read + 1
                    ids = np.concatenate(chunks)
                    ends = np.cumsum(docs["n_tokens"].to_numpy())
                    data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [
                        None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int64)), pa.py_buffer(ids[:ends[-1]])])
                    ids = ids[ends[-1]:]
                    yield pa.record_batch([docs["doc_id"], pc.add(docs["start"], before), docs["n_tokens"],
                                           data.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """The documents of token files: doc_id, start, n_tokens and ``ids``.

    ``parts`` is what write_token_files returned. ``start`` counts the ids of
    all documents before; ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    spread = parts.repartition(max(1, parts.count()), "part")
    return spread.mapInArrow(partial(read_part, folder),
                             "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY")
