"""Language of a text by string kernels and kernel ridge regression."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_recon.llm.samples import labelled_sample
from access_recon.llm.texts import as_bytes, map_texts

WINDOW = 1024  # bytes of text compared at once
BITS = 13      # n-grams fall into 2 ** BITS slots
# A-Z in lower case; whatever is neither a letter nor outside ASCII is a space.
LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def windows(text: bytes) -> list[bytes]:
    return [text[i:i + WINDOW] for i in range(0, max(1, len(text)), WINDOW)]


def presence(texts: list[bytes]) -> np.ndarray:
    """Which n-grams of two and three bytes each text has, at length 1.

    The product of two rows is the blended-spectrum presence kernel.
    """
    rows = np.zeros((len(texts), 1 << BITS), np.float32)
    for row, text in zip(rows, texts):
        a = np.frombuffer(b" " + text.translate(LETTER_BYTES) + b" ", np.uint8).astype(np.uint32)
        two = a[:-1] << np.uint32(8) | a[1:]
        for grams in (two | np.uint32(1 << 24), two[:-1] << np.uint32(8) | a[2:]):
            row[grams * np.uint32(2654435761) >> np.uint32(32 - BITS)] = 1
    return rows / np.sqrt(rows.sum(axis=1, keepdims=True))


class LanguageModel:
    """One-versus-rest ridge regression on Nyström features of the kernel."""

    def __init__(self, sample: list[tuple[str, str]], landmarks: int = 128, ridge: float = 1e-2):
        self.languages = sorted({lang for _, lang in sample})
        rng = np.random.default_rng(0)
        texts = []
        for text, _ in sample:
            parts = windows(text.encode())
            texts.append(parts[rng.integers(len(parts))])
        rows = presence(texts)
        self.landmarks = rows[rng.permutation(len(rows))[:landmarks]]
        values, vectors = np.linalg.eigh((self.landmarks @ self.landmarks.T).astype(np.float64))
        sound = values > 1e-6 * values.max(initial=0)
        root = vectors[:, sound] / np.sqrt(values[sound])
        features = (rows @ self.landmarks.T) @ root
        wanted = np.array([[1.0 if lang == x else -1.0 for x in self.languages] for _, lang in sample])
        counts = np.array([sum(lang == x for _, lang in sample) for x in self.languages])
        weight = 1 / counts[[self.languages.index(lang) for _, lang in sample]][:, None]  # languages count alike
        solved = np.linalg.solve(features.T @ (weight * features) + ridge * np.eye(root.shape[1]) / len(sample),
                                 features.T @ (weight * wanted))
        self.weights = (root @ solved).astype(np.float32)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """A value from 0 to 1 for each text and language: the mean over its windows."""
        parts = [windows(t) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
        flat = [w for p in parts for w in p]
        sizes = np.array([len(w) for w in flat], np.float64) + 1
        total = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(flat), 512):
            values = (presence(flat[i:i + 512]) @ self.landmarks.T) @ self.weights
            np.add.at(total, owner[i:i + 512], values * sizes[i:i + 512, None])
        mean = total / np.bincount(owner, sizes, len(texts))[:, None]
        return np.clip((mean + 1) / 2, 0, 1)


def predict_batches(model: LanguageModel | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = as_bytes(batch["text"])
        known = [model is not None and any(map(str.isalpha, t.decode("utf-8", "replace"))) for t in texts]
        names, values = np.full(len(texts), "und", object), np.zeros(len(texts))
        if any(known):
            scores = model.scores([t for t, k in zip(texts, known) if k])
            names[known] = np.array(model.languages, object)[scores.argmax(axis=1)]
            values[known] = scores.max(axis=1)
        yield batch.append_column("lang_pred", pa.array(names, pa.string())).append_column("score", pa.array(values))


def identify_languages(docs: DataFrame, labels: DataFrame, per_language: int = 600) -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score`` (0 to 1), from whole texts.

    Learns from up to ``per_language`` texts of each label of ``labels``
    (doc_id, label). A text without any letter, an empty or a null one
    is ``und`` with score 0, and so is every text if there is nothing to learn
    from. Columns lang_pred and score of ``docs`` are replaced.
    """
    sample = labelled_sample(docs, labels, per_language)
    model = LanguageModel(sample) if sample else None
    rows = docs.drop(*[c for c in docs.columns if c.lower() in ("lang_pred", "score")])
    return map_texts(rows, partial(predict_batches, model),
                     rows.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema)
