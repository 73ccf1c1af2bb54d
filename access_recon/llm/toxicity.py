"""Toxic documents by a learned lexicon that also catches misspelt terms."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_recon.llm.samples import labelled_texts
from access_recon.llm.texts import map_texts

WORD = re.compile(r"[^\W\d_]+")
QUOTED = re.compile(r'"[^"\n]+"|“[^”\n]+”|«[^»\n]+»|„[^“\n]+“')
STEM_LENGTHS = (4, 5, 6)
FUZZY_LENGTH = 5       # terms this long may have one wrong, missing or extra letter
CACHED_WORDS = 500_000
WINDOW = 6             # words looked at on either side of a term
MARKS = {'"': 3.0}     # a quotation around a term tells more than one word near it


class Lexicon:
    """Terms in a trie, met by a Levenshtein automaton of distance 1.

    ``terms`` maps a word to (weight, weight if misspelt); ``stems`` maps the
    start of inflected words to a weight. The product of trie and automaton is
    made deterministic as words need it, so most words end after a few letters.
    """

    def __init__(self, terms: dict[str, tuple[float, float]], stems: dict[str, float]):
        self.children, self.ends, self.stems = [{}], {}, {}
        for found, table in ((self.ends, terms), (self.stems, stems)):
            for term, weight in sorted(table.items()):
                node = 0
                for letter in term:
                    if letter not in self.children[node]:
                        self.children[node][letter] = len(self.children)
                        self.children.append({})
                    node = self.children[node][letter]
                found[node] = weight
        self.depth = [0] * len(self.children)
        for n, below in enumerate(self.children):  # parents come before children
            for c in below.values():
                self.depth[c] = self.depth[n] + 1
        self.fuzzy = [n in self.ends and d >= FUZZY_LENGTH for n, d in enumerate(self.depth)]
        self.fuzzy_below = list(self.fuzzy)  # whether a long term ends here or further on
        for n in reversed(range(len(self.children))):
            self.fuzzy_below[n] |= any(self.fuzzy_below[c] for c in self.children[n].values())
        self.start = self.closed({(0, 0)}, 0.0)
        self.moves: dict[tuple, dict[str, tuple | None]] = {}

    def closed(self, places: set[tuple[int, int]], stem: float) -> tuple:
        """A state: places (node, edits) with a letter of the term left out where that is allowed."""
        places |= {(c, 1) for n, edits in places if not edits for c in self.children[n].values() if self.fuzzy_below[c]}
        return frozenset(places), max([stem, *(self.stems.get(n, 0.0) for n, edits in places if not edits)])

    def step(self, state: tuple, letter: str) -> tuple | None:
        after = set()
        for n, edits in state[0]:
            if letter in self.children[n]:
                after.add((self.children[n][letter], edits))
            if not edits:
                after |= {(c, 1) for c in self.children[n].values() if self.fuzzy_below[c]}
                if self.fuzzy_below[n]:
                    after.add((n, 1))
        state = self.closed(after, state[1])
        return state if state[0] or state[1] else None

    def weight(self, word: str) -> float:
        """How surely ``word`` marks a toxic text; 0 if it is near no term."""
        state = self.start
        for letter in word:
            moves = self.moves.get(state)
            if moves is None:
                moves = self.moves[state] = {}
            if letter in moves:
                state = moves[letter]
            else:
                state = moves[letter] = self.step(state, letter)
            if state is None:
                return 0.0
        places, stem = state
        return max([stem, *(self.ends[n][edits] for n, edits in places
                            if (self.fuzzy[n] if edits else n in self.ends))])


class Weights(dict):
    """Weights of the words met so far."""

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = weight = self.lexicon.weight(word)
        return weight


def quoted_spans(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in QUOTED.finditer(text)]


class ToxicityModel:
    """Lexicon weights and how much the words around a term change them."""

    def __init__(self, sample: list[tuple[str, int]]):
        """Learn from (text, 1 or 0). Terms are words, and starts shared by
        several words, that toxic texts hold far more often than chance allows.
        The different words that stand before a term in them are its evidence,
        so copies of one toxic text teach nothing."""
        n = [sum(y == k for _, y in sample) for k in (0, 1)]
        clean_texts = Counter(), Counter()  # of words, of stems
        seen = {}, {}                       # of toxic texts: texts, evidence, forms
        same: dict[str, str] = {}           # one object per word, however often it is met
        for text, toxic in sample:
            words = [same.setdefault(w, w) for w in WORD.findall(text.lower())]
            if not toxic:
                known = set(words)
                clean_texts[0].update(known)
                clean_texts[1].update({word[:k] for word in known for k in STEM_LENGTHS if len(word) > k})
                continue
            entries = set(), set()
            for before, word in set(zip(["", *words], words)):
                for kind, keys in enumerate(((word,), {word[:k] for k in STEM_LENGTHS if len(word) > k})):
                    for key in keys:
                        entry = seen[kind].setdefault(key, [0, set(), set()])
                        entry[0] += key not in entries[kind]
                        entry[1].add(before)
                        entry[2].add(word)
                        entries[kind].add(key)
        for entry in (*seen[0].values(), *seen[1].values()):
            entry[1:] = len(entry[1]), len(entry[2])
        chance = n[1] / max(1, sum(n))
        surely = -math.log(10 * (1 + sum(len(c) + sum(k not in c for k in t) for c, t in zip(clean_texts, seen))))

        def telling(clean: int, toxic: int, evidence: int, least: float = 0.8) -> bool:
            share = toxic / max(1, clean + toxic)
            if share < least or not 0 < chance < 0.9:
                return False
            gain = evidence * math.log(chance / share)
            return gain + (clean * math.log((1 - chance) / (1 - share)) if clean else 0) < surely

        precision = lambda clean, toxic: (toxic + 0.5) / (toxic + 1 + clean * n[1] / max(1, n[0]))
        stems: dict[str, float] = {}
        longer: dict[str, int] = {}  # toxic texts of the best start with one letter more
        for key, (toxic, *_) in seen[1].items():
            longer[key[:-1]] = max(longer.get(key[:-1], 0), toxic)
        for key in sorted(seen[1], key=len):
            clean, (toxic, evidence, forms) = clean_texts[1][key], seen[1][key]
            if (forms >= 4 and telling(clean, toxic, evidence, 0.97) and longer.get(key, 0) < 0.95 * toxic
                    and not any(key[:k] in stems for k in STEM_LENGTHS)):
                stems[key] = precision(clean, toxic)
        terms = {w: precision(clean_texts[0][w], toxic) for w, (toxic, evidence, _) in seen[0].items()
                 if telling(clean_texts[0][w], toxic, evidence) and not any(w[:k] in stems for k in STEM_LENGTHS)}
        # A word near a term that clean texts hold is a word of its own.
        fuzzy = Lexicon({t: (0.0, 1.0) for t in terms}, {})
        near = {w: (clean_texts[0][w], seen[0][w][0] if w in seen[0] else 0)
                for w in clean_texts[0].keys() | seen[0].keys() if w not in terms and fuzzy.weight(w)}
        own = {w: 0.0 for w, (clean, _) in near.items() if clean}
        # Words met in one text tell what a word not met yet is likely to be.
        rare = [(w, clean) for w, (clean, toxic) in near.items() if clean + toxic == 1]
        for term, weight in terms.items():
            alike = Lexicon({term: (0.0, 1.0)}, {})
            found = [clean for w, clean in rare if abs(len(w) - len(term)) <= 1 and alike.weight(w)]
            terms[term] = weight, weight * precision(sum(found), len(found) - sum(found))
        self.lexicon, self.own_words = Lexicon(terms, stems), own
        self.context: dict[str, float] = {}
        self.learn_context(sample)

    def learn_context(self, sample: list[tuple[str, int]], rounds: int = 8, rate: float = 0.3) -> None:
        """Fit how much each word near a term speaks for or against abuse.

        A logistic regression that starts from the terms' own weights. Only
        what stands near terms in several texts counts, and without clean texts
        that hold terms there is nothing to learn."""
        weights, near, texts = self.weights(), [], Counter()
        for text, toxic in sample:
            found = [(x, around) for _, x, around in self.occurrences(text, weights) if x > 0.3]
            near += [(x, around, toxic) for x, around in found]
            texts.update(set().union(*(around for _, around in found)))
        if len({toxic for *_, toxic in near}) < 2:
            return
        near = [(x, sorted(f for f in around if texts[f] >= 5), toxic) for x, around, toxic in near]
        squares: dict[str, float] = {}
        for _ in range(rounds):
            for x, around, toxic in near:
                error = toxic - self.in_context(x, around)
                for f in around:
                    step = error * MARKS.get(f, 1.0)
                    squares[f] = squares.get(f, 1.0) + step * step
                    self.context[f] = self.context.get(f, 0.0) + rate * step / math.sqrt(squares[f])

    def in_context(self, weight: float, around: Iterable[str]) -> float:
        """A term's weight, given what stands around it."""
        shift = sum(self.context[f] * MARKS.get(f, 1.0) for f in around if f in self.context)
        return 1 / (1 + (1 / weight - 1) * math.exp(max(-30.0, min(30.0, -shift))))

    @staticmethod
    def occurrences(text: str, weights: Weights) -> Iterator[tuple[str, float, set[str]]]:
        """Each term found, with its weight, the words near it and a mark if it is quoted."""
        text = text.lower()
        words = WORD.findall(text)
        found = {w for w in set(words) if weights[w]}
        if not found:
            return
        spans = quoted_spans(text)
        starts = [a for a, _ in spans]
        for i, m in enumerate(WORD.finditer(text)):
            if m[0] in found:
                around = set(words[max(0, i - WINDOW):i + WINDOW + 1]) - found
                span = bisect_right(starts, m.start()) - 1
                if span >= 0 and m.start() < spans[span][1]:
                    around.add('"')
                yield m[0], weights[m[0]], around

    def weights(self) -> Weights:
        weights = Weights(self.lexicon)
        weights.update(self.own_words)
        return weights

    def score(self, text: str, weights: Weights) -> float:
        """Chance that at least one term found is meant as abuse."""
        meant: dict[str, float] = {}
        for word, weight, around in self.occurrences(text, weights):
            meant[word] = max(meant.get(word, 0.0), self.in_context(weight, around))
        return 1 - math.prod(1 - x for x in meant.values())


def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pickled model of all texts of the task, whatever their order."""
    sample = sorted(row for batch in batches for row in zip(batch["text"].to_pylist(), batch["label"].to_pylist()))
    if sample:
        yield pa.record_batch([pa.array([cloudpickle.dumps(ToxicityModel(sample))], pa.binary())], ["model"])


def score_batches(pickled: bytes | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = cloudpickle.loads(pickled) if pickled else None
    weights = model and model.weights()
    for batch in batches:
        scores = [model.score(t, weights) if t and model else 0.0 for t in batch["text"].to_pylist()]
        yield batch.append_column("score", pa.array(scores, pa.float64()))


def score_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 3000, longest: int = 20_000) -> DataFrame:
    """``docs`` with ``score``, 0 to 1: how likely the whole text is abusive.

    Learns from up to ``per_label`` texts of either label of ``labels``
    (doc_id, label 1 or 0) that have at most ``longest`` characters.
    The sample is learned from in one task, so that the driver only holds the
    finished model. Null and empty texts score 0, and so do all texts if there
    are no labels. A column score of ``docs`` is replaced.
    """
    sample = labelled_texts(docs, labels, per_label, longest).select("text", "label").repartition(1)
    fitted = map_texts(sample, fit_batches, "model BINARY").first()
    model = bytes(fitted.model) if fitted else None
    rows = docs.drop(*[c for c in docs.columns if c.lower() == "score"])
    return map_texts(rows, partial(score_batches, model), rows.withColumn("score", F.lit(0.0)).schema)
