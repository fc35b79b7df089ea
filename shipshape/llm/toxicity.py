"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its lower-cased words and their first letters, which catch inflected and
misspelled forms; each counts once. The machine adds a weight for every term and, for every pair,
the product of the two terms' factor vectors. So it can learn that an insult beside the mention of
a group weighs more than the two apart, which a linear model cannot.

The machine is fitted in one task on a bounded sample of labelled texts (``MAX_EXAMPLES``), and
scores every text where it is read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.texts import map_texts

#: Most labelled texts that a model is fitted on.
MAX_EXAMPLES = 10_000
#: A term enters the model if it occurs in so many examples, and if the share of toxic texts
#: among them is so many standard errors from that among all.
MIN_EXAMPLES_WITH_TERM = 4
MIN_DEVIATION = 3.0
#: So do two of the most frequent terms if the share among texts with both is so many standard errors
#: from what each of them has alone, however usual that is.
PAIRED_TERMS = 2000
MIN_PAIR_DEVIATION = 6.0
FACTORS = 4
STEPS = 300
RATE = 0.05
DECAY = 1e-4
STEM = 4
REMEMBERED_WORDS = 500_000

_WORD = re.compile(r"[^\W_]+")


def term_hashes(word: str) -> tuple[int, ...]:
    """Signed 64-bit hashes of a word and, if it is longer, of its first letters."""
    terms = (word,) if len(word) <= STEM else (word, word[:STEM] + "*")
    return tuple(xxhash.xxh64_intdigest(t.encode()) - (1 << 63) for t in terms)


def text_terms(text: bytes) -> tuple:
    words = set(_WORD.findall(text.decode("utf-8", "replace").lower()))
    return (sorted({h for w in words for h in term_hashes(w)}),)


@dataclass
class Machine:
    """Term hashes in ascending order, the weight and factors of each, and a constant."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    constant: float

    def score(self, places: np.ndarray) -> float:
        """Probability for a text with the terms at these places."""
        v = self.factors[places]
        sums = v.sum(axis=0)
        pairs = 0.5 * float(sums @ sums - (v * v).sum())
        logit = self.constant + float(self.weights[places].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def paired_terms(rows: np.ndarray, place: np.ndarray, seen: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Places of the terms that tell more in pairs than alone, of the ``PAIRED_TERMS`` most frequent."""
    common = np.argsort(-seen, kind="stable")[:PAIRED_TERMS]
    column = np.full(len(seen), -1)
    column[common] = np.arange(len(common))
    inside = column[place] >= 0
    has = np.zeros((len(labels), len(common)), np.float32)
    has[rows[inside], column[place[inside]]] = 1
    together = has.T @ has
    toxic = has[labels > 0].T @ has[labels > 0]
    # What single terms tell: the share of the one that is further from the usual.
    usual = float(labels.mean())
    alone = np.diag(toxic) / np.maximum(np.diag(together), 1)
    further = np.abs(alone - usual)
    expected = np.where(further[:, None] >= further, alone[:, None], alone)
    error = np.sqrt(np.maximum(expected * (1 - expected), 0.01) / np.maximum(together, 1))
    tells = np.abs(toxic / np.maximum(together, 1) - expected) >= MIN_PAIR_DEVIATION * error
    tells &= together >= MIN_EXAMPLES_WITH_TERM
    np.fill_diagonal(tells, False)
    return common[tells.any(axis=1)]


def fit_machine(examples: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> Machine:
    """Minimises the logistic loss by full-batch Adam steps.

    Without examples, or with one label only, the machine has no terms and its score is constant.
    """
    n, toxic = len(labels), float(labels.sum())
    constant = float(np.log((toxic + 0.5) / (n - toxic + 0.5)))
    flat = np.concatenate([*examples, np.empty(0, np.int64)]).astype(np.int64)
    rows = np.repeat(np.arange(n), [len(e) for e in examples])
    terms, place = np.unique(flat, return_inverse=True)
    seen = np.bincount(place, minlength=len(terms))
    share = toxic / max(n, 1)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) / np.maximum(seen, 1))
    deviation = np.abs(np.bincount(place, labels[rows], len(terms)) / np.maximum(seen, 1) - share) / error
    useful = (seen >= MIN_EXAMPLES_WITH_TERM) & (deviation >= MIN_DEVIATION) & (0 < toxic < n)
    if 0 < toxic < n:
        useful[paired_terms(rows, place, seen, labels)] = True
    kept = useful[place]
    rows, place = rows[kept], (np.cumsum(useful) - 1)[place[kept]]
    terms = terms[useful]

    size = len(terms)
    noise = np.random.default_rng(seed).normal(0, 0.05, size * FACTORS)
    x = np.concatenate(([constant], np.zeros(size), noise))
    first, second = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, STEPS + 1 if size else 1):
        w, v = x[1 : 1 + size], x[1 + size :].reshape(FACTORS, size)
        here = v[:, place]
        sums = np.array([np.bincount(rows, h, n) for h in here])
        squares = np.bincount(rows, (here * here).sum(axis=0), n)
        logit = x[0] + np.bincount(rows, w[place], n) + 0.5 * ((sums * sums).sum(axis=0) - squares)
        slope = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) / n
        at = slope[rows]
        gradient = np.concatenate((
            [slope.sum()], np.bincount(place, at, size),
            *(np.bincount(place, at * (s[rows] - h), size) for s, h in zip(sums, here)),
        ))
        gradient[1:] += DECAY * x[1:]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        x = x - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Machine(terms, x[1 : 1 + size], x[1 + size :].reshape(FACTORS, size).T.copy(), float(x[0]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> Machine:
    """A machine fitted on at most ``MAX_EXAMPLES`` labelled documents, chosen by hash of the id.

    Rows without a label are left out; an id labelled twice counts with its larger label. Only
    ids and labels are ranked to choose the sample, so texts are never shuffled.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("double").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(MAX_EXAMPLES)
    )
    examples = documents.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).select(
        "_label", map_texts(F.col(text_col), lambda: text_terms, {"terms": "array<bigint>"})["terms"].alias("_terms")
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, marks = [], []
        for batch in batches:
            marks.append(batch.column(0).to_numpy(zero_copy_only=False))
            lists = batch.column(1)
            terms += np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1])
        machine = fit_machine(terms, np.concatenate([*marks, np.empty(0)]))
        parts = (machine.terms, machine.weights, machine.factors, np.array([machine.constant]))
        yield pa.RecordBatch.from_pydict({"part": [p.tobytes() for p in parts], "place": [0, 1, 2, 3]})

    parts = examples.repartition(1).mapInArrow(fit, "part binary, place bigint").collect()
    terms, weights, factors, constant = (bytes(p.part) for p in sorted(parts, key=lambda p: p.place))
    return Machine(
        np.frombuffer(terms, np.int64), np.frombuffer(weights),
        np.frombuffer(factors).reshape(-1, FACTORS), float(np.frombuffer(constant)[0]),
    )


class TermPlaces(dict):
    """Places of a word's terms in the machine; remembers words."""

    def __init__(self, machine: Machine):
        super().__init__()
        self.places = {int(t): i for i, t in enumerate(machine.terms)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        self[word] = found = tuple(self.places[h] for h in term_hashes(word) if h in self.places)
        return found


def toxicity(column: Column, machine: Machine) -> Column:
    """The probability, 0 to 1, that each text is toxic. Missing texts score like empty ones."""

    def prepare():
        places = TermPlaces(machine)

        def score(text: bytes) -> tuple:
            if len(places) > REMEMBERED_WORDS:
                places.clear()
            words = set(_WORD.findall(text.decode("utf-8", "replace").lower()))
            found = set().union(*map(places.__getitem__, words))
            return (machine.score(np.fromiter(sorted(found), np.int64, len(found))),)

        return score

    return map_texts(column, prepare, {"score": "double"})["score"]
