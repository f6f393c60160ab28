"""Toxicity of documents, by a chain of linear classifiers.

The categories are predicted one after another, and each model also sees the
probabilities of the categories before it.  In training these come from models that have
not seen the row (out of fold), so later models learn from predictions as good as those
they get for new documents.

A document is described by which words and beginnings of words it has, anywhere in its
text; beginnings let inflected forms count that no labelled document has.  An L1 penalty
leaves weight to the few that tell, so that a long text does not gather noise.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import mixed, owners, plain_words, text_slices, word_hashes

#: The most labelled documents that the models are fitted on, so that fitting needs the
#: same memory for any number of labels.
SAMPLE = 6_000
FOLDS = 2

#: Letters in a beginning, and the sampled documents that must share a feature.
BEGINNING = 4
LEAST_DOCUMENTS = 3

PENALTY = 1e-3
STEPS = 120


@dataclass
class LinearModel:
    """A logistic model: ``features`` are the ascending hashes of those with a weight."""

    features: np.ndarray
    weights: np.ndarray
    known_weights: np.ndarray
    intercept: float


class ToxicityChain:
    """A fitted chain: ``fit`` it on labelled documents, then ``score`` any others."""

    def __init__(self, categories: Sequence[str], models: Sequence[LinearModel]) -> None:
        self.categories = list(categories)
        self.models = list(models)

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, categories: Sequence[str], key: str = "doc_id", text: str = "text"
    ) -> ToxicityChain:
        """Fit one model per category, a column of 0 and 1 in ``labels``.

        At most ``SAMPLE`` labelled documents are used, whole, chosen by a hash of their
        keys.  Rows with a null label, and keys without a document, are left out.  Without
        any labelled document every probability is one half.
        """
        labelled = labels.select(F.col(key).alias("key"), *(F.col(c).cast("double").alias(f"is_{i}") for i, c in enumerate(categories)))
        sample = labelled.dropna().orderBy(F.xxhash64("key"), "key").limit(SAMPLE)
        names = [f"is_{i}" for i in range(len(categories))]

        def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, "text"):
                found, owner = _features(part.column("text"))
                ends = np.searchsorted(owner, np.arange(part.num_rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.view(np.int64)))
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in names), lists], [*names, "found"])

        rows = (
            documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .join(F.broadcast(sample), "key")  # SAMPLE rows at most
            .select("text", *names)
            .mapInArrow(described, ", ".join([*(f"{name} double" for name in names), "found array<long>"]))
            .toArrow()
            .combine_chunks()
        )
        lists = rows.column("found").combine_chunks() if rows.num_rows else pa.array([], pa.list_(pa.int64()))
        hashes = lists.flatten().to_numpy().view(np.uint64)
        owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        features, column, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        shared = counts >= LEAST_DOCUMENTS
        told = shared[column]
        data = Described(features[shared], owner[told], (np.cumsum(shared) - 1)[column[told]], np.zeros((len(lists), 0)))

        fold = np.arange(len(lists)) % FOLDS
        models = []
        for i, name in enumerate(names):
            answer = rows.column(name).to_numpy()
            models.append(_fitted(data, answer, np.ones(len(answer), bool)))
            if i + 1 < len(names):
                unseen = np.zeros(len(answer))
                for held_out in range(FOLDS):
                    model = _fitted(data, answer, fold != held_out)
                    unseen[fold == held_out] = data.predicted(model)[fold == held_out]
                data.known = np.column_stack([data.known, unseen])
        return cls(categories, models)

    def score(self, documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """One row per document: its key and a probability per category.  Null and empty
        texts get what the models give a text without words."""
        models, names = self.models, [f"p{i}" for i in range(len(self.models))]

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weighty = np.unique(np.concatenate([model.features for model in models]))
            for part in text_slices(batches, "text"):
                found, owner = _features(part.column("text"), weighty)
                known = np.zeros((part.num_rows, 0))
                for model in models:
                    at = np.searchsorted(model.features, found)
                    padded = np.append(model.features, 0)
                    weights = np.where(padded[at] == found, np.append(model.weights, 0.0)[at], 0.0)
                    total = np.bincount(owner, weights, part.num_rows) + known @ model.known_weights + model.intercept
                    known = np.column_stack([known, _probability(total)])
                yield pa.RecordBatch.from_arrays([part.column("key"), *(pa.array(x) for x in known.T)], ["key", *names])

        rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
        kind = rows.schema["key"].dataType.simpleString()
        found = rows.mapInArrow(scored, ", ".join([f"key {kind}", *(f"{name} double" for name in names)]))
        return found.toDF(key, *self.categories)


@dataclass
class Described:
    """Sampled documents: which (``owner``) have which of the ``features`` (``column``),
    and the probabilities known of each."""

    features: np.ndarray
    owner: np.ndarray
    column: np.ndarray
    known: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the weights of what each document has; the last is the intercept."""
        n = len(self.features)
        return np.bincount(self.owner, weights[self.column], len(self.known)) + self.known @ weights[n:-1] + weights[-1]

    def summed(self, values: np.ndarray) -> np.ndarray:
        """For each weight, the sum of the values of the documents that it counts for."""
        return np.concatenate(
            [np.bincount(self.column, values[self.owner], len(self.features)), values @ self.known, [values.sum()]]
        )

    def among(self, wanted: np.ndarray) -> Described:
        """The same documents with the wanted features only."""
        kept = wanted[self.column]
        number = np.cumsum(wanted) - 1
        return Described(self.features[wanted], self.owner[kept], number[self.column[kept]], self.known)

    def predicted(self, model: LinearModel) -> np.ndarray:
        weights = np.zeros(len(self.features))
        weights[np.searchsorted(self.features, model.features)] = model.weights
        return _probability(self.times(np.concatenate([weights, model.known_weights, [model.intercept]])))


def _features(texts: pa.Array, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, as hashes, and the text that has each."""
    words, bounds = plain_words(texts)
    coded = words.dictionary_encode()
    codes, owner = coded.indices.to_numpy(), owners(bounds)
    found, of = [], []
    for salt, spelled in enumerate((coded.dictionary, pc.utf8_slice_codeunits(coded.dictionary, 0, BEGINNING))):
        hashes = mixed(word_hashes(spelled), salt)
        wanted = np.ones(len(hashes), bool) if among is None else np.isin(hashes, among)
        here = wanted[codes]
        found.append(hashes[codes[here]])
        of.append(owner[here])
    found, of = np.concatenate(found), np.concatenate(of)
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    new = np.append(True, (found[1:] != found[:-1]) | (of[1:] != of[:-1]))[: len(found)]
    return found[new], of[new]


def _probability(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _fitted(data: Described, answer: np.ndarray, used: np.ndarray) -> LinearModel:
    """Minimise the mean logistic loss plus ``PENALTY`` times the sum of absolute weights,
    by accelerated proximal gradient steps.  Both answers weigh the same, however rare one is.

    Features that the answers hardly differ in are left out from the start.
    """
    share = sum((x / max(1, x.sum()) for x in (used & (answer == 1), used & (answer == 0))), np.zeros(len(used))) / 2
    slope = data.summed(share * (0.5 - answer))[: len(data.features)]
    data = data.among(np.abs(slope) > PENALTY)
    n = len(data.features)
    weights = ahead = np.zeros(n + data.known.shape[1] + 1)
    probe = np.ones(len(weights))
    for _ in range(10):  # the steepest direction bounds the step length
        probe = data.summed(share * data.times(probe / max(np.linalg.norm(probe), 1e-12)))
    step = 4 / max(1.2 * np.linalg.norm(probe), 1e-12)
    shrink = np.full(len(weights), PENALTY * step)
    shrink[-1] = 0
    pace = 1.0
    for _ in range(STEPS):
        moved = ahead - step * data.summed(share * (_probability(data.times(ahead)) - answer))
        moved = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / faster * (moved - weights)
        weights, pace = moved, faster
    told = np.flatnonzero(weights[:n])
    return LinearModel(data.features[told], weights[told], weights[n:-1], float(weights[-1]))
