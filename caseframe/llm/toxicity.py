"""Toxicity by a classifier chain: each category's linear model also sees the probabilities of those before it.

The models are trained in one task on a bounded sample of labelled documents.  A later model is
trained on out-of-fold probabilities of the earlier ones, that is, from models that had
not seen the document.  All documents are then scored in parallel.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDS = 3
#: A word or beginning is a feature if so many documents of the sample have it.
LEAST_DOCS = 8
PENALTY = 0.002
PUNCTUATION = bytes.maketrans(marks := b".,;:!?\"()[]{}<>|*_~`/\\", b" " * len(marks))


def words_of(text: str) -> set[str]:
    """The distinct words of a text in lower case, without punctuation, and their first four and five letters.

    The beginnings, marked by a hyphen, stand for words that are inflected or compounded.
    """
    words = set(text.lower().encode().translate(PUNCTUATION).decode().split())
    return words | {w[:4] + "-" for w in words if len(w) > 4} | {w[:5] + "-" for w in words if len(w) > 5}


class Bags:
    """Documents as sets of feature numbers, stored end to end."""

    def __init__(self, docs: list[list[int]], n_features: int):
        self.sizes = np.array([len(d) for d in docs], np.int64)
        self.features = np.fromiter((f for d in docs for f in d), np.int64, int(self.sizes.sum()))
        self.owner, self.n_features = np.repeat(np.arange(len(docs)), self.sizes), n_features

    def only(self, features: np.ndarray) -> Bags:
        """The same documents with the given features, numbered anew."""
        number = np.full(self.n_features, -1)
        number[features] = np.arange(len(features))
        part, kept = copy(self), number[self.features] >= 0
        part.features, part.owner, part.n_features = number[self.features[kept]], self.owner[kept], len(features)
        part.sizes = np.bincount(part.owner, minlength=len(self.sizes))
        return part

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights[self.features], len(self.sizes))

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.features, errors[self.owner], self.n_features)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(all_bags: Bags, earlier: np.ndarray, labels: np.ndarray, use: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression on the rows of ``use``: weights of the words, of ``earlier`` and a constant.

    Both classes count alike.  An L1 penalty leaves only telling words, so words that don't
    exceed it by themselves are left out from the start.  The accelerated proximal gradient
    method (FISTA) needs nothing but sums over the words.
    """
    counts = np.bincount(labels[use].astype(int), minlength=2)
    share = np.where(use, 0.5 / np.maximum(counts, 1)[labels.astype(int)], 0)
    telling = np.flatnonzero(np.abs(all_bags.back((0.5 - labels) * share)) > PENALTY)
    bags = all_bags.only(telling)
    size = 4 / (share @ (bags.sizes + earlier.shape[1] + 1) + 1e-9)
    penalty = np.where(np.arange(bags.n_features + earlier.shape[1] + 1) < bags.n_features, PENALTY, 0) * size
    weights = ahead = np.zeros(len(penalty))
    pace = 1.0
    for _ in range(steps):
        errors = (predict(bags, earlier, ahead) - labels) * share
        moved = ahead - size * np.concatenate([bags.back(errors), errors @ earlier, [errors.sum()]])
        moved = np.sign(moved) * np.maximum(np.abs(moved) - penalty, 0)
        next_pace = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
        ahead = moved + (pace - 1) / next_pace * (moved - weights)
        weights, pace = moved, next_pace
    whole = np.zeros(all_bags.n_features)
    whole[telling] = weights[:len(telling)]
    return np.append(whole, weights[len(telling):])


def predict(bags: Bags, earlier: np.ndarray, weights: np.ndarray) -> np.ndarray:
    n = bags.n_features
    return sigmoid(bags.sums(weights[:n]) + earlier @ weights[n:-1] + weights[-1])


def fit_chain(texts: list[str], labels: np.ndarray) -> tuple[list[str], list[np.ndarray]]:
    """Words and, for each column of ``labels`` in turn, the weights of its model."""
    bags = [words_of(t) for t in texts]
    seen = Counter(w for bag in bags for w in bag)
    vocabulary = sorted(w for w, n in seen.items() if n >= LEAST_DOCS)
    number = {w: i for i, w in enumerate(vocabulary)}
    data = Bags([[number[w] for w in bag if w in number] for bag in bags], len(vocabulary))
    fold = np.arange(len(texts)) % FOLDS
    earlier, models = np.empty((len(texts), 0)), []
    for column in labels.T:
        models.append(fit(data, earlier, column, np.ones(len(texts), bool)))
        if len(models) < labels.shape[1]:
            unseen = np.empty(len(texts))
            for k in range(FOLDS):
                own = fold == k
                unseen[own] = predict(data, earlier, fit(data, earlier, column, ~own))[own]
            earlier = np.column_stack([earlier, unseen])
    return vocabulary, models


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str], sample_rows: int = 8000) -> list[tuple]:
    """Train on at most ``sample_rows`` labelled documents, drawn by a hash of their ids.

    Returns rows of a word and its weight for each category.  The last rows hold, under the
    names '0', '1', ..., the weights of earlier categories' probabilities, then under '' the constants.
    Rows with a null label, id or text are not trained on.
    """
    sample = (labels.dropna(subset=["doc_id", *categories]).select("doc_id", *categories)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    # No more than sample_rows narrow rows, whatever the size of the tables.
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        if not table.num_rows:
            return
        known = np.column_stack([table[c].to_numpy() for c in categories]).astype(float)
        vocabulary, models = fit_chain(table["text"].to_pylist(), known)
        n, width = len(vocabulary), len(categories)
        weights = np.zeros((n + width, width))
        for k, model in enumerate(models):
            weights[:n + k, k], weights[-1, k] = model[:-1], model[-1]
        names = [*vocabulary, *map(str, range(width - 1)), ""]
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(weights.tolist())], ["word", "weights"])

    model = rows.repartition(1).sortWithinPartitions("doc_id").mapInArrow(train, "word string, weights array<double>")
    return [(r.word, r.weights) for r in model.collect()]


def score_chain(docs: DataFrame, model: list[tuple], categories: list[str]) -> DataFrame:
    """Probability of each category (columns ``p_<category>``) for every document."""
    width = len(categories)
    chain = np.array([w for _, w in model[len(model) - width:]]).reshape(-1, width)
    weights = {word: np.array(w) for word, w in model[:len(model) - width]}
    known = weights.keys()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((batch.num_rows, width))
            for i, text in enumerate(batch["text"]):
                for word in known & words_of(text.as_py() or ""):
                    sums[i] += weights[word]
            found = np.zeros_like(sums)
            for k in range(width if len(chain) else 0):
                found[:, k] = sigmoid(sums[:, k] + found[:, :k] @ chain[:k, k] + chain[-1, k])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, found.T)],
                                             ["doc_id", *(f"p_{c}" for c in categories)])

    ddl = ", ".join(["doc_id long", *(f"p_{c} double" for c in categories)])
    return docs.select("doc_id", "text").mapInArrow(score, ddl)


def toxic_documents(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = ("quality", "toxic"),
                    threshold: float = 0.5, sample_rows: int = 8000) -> DataFrame:
    """Score all documents by a chain over ``categories``; the last one, at ``threshold``, decides.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and the categories (0 or 1);
    other columns are ignored.  Returns one row for each document: ``doc_id``, ``p_<category>`` and
    ``flagged``.  Null text counts as empty.  Without usable labels all probabilities are 0.
    """
    categories = list(categories)
    model = train_chain(docs, labels, categories, sample_rows)
    scored = score_chain(docs, model, categories)
    return scored.withColumn("flagged", F.col(f"p_{categories[-1]}") >= threshold)
