"""Toxicity scores from a small convolutional network over whole texts.

Words are embedded by hashing (the word itself and its first letters, so that unseen
endings of a known stem are recognised), filters of several widths run over the sequence,
and the strongest response of each filter anywhere in the text feeds a logistic output.
Training is plain numpy on a bounded sample of labelled texts. Each language has its own
threshold, found on the training texts; scores are shifted so that all of them lie at
``THRESHOLD``.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.llm.language_id import LanguageModel, choose_language, fit_language_model
from area_analytics.llm.samples import bounded_sample
from area_analytics.llm.words import WordCache, sums_by_text, word_blocks

THRESHOLD = 0.3
#: Labelled documents of each class that train the network, at most (about).
MAX_TOXIC, MAX_CLEAN = 2_500, 3_500
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 12
BUCKETS = 1 << 17
#: Log-likelihood ratio that ties a word or stem to one of the classes well enough to learn it.
LEAST_EVIDENCE = 15.0
STEM_LETTERS = (4, 5, 6)
ROWS_PER_WORD = 1 + len(STEM_LETTERS)
_GAP = max(WIDTHS) - 1


def word_buckets(words: list[str]) -> np.ndarray:
    """Embedding rows of each word: one for the word, one for each length of its stem.

    Words that share one bucket by chance don't share the others.
    """
    rows = [
        [zlib.crc32(word.encode()) % BUCKETS]
        + [zlib.crc32(word[:letters].encode(), letters) % BUCKETS for letters in STEM_LETTERS]
        for word in words
    ]
    return np.array(rows, dtype=np.int32).reshape(-1, ROWS_PER_WORD)


@dataclass
class ToxicityModel:
    """Weights of the network and, by language, the logit from which a text is toxic."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    filter_bias: np.ndarray
    output: np.ndarray
    bias: float = 0.0
    languages: LanguageModel = field(default_factory=lambda: LanguageModel([]))
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def untrained(cls, seed: int) -> ToxicityModel:
        rng = np.random.default_rng(seed)
        size = FILTERS * len(WIDTHS)
        return cls(
            rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32),
            [rng.normal(0, 0.3, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS],
            np.zeros(size, dtype=np.float32),
            rng.normal(0, 0.3, size).astype(np.float32),
        )

    def word_responses(self, words: list[str]) -> np.ndarray:
        """What each word adds to every filter at every position of its window."""
        vectors = self.embedding[word_buckets(words)].sum(axis=1)
        return np.hstack([vectors @ weights for bank in self.filters for weights in bank])


def _strongest(responses: np.ndarray, codes: np.ndarray, counts: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """The highest response of each filter in each text; 0 for texts without words.

    ``responses`` has a last row of zeros for the gap that keeps windows inside a text.
    """
    top = np.zeros((len(counts), len(bias)), dtype=np.float32)
    some = counts > 0
    if not some.any():
        return top
    padded = np.full(len(codes) + _GAP * int(some.sum()), len(responses) - 1, dtype=np.int64)
    lengths = counts[some]
    ends = np.cumsum(lengths + _GAP) - _GAP
    starts = ends - lengths
    padded[np.arange(len(codes)) + np.repeat(np.arange(len(lengths)) * _GAP, lengths)] = codes
    bounds = np.column_stack([starts, ends]).ravel()
    column = 0
    for k, width in enumerate(WIDTHS):
        total = np.zeros((len(padded), FILTERS), dtype=np.float32)
        for offset in range(width):
            part = np.ascontiguousarray(responses[:, column : column + FILTERS])
            total[: len(padded) - offset] += part[padded[offset:]]
            column += FILTERS
        own = slice(k * FILTERS, (k + 1) * FILTERS)
        top[some, own] = np.maximum(np.maximum.reduceat(total, bounds, axis=0)[::2] + bias[own], 0)
    return top


def _near(meant: np.ndarray) -> np.ndarray:
    """Words that share a window with one that means something, or that are the first.

    All other windows respond like the empty one, so the network doesn't need them: the
    words kept around each meaningful one still hold it apart from the next.
    """
    near = meant.copy()
    for shift in range(1, _GAP + 1):
        near[shift:] |= meant[:-shift]
        near[:-shift] |= meant[shift:]
    near[: _GAP + 1] = True
    return near


def _first_words(counts: np.ndarray) -> np.ndarray:
    """Marks the first words of each text."""
    place = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    return place <= _GAP


class ToxicityScorer:
    """Applies a model to texts and remembers what words contribute between calls."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.cache = WordCache(self._describe)

    def _describe(self, words: list[str]) -> np.ndarray:
        """A word's language scores, and 1 if the network knows it."""
        meant = self.model.embedding[word_buckets(words)].any(axis=(1, 2))
        return np.column_stack([self.model.languages.word_scores(words), meant]).astype(np.float32)

    def logits(self, texts: Sequence[str | None] | pa.Array) -> tuple[np.ndarray, list[str]]:
        """The network's output and the language of each text, ``""`` if it has no words."""
        logits, names = np.zeros(len(texts)), []
        for block in word_blocks(texts):
            described = self.cache.rows(block.distinct)
            meant = described[:, -1] > 0
            responses = np.zeros((len(meant) + 1, FILTERS * sum(WIDTHS)), dtype=np.float32)
            responses[:-1][meant] = self.model.word_responses([block.distinct[i] for i in np.flatnonzero(meant)])
            near = _near(meant[block.codes]) | _first_words(block.counts)
            counts = sums_by_text(near[:, None], block.counts)[:, 0].astype(np.int64)
            top = _strongest(responses, block.codes[near], counts, self.model.filter_bias)
            logits[block.first : block.last] = top @ self.model.output + self.model.bias
            sums = sums_by_text(described[block.codes, :-1], block.counts)
            best, _ = choose_language(sums, block.counts)
            names += ["" if i < 0 else self.model.languages.languages[i] for i in best]
        return logits, names

    def scores(self, texts: Sequence[str | None] | pa.Array) -> np.ndarray:
        """Between 0 and 1; ``THRESHOLD`` or more where the language's threshold is reached."""
        logits, names = self.logits(texts)
        usual = self.model.thresholds.get("", 0.0)
        shift = np.fromiter((self.model.thresholds.get(name, usual) for name in names), dtype=float, count=len(names))
        return 1 / (1 + np.exp(np.clip(shift - logits, -50, 50)) * (1 - THRESHOLD) / THRESHOLD)


def train(texts: Sequence[str], toxic: Sequence[int], languages: LanguageModel, steps: int = 3000, seed: int = 8) -> ToxicityModel:
    """A network fitted to labelled whole texts by Adagrad steps on small random batches.

    Without texts of both classes, every text gets a low score.
    """
    model, rng = ToxicityModel.untrained(seed), np.random.default_rng(seed)
    model.languages = languages
    wanted = np.asarray(toxic, dtype=np.float32)
    if not 0 < wanted.sum() < len(wanted):
        model.output[:], model.bias = 0, -3.0
        return model
    numbers: dict[str, int] = {}
    documents: list[np.ndarray] = []
    for block in word_blocks(texts):
        known = np.array([numbers.setdefault(word, len(numbers)) for word in block.distinct], dtype=np.int32)
        documents += np.split(known[block.codes], np.cumsum(block.counts)[:-1])
    buckets = np.vstack([word_buckets(list(numbers)), np.zeros((1, ROWS_PER_WORD), dtype=np.int32)])
    telling = _telling_rows(buckets, documents, wanted)
    meant = telling[buckets].any(axis=1)
    documents = [codes[_near(meant[codes])] for codes in documents]
    trainer = _Trainer(model, buckets, telling)
    for step in range(steps):
        batch = rng.choice(len(documents), 32)
        trainer.step([documents[i] for i in batch], wanted[batch], rate=0.1 / (1 + 8 * step / steps))
    _calibrate(model, texts, wanted)
    return model


def _telling_rows(buckets: np.ndarray, documents: list[np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """Which embedding rows occur clearly more often in the texts of one class."""
    seen = np.zeros((2, BUCKETS))
    for codes, toxic in zip(documents, wanted, strict=True):
        seen[int(toxic), np.unique(buckets[codes])] += 1
    totals = np.array([[len(wanted) - wanted.sum()], [wanted.sum()]])

    def likelihood(hits: np.ndarray, all_: np.ndarray) -> np.ndarray:
        rate = np.clip(hits / all_, 1e-12, 1 - 1e-12)
        return hits * np.log(rate) + (all_ - hits) * np.log(1 - rate)

    apart = likelihood(seen, totals).sum(axis=0)
    return 2 * (apart - likelihood(seen.sum(axis=0), totals.sum())) >= LEAST_EVIDENCE


class _Trainer:
    """Gradient steps; only the windows with a filter's strongest response change weights."""

    def __init__(self, model: ToxicityModel, buckets: np.ndarray, telling: np.ndarray):
        self.model, self.buckets = model, buckets
        self.squares = {id(w): np.full(w.shape, 1e-3, dtype=np.float32) for w in self._dense()}
        # All other words would be learnt by heart, so they stay without a meaning.
        model.embedding[~telling] = 0
        self.embedding_squares = np.where(telling, 1e-3, np.inf).astype(np.float32)
        self.bias_squares = 1e-3

    def _dense(self) -> list[np.ndarray]:
        return [*self.model.filters, self.model.filter_bias, self.model.output]

    def step(self, documents: list[np.ndarray], wanted: np.ndarray, rate: float) -> None:
        model, gap = self.model, np.full(_GAP, len(self.buckets) - 1)
        padded = np.concatenate([part for codes in documents for part in (codes, gap)])
        vectors = model.embedding[self.buckets[padded]].sum(axis=1)
        vectors[padded == gap[0]] = 0
        ends = np.cumsum([len(codes) + _GAP for codes in documents]) - _GAP
        starts = ends - [len(codes) for codes in documents]
        top = np.zeros((len(documents), len(model.output)), dtype=np.float32)
        places = np.zeros(top.shape, dtype=np.int64)
        for k, width in enumerate(WIDTHS):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            total = vectors @ model.filters[k][0]
            for offset in range(1, width):
                total[:-offset] += vectors[offset:] @ model.filters[k][offset]
            for i, (a, b) in enumerate(zip(starts, ends, strict=True)):
                if b > a:
                    places[i, own] = a + total[a:b].argmax(axis=0)
                    top[i, own] = total[places[i, own], np.arange(FILTERS)] + model.filter_bias[own]
        active = np.maximum(top, 0)
        error = (1 / (1 + np.exp(-np.clip(active @ model.output + model.bias, -30, 30))) - wanted) / len(wanted)
        inner = error[:, None] * model.output * (top > 0)
        gradients = [np.zeros_like(bank) for bank in model.filters]
        touched, changes = [], []
        for k, width in enumerate(WIDTHS):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            for offset in range(width):
                at = places[:, own] + offset
                gradients[k][offset] = np.einsum("bfd,bf->df", vectors[np.minimum(at, len(vectors) - 1)], inner[:, own])
                touched.append(padded[np.minimum(at, len(padded) - 1)].ravel())
                changes.append((inner[:, own, None] * model.filters[k][offset].T).reshape(-1, DIMENSIONS))
        self._move(gradients + [inner.sum(axis=0), error @ active], rate)
        self.bias_squares += float(error.sum()) ** 2
        model.bias -= rate * float(error.sum()) / self.bias_squares**0.5
        self._move_embedding(np.concatenate(touched), np.concatenate(changes), rate)

    def _move(self, gradients: list[np.ndarray], rate: float) -> None:
        for weights, gradient in zip(self._dense(), gradients, strict=True):
            squares = self.squares[id(weights)]
            squares += gradient**2
            weights -= rate * gradient / np.sqrt(squares)

    def _move_embedding(self, codes: np.ndarray, changes: np.ndarray, rate: float) -> None:
        real = codes != len(self.buckets) - 1
        rows, where = np.unique(self.buckets[codes[real]].ravel(), return_inverse=True)
        gradient = np.zeros((len(rows), DIMENSIONS), dtype=np.float32)
        np.add.at(gradient, where, np.repeat(changes[real], self.buckets.shape[1], axis=0))
        self.embedding_squares[rows] += (gradient**2).mean(axis=1)
        self.model.embedding[rows] -= rate * gradient / np.sqrt(self.embedding_squares[rows])[:, None]


def _calibrate(model: ToxicityModel, texts: Sequence[str], wanted: np.ndarray) -> None:
    """Sets each language's threshold, and under ``""`` the one for all other texts."""
    logits, names = ToxicityScorer(model).logits(texts)
    names = np.array(names, dtype=object)
    model.thresholds[""] = best_threshold(logits, wanted)
    for name in set(names) - {""}:
        own = names == name
        if 0 < wanted[own].sum() < own.sum():
            model.thresholds[name] = best_threshold(logits[own], wanted[own])


def best_threshold(logits: np.ndarray, wanted: np.ndarray) -> float:
    """The middle of the gap in ``logits`` that tells the classes apart with fewest errors."""
    order = np.argsort(logits, kind="stable")
    values, labels = logits[order], wanted[order]
    errors = np.concatenate([[0], np.cumsum(labels)]) + np.concatenate([np.cumsum((1 - labels)[::-1])[::-1], [0]])
    edges = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
    widths = np.concatenate([[0], np.diff(values), [0]])
    errors[1:-1][widths[1:-1] == 0] = len(values) + 1
    fewest = np.flatnonzero(errors == errors.min())
    return float(edges[fewest[widths[fewest].argmax()]])


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC, max_clean: int = MAX_CLEAN, seed: int = 8
) -> ToxicityModel:
    """A model from ``documents`` (``doc_id, text, lang``) that ``labels`` (``doc_id, toxic``) covers.

    Labelled ids are sampled first, about ``max_toxic`` and ``max_clean`` of them, so that
    only their texts are gathered, and whole. Labels other than 0 and 1 and rows without a
    text are left out. ``lang`` serves only to learn how languages look.
    """
    known = labels.select("doc_id", "toxic").where("toxic in (0, 1) and doc_id is not null").dropDuplicates(["doc_id"])
    chosen = bounded_sample(known.where("toxic = 1"), "doc_id", max_toxic, seed).unionByName(
        bounded_sample(known.where("toxic = 0"), "doc_id", max_clean, seed)
    )
    # The sample's size bounds what is broadcast and what comes to the driver.
    texts = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    rows = texts.select("doc_id", "text", "toxic").toPandas().sort_values("doc_id", kind="stable")
    return train(rows["text"].tolist(), rows["toxic"].tolist(), fit_language_model(documents), seed=seed)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``toxicity`` (0 to 1), read from whole texts.

    ``THRESHOLD`` or more means toxic, in any language. Null and empty texts and texts
    without letters get the score that the network gives to no words at all. Only
    ``text`` is looked at.
    """
    scorer = documents.sparkSession.sparkContext.broadcast(ToxicityScorer(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(scorer.value.scores(texts))

    return documents.withColumn("toxicity", score(F.col("text").cast("string")))
