"""Language identification: known words first, shorter and shorter n-grams otherwise.

A word that the model knows is scored by its log frequency in each language. An unseen
word is scored by its longest character n-grams that the model knows: if none of length
four occurs, those of length three, and so on. A text gets the language with the highest
sum over its words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from area_analytics.llm.samples import bounded_sample
from area_analytics.llm.words import WordCache, sums_by_text, word_blocks
from area_analytics.workspace import stored

UNDETERMINED = "und"
LONGEST_GRAM = 4
#: Documents from which a model is made, and each language's words and n-grams of each length, at most.
MAX_DOCUMENTS, MAX_WORDS, MAX_GRAMS = 20_000, 10_000, 7_000
#: Words after which more text adds no more certainty to the score.
CERTAIN_WORDS = 20


@dataclass
class LanguageModel:
    """Log frequencies by language, one row for each word and each n-gram.

    ``words`` and ``grams`` (by length) give the rows of ``frequencies``.
    """

    languages: list[str]
    words: dict[str, int] = field(default_factory=dict)
    grams: dict[int, dict[str, int]] = field(default_factory=dict)
    frequencies: np.ndarray | None = None

    def word_scores(self, words: list[str]) -> np.ndarray:
        """One row for each word: its own frequencies or the mean over its n-grams.

        Words of which not even a letter is known get 0, which favours no language.
        """
        if self.frequencies is None or not words:
            return np.zeros((len(words), len(self.languages)), dtype=np.float32)
        rows = [[self.words[word]] if word in self.words else self._longest_grams(word) for word in words]
        counts = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
        flat = np.fromiter(chain.from_iterable(rows), dtype=np.int64, count=int(counts.sum()))
        return (sums_by_text(self.frequencies[flat], counts) / np.maximum(counts, 1)[:, None]).astype(np.float32)

    def _longest_grams(self, word: str) -> list[int]:
        padded = f" {word} "
        for n in range(LONGEST_GRAM, 0, -1):
            table = self.grams[n]
            found = [table[g] for g in [padded[i : i + n] for i in range(len(padded) - n + 1)] if g in table]
            if found:
                return found
        return []


class LanguageScorer:
    """Applies a model to texts and remembers the scores of words between calls."""

    def __init__(self, model: LanguageModel):
        self.model, self.cache = model, WordCache(model.word_scores)

    def predict(self, texts: Sequence[str | None] | pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and certainty (0 to 1) of each text; ``und`` and 0 without a letter."""
        names, certainty = [], np.zeros(len(texts))
        for block in word_blocks(texts):
            sums = sums_by_text(self.cache.rows(block.distinct)[block.codes], block.counts)
            best, certainty[block.first : block.last] = choose_language(sums, block.counts)
            names += [UNDETERMINED if i < 0 else self.model.languages[i] for i in best]
        return names, certainty


def choose_language(sums: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best language of each row, or -1 without words, and its share of the evidence."""
    if not sums.shape[1]:
        return np.full(len(sums), -1), np.zeros(len(sums))
    evidence = sums / np.maximum(words, 1)[:, None] * np.minimum(words, CERTAIN_WORDS)[:, None]
    weights = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    share = weights.max(axis=1) / weights.sum(axis=1)
    return np.where(words > 0, sums.argmax(axis=1), -1), np.where(words > 0, share, 0.0)


def fit_language_model(documents: DataFrame, max_documents: int = MAX_DOCUMENTS, seed: int = 5) -> LanguageModel:
    """A model of the languages in ``lang``, from about ``max_documents`` whole texts.

    ``documents`` needs ``doc_id``, ``text`` and ``lang``; rows without a text or language
    teach nothing. Spark counts the sample's words; only the most frequent ones of each
    language reach the driver, so that a rare language keeps its own, and the n-grams come
    from these.
    """
    labelled = documents.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sample = bounded_sample(labelled, "doc_id", max_documents, seed)
    words = sample.select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("word"))
    by_language = stored(words.groupBy("word", "lang").count(), "word-counts")
    most = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    top = by_language.withColumn("place", most).where(F.col("place") <= MAX_WORDS).select("word").distinct()
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    for word, lang, count in by_language.join(top, "word", "left_semi").select("word", "lang", "count").collect():
        counts[word][lang] = count
    return model_from_counts(counts)


def model_from_counts(counts: dict[str, dict[str, int]]) -> LanguageModel:
    """A model from each word's number of occurrences by language."""
    languages = sorted({name for by_language in counts.values() for name in by_language})
    column = {name: i for i, name in enumerate(languages)}
    table = {}
    for word, by_language in counts.items():
        table[word] = np.zeros(len(languages))
        for name, n in by_language.items():
            table[word][column[name]] = n
    model, parts = LanguageModel(languages), []
    model.words = _numbered(table, parts)
    for n in range(1, LONGEST_GRAM + 1):
        found: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
        for word, row in table.items():
            padded = f" {word} "
            for i in range(len(padded) - n + 1):
                found[padded[i : i + n]] += row
        frequent = {g for i in range(len(languages)) for g in sorted(found, key=lambda g: (-found[g][i], g))[:MAX_GRAMS] if found[g][i]}
        model.grams[n] = _numbered({g: found[g] for g in sorted(frequent)}, parts)
    model.frequencies = np.vstack(parts) if table else None
    return model


def _numbered(counts: dict[str, np.ndarray], parts: list[np.ndarray]) -> dict[str, int]:
    """Adds log shares of each language to ``parts``; returns their row numbers.

    Half an occurrence is added to each entry.
    """
    if not counts:
        return {}
    first, rows = sum(map(len, parts)), np.array(list(counts.values())) + 0.5
    parts.append(np.log(rows / rows.sum(axis=0)).astype(np.float32))
    return {key: first + i for i, key in enumerate(counts)}


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score`` (0 to 1), read from whole texts.

    ``lang_pred`` is one of the model's languages, or ``und`` with score 0 if the text is
    null, has no letter, or the model knows no language. Only ``text`` is looked at.
    """
    # A worker keeps the scorer it was sent, and with it the scores of words, between tasks.
    scorer = documents.sparkSession.sparkContext.broadcast(LanguageScorer(model))

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, certainty = scorer.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(certainty)], ["lang", "score"])

    found = documents.withColumn("lang_pred", predict(F.col("text").cast("string")))
    return found.withColumn("lang_score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang"))
