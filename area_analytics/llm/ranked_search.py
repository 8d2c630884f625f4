"""Ranked lexical search: the documents that match a set of query items best.

A document scores for each of an item's terms that it holds: more for rare terms, more for
repeated ones, less the longer the document is. Few documents are scored at all. Within a
block of documents, bit operations give each document the mask of the item's terms that it
holds. Documents of one mask share a highest possible score, so the distinct masks are
taken from the highest such score down, until no further one can reach the best list.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from area_analytics.llm.words import text_blocks
from area_analytics.workspace import checkpointed, fresh_folder

#: Items searched in one pass over the documents, and documents scored together.
ITEMS_IN_BLOCK, DOCUMENTS_IN_BLOCK = 5_000, 40_000
#: Documents scored exactly between two looks at the best list.
SCORED_TOGETHER = 512
#: A term: ASCII digits and letters and everything beyond ASCII, as UTF-8 bytes.
_TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BITS = 63


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included, with A-Z lower-cased; null has none."""
    return _TERM.findall((text or "").encode("utf-8", "replace").lower())


def best_documents(items: DataFrame, documents: DataFrame, k: int) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` highest-scoring documents of each item.

    ``items`` needs ``item_id`` and ``text``, ``documents`` needs ``doc_id`` and ``text``;
    other columns are not read. Rows of one ``item_id`` are one item with the terms of all
    of them. Only scores above 0 count, so an item without terms (or whose terms no document
    holds) gives no rows. Equal scores go to the smaller ``doc_id``, null last; repeated
    documents each hold a rank. Items are taken in blocks of bounded size, and each block
    is searched in one pass over all documents.
    """
    spark = documents.sparkSession
    rows = items.groupBy("item_id").agg(F.collect_set(F.col("text").cast("string")).alias("texts"))
    folder = fresh_folder(spark, "best-documents")
    schema = "item_id bigint, doc_id bigint, score bigint"
    spark.createDataFrame([], schema).write.parquet(folder)
    block: list[tuple[int | None, list[bytes]]] = []
    for row in rows.toLocalIterator():
        terms = sorted({term for text in row.texts for term in terms_of(text)})
        if terms:
            block.append((row.item_id, terms))
        if len(block) == ITEMS_IN_BLOCK:
            _search(block, documents, k).write.mode("append").parquet(folder)
            block = []
    if block:
        _search(block, documents, k).write.mode("append").parquet(folder)
    found = spark.read.schema(schema).parquet(folder)
    ranked = found.withColumn("rank", F.row_number().over(_best_first()))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _best_first():
    return Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())


def _search(items: list[tuple[int | None, list[bytes]]], documents: DataFrame, k: int) -> DataFrame:
    """The best documents of a block of items; each task hands on ``k`` for each item at most."""
    vocabulary = {term: i for i, term in enumerate(sorted({term for _, terms in items for term in terms}))}
    held = checkpointed(_terms_held(documents, vocabulary))
    totals = held.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    if not totals.documents:
        return held.select(F.lit(None).cast("bigint").alias("item_id"), "doc_id", F.col("n").alias("score"))
    # One row for each term of the block's items, however many documents there are.
    holders = dict(held.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    n_documents, n_terms = totals.documents, totals.terms
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, count in holders.items():
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * count + 1)))
    wanted = [(item_id, np.array([vocabulary[term] for term in terms])) for item_id, terms in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [BestList(k) for _ in wanted]
        for block in document_blocks(batches, n_documents, n_terms, len(vocabulary)):
            for (_, terms), found in zip(wanted, best, strict=True):
                search_block(block, terms[weights[terms] > 0], weights, found)
        ids = [item_id for (item_id, _), found in zip(wanted, best, strict=True) for _ in found.rows]
        rows = [row for found in best for row in found.rows]
        columns = [pa.array(ids, pa.int64()), pa.array([row[2] for row in rows], pa.int64()), pa.array([-row[0] for row in rows], pa.int64())]
        yield pa.record_batch(columns, ["item_id", "doc_id", "score"])

    return held.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def _terms_held(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with any term: their number ``n``, and which of ``vocabulary`` it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.get
        for batch in batches:
            sizes, ends, terms, times = [], [0], [], []
            for _, block in text_blocks(batch.column("text")):
                for text in block:
                    found = terms_of(text)
                    own, often = np.unique([term for term in map(known, found) if term is not None], return_counts=True)
                    sizes.append(len(found))
                    ends.append(ends[-1] + len(own))
                    terms.append(own.astype(np.int32))
                    times.append(often.astype(np.int32))
            offsets = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *parts])) for parts in (terms, times)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, times array<int>").where("n > 0")


@dataclass
class DocumentBlock:
    """Documents in ascending order of id, with the places and parts of each term's holders.

    The holders of term ``t`` lie from ``starts[t]`` to ``starts[t + 1]``. A part is what the
    term adds to a document's score, before its weight.
    """

    ids: np.ndarray
    missing: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    parts: np.ndarray

    def holders(self, term: int) -> slice:
        return slice(self.starts[term], self.starts[term + 1])


def document_blocks(batches: Iterator[pa.RecordBatch], n_documents: int, n_terms: int, vocabulary: int) -> Iterator[DocumentBlock]:
    """Blocks of the counted documents; the last one may be smaller."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= DOCUMENTS_IN_BLOCK:
            yield _block(pa.Table.from_batches(waiting), n_documents, n_terms, vocabulary)
            waiting, rows = [], 0
    if rows:
        yield _block(pa.Table.from_batches(waiting), n_documents, n_terms, vocabulary)


def _block(table: pa.Table, n_documents: int, n_terms: int, vocabulary: int) -> DocumentBlock:
    table = table.sort_by("doc_id").combine_chunks()
    n = table.column("n").to_numpy()
    length = 50 + (50 * n * n_documents) // n_terms
    held = table.column("terms").combine_chunks()
    places = np.repeat(np.arange(len(n)), np.diff(held.offsets.to_numpy()))
    terms = held.flatten().to_numpy()
    times = table.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
    parts = (1_000_000_000 * times) // (1000 * times + 20 * length[places])
    order = np.argsort(terms, kind="stable")
    starts = np.searchsorted(terms[order], np.arange(vocabulary + 1))
    ids = table.column("doc_id")
    return DocumentBlock(ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(), starts, places[order], parts[order])


class BestList:
    """The ``k`` best rows so far: (minus score, id is missing, id), best first."""

    def __init__(self, k: int):
        self.k, self.rows = k, []

    def least(self) -> int:
        """The lowest score that can still enter the list."""
        return -self.rows[-1][0] if len(self.rows) == self.k else 1

    def add(self, scores: np.ndarray, missing: np.ndarray, ids: np.ndarray) -> None:
        fresh = [(-s, m, None if m else i) for s, m, i in zip(scores.tolist(), missing.tolist(), ids.tolist(), strict=True)]
        self.rows = sorted([*self.rows, *fresh], key=lambda row: (row[0], row[1], row[2] or 0))[: self.k]


def search_block(block: DocumentBlock, terms: np.ndarray, weights: np.ndarray, best: BestList) -> None:
    """Enters the block's best documents for an item with these ``terms`` in ``best``."""
    terms = terms[block.starts[terms + 1] > block.starts[terms]]
    if not len(terms):
        return
    # Which of the terms each document holds, as bits of one or more numbers.
    masks = np.zeros((-(-len(terms) // _BITS), len(block.ids)), dtype=np.int64)
    most = np.empty(len(terms), dtype=np.int64)
    for bit, term in enumerate(terms):
        holders = block.holders(term)
        masks[bit // _BITS, block.places[holders]] |= 1 << (bit % _BITS)
        most[bit] = weights[term] * block.parts[holders].max()
    group, firsts = _groups(masks)
    held = (masks[np.arange(len(terms)) // _BITS][:, firsts] >> (np.arange(len(terms)) % _BITS)[:, None]) & 1
    bounds = most @ held
    by_group = np.argsort(group, kind="stable")
    ends = np.cumsum(np.bincount(group))
    waiting, rows = [], 0
    for mask in np.argsort(-bounds, kind="stable"):
        if bounds[mask] < best.least():
            break
        waiting.append(by_group[ends[mask - 1] if mask else 0 : ends[mask]])
        rows += len(waiting[-1])
        if rows >= SCORED_TOGETHER:
            _score(block, terms, weights, np.concatenate(waiting), best)
            waiting, rows = [], 0
    if waiting:
        _score(block, terms, weights, np.concatenate(waiting), best)


def _groups(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each document's distinct mask, and one document for each of these."""
    _, firsts, group = np.unique(masks[0], return_index=True, return_inverse=True)
    for more in masks[1:]:
        values, codes = np.unique(more, return_inverse=True)
        _, firsts, group = np.unique(group * len(values) + codes, return_index=True, return_inverse=True)
    return group, firsts


def _score(block: DocumentBlock, terms: np.ndarray, weights: np.ndarray, places: np.ndarray, best: BestList) -> None:
    places = np.sort(places)
    scores = np.zeros(len(places), dtype=np.int64)
    for term in terms:
        holders = block.holders(term)
        own = block.places[holders]
        at = np.minimum(np.searchsorted(own, places), len(own) - 1)
        scores += np.where(own[at] == places, weights[term] * block.parts[holders][at], 0)
    enough = np.flatnonzero(scores >= best.least())
    # Places ascend with the ids, so a stable order keeps the smaller id among equals.
    enough = enough[np.argsort(-scores[enough], kind="stable")][: best.k]
    best.add(scores[enough], block.missing[places[enough]], block.ids[places[enough]])
