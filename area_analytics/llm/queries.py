"""The corpus jobs over the tables of a folder: functions of (session, folder).

Each reads whole tables, hands them to its module's operator and returns a compact result:
identifiers, counts, scores and checksums instead of texts, token lists and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from area_analytics.llm.byte_bpe import ByteEncoder, encode_and_decode
from area_analytics.llm.exact_topk import exact_top_k
from area_analytics.llm.hash_forest import nearest_by_forest
from area_analytics.llm.jaccard_join import similar_documents
from area_analytics.llm.language_id import fit_language_model, identify_languages
from area_analytics.llm.license_scan import find_licenses
from area_analytics.llm.packing import pack_pieces, token_pieces
from area_analytics.llm.ranked_search import best_documents
from area_analytics.llm.secret_scan import PATTERNS, RANDOM_KIND, find_secrets, fit_ratios, labelled_strings
from area_analytics.llm.simhash_dedup import near_duplicate_groups
from area_analytics.llm.token_files import read_token_files, write_token_files
from area_analytics.llm.tokenize import TextEncoder, tokenizer_path
from area_analytics.llm.toxicity import THRESHOLD, fit_toxicity_model, score_toxicity
from area_analytics.llm.vectors import is_query, usable_vectors
from area_analytics.workspace import fresh_folder

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The part of the corpus, of ``folds``, to which a document belongs."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language, from a model that never saw a third of them.

    ``held_out`` marks the documents that taught the model nothing, so that its accuracy
    can be measured on them.
    """
    documents = _table(spark, folder, "documents")
    model = fit_language_model(documents.where(_fold(3) != 1))
    found = identify_languages(documents.select("doc_id", "text"), model)
    held_out = F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out")
    return found.select("doc_id", held_out, "lang_pred", F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, from a network that never saw a quarter of the labels.

    ``predicted`` is 1 from the network's threshold on.
    """
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = fit_toxicity_model(documents.where(_fold(4) != 2), labels.where(_fold(4) != 2))
    held_out = F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out")
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out, F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies: fingerprints of four-word shingles that differ in at most 4 bits."""
    return near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=4, max_distance=4)


def similar_shingle_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return similar_documents(_table(spark, folder, "documents"), shingle_words=4, percent=85)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return best_documents(_table(spark, folder, "benchmark"), _table(spark, folder, "documents"), k=50)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets each document holds and where: ``kind:start:end``, comma-joined.

    ``base_sha256`` is the checksum of the spans that the fixed patterns found, ``spans``
    lists these and the ones that the character models add.
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(documents, fit_ratios(labelled_strings(documents)))
    places = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    fixed = f"filter(secrets, s -> s.kind != '{RANDOM_KIND}')"
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{p.kind}')) AS bigint)").alias(f"n_{p.kind}") for p in PATTERNS]
    return found.select(
        "doc_id", *counts, F.sha2(F.expr(places.format(fixed)), 256).alias("base_sha256"), F.expr(places.format("secrets")).alias("spans")
    )


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens.

    ``ids_crc32`` is the checksum of a piece's ids as little-endian unsigned 32-bit numbers.
    """
    return pack_documents(_table(spark, folder, "documents"), tokenizers)


def pack_documents(documents: DataFrame, tokenizers: str | None = None, capacity: int = 2048) -> DataFrame:
    """Packs documents, each ended by id 0, and returns the pieces' places and checksums."""
    with open(tokenizer_path(tokenizers), encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    pieces = token_pieces(documents, encoder, end_id=0, capacity=capacity)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def document_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents, each ended by id 2, as token files and reads them back.

    ``ids_crc32`` is the checksum of a document's ids as little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer_path(tokenizers), encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    written = fresh_folder(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), encoder, 2, written)
    found = read_token_files(spark, written)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_byte_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encodes all documents by byte-level BPE and decodes them; returns counts and checksums.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit numbers, ``decoded_sha256``
    over the decoded text's bytes.
    """
    with open(tokenizer_path(tokenizers, BYTE_RANKS_FILE), encoding="utf-8") as file:
        encoder = ByteEncoder(file.read())
    coded = encode_and_decode(_table(spark, folder, "documents").select("doc_id", "text"), encoder)
    n_tokens = (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens")
    return coded.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, by integer products."""
    vectors = usable_vectors(_table(spark, folder, "embeddings"))
    return exact_top_k(vectors.where(is_query(F.col("vec_id"))), vectors, k=20)


def approximate_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest of every twentieth embedding among all others, by inner product."""
    vectors = usable_vectors(_table(spark, folder, "embeddings"))
    nonzero = vectors.where(F.exists("vector", lambda x: x != 0))
    return nearest_by_forest(nonzero.where(is_query(F.col("vec_id"))), nonzero, k=20)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in the documents, one row for each document and license."""
    return find_licenses(_table(spark, folder, "documents"))
