"""Cleans a corpus of documents and packs it into training sequences.

Each stage is a function of the session, the documents that the stage before kept, and the
folder with the other tables. Its result is written as Parquet and read again, so a lost
executor never costs more than the stage at work. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from area_analytics.llm.language_id import UNDETERMINED, fit_language_model, identify_languages
from area_analytics.llm.queries import pack_documents
from area_analytics.llm.secret_scan import fit_ratios, labelled_strings, mask_secrets
from area_analytics.llm.simhash_dedup import near_duplicate_groups
from area_analytics.llm.toxicity import THRESHOLD, fit_toxicity_model, score_toxicity
from area_analytics.workspace import fresh_folder, stored

#: Share of the evidence that a document's language needs; less is no language at all.
LEAST_CERTAINTY = 0.5


def _aside(docs: DataFrame) -> DataFrame:
    """The id and text to work on, and the whole row in a column of its own.

    So no column that a job adds can meet one that the documents came with.
    """
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("given"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents below the toxicity threshold, by a model of the labelled ones.

    Null and empty texts hold nothing toxic and stay; so does everything if the labels don't
    cover texts of both kinds.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_toxicity(_aside(docs), fit_toxicity_model(docs, labels))
    return scored.where((F.col("toxicity") < THRESHOLD) | (F.coalesce("text", F.lit("")) == "")).select("given.*")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose text is clearly in one of the corpus's languages.

    Null and empty texts and texts without letters are in none and go. If no document says
    its language, there is nothing to tell them by, and all stay.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    found = identify_languages(_aside(docs), model)
    clear = (F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= LEAST_CERTAINTY)
    return found.where(clear).select("given.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies: the one with the smallest id, if any has one.

    Rows are told apart by a number of their own, since ids may be missing or repeated. It
    is stored with them: computed again, it could fall to another row. Texts without words,
    null ones included, are copies of each other.
    """
    numbered = stored(_aside(docs).withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = near_duplicate_groups(numbered.select(name.alias("doc_id"), "text"))
    copies = groups.where("doc_id != component_id").select("doc_id.row")
    return numbered.join(copies, "row", "left_anti").select("given.*")


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps every document, with a mark in place of each secret; null and empty texts stay so."""
    masked = mask_secrets(docs, fit_ratios(labelled_strings(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the documents' tokens in as few training sequences as possible."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language identification", drop_unknown_language),
    ("near-duplicate removal", drop_near_copies),
    ("secret masking", mask_found_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``, each to what the one before kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = fresh_folder(spark, stage.__name__)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
