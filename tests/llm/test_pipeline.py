"""The stages of the corpus pipeline on odd documents, each on its own and one after the other."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from area_analytics.llm.queries import pack_documents


#: Names that the jobs use inside for columns of their own.
CLASHING = ["toxicity", "lang_pred", "lang_score", "secrets", "row", "_row", "given", "_coded", "masked"]
LABELLED = 240


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents in two invented languages; an invented insult marks the toxic ones."""
    rng = random.Random(12)
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "ung", "ber"]}
    rows = []
    for i in range(LABELLED):
        lang = "xx" if i % 2 else "yy"
        words = ["".join(rng.choice(syllables[lang]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(12, 40))]
        rows.append((i, " ".join(words + ["blorgface"] * (i % 4 == 0)), lang))
    secret = "password = 'Made0up1Secret2value'"
    rows += [(900, None, "xx"), (901, "", None), (902, "12 34", "yy"), (903, rows[1][1], "xx"), (None, rows[1][1], None), (904, f"{rows[3][1]} {secret}", "xx")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    documents = documents.withColumns({"source": F.lit("s"), "n_chars": F.length("text").cast("bigint")})
    documents = documents.withColumns({name: F.lit(f"kept {name}") for name in CLASHING})
    path = str(tmp_path_factory.mktemp("corpus"))
    documents.repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 4 == 0)) for i in range(LABELLED)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def documents_of(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(rows):
    return {r.doc_id for r in rows.select("doc_id").collect()}


def unchanged(found, given):
    """Every row that a stage keeps comes back as it was."""
    assert found.columns == given.columns
    assert found.exceptAll(given).count() == 0


def test_toxic_documents_go(spark, folder):
    given = documents_of(spark, folder)
    found = corpus_pipeline.drop_toxic(spark, given, folder)
    unchanged(found, given)
    assert not ids(found) & set(range(0, LABELLED, 4))
    assert ids(found) >= {900, 901, 902, 903, 904} and len(ids(found) & set(range(LABELLED))) == LABELLED * 3 // 4


def test_documents_without_a_language_go(spark, folder):
    given = documents_of(spark, folder)
    found = corpus_pipeline.drop_unknown_language(spark, given, folder)
    unchanged(found, given)
    assert ids(given) - ids(found) == {900, 901, 902}


def test_all_stay_if_no_language_is_known(spark, folder):
    given = documents_of(spark, folder).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.drop_unknown_language(spark, given, folder).count() == given.count()


def test_near_copies_leave_one_row(spark, folder):
    given = documents_of(spark, folder)
    found = corpus_pipeline.drop_near_copies(spark, given, folder)
    unchanged(found, given)
    assert ids(given) - ids(found) >= {None, 903} and 1 in ids(found)
    assert len({900, 901} & ids(found)) == 1


def test_secrets_are_masked(spark, folder):
    given = documents_of(spark, folder)
    found = corpus_pipeline.mask_found_secrets(spark, given, folder)
    unchanged(found.where("doc_id != 904"), given)
    assert found.count() == given.count()
    [row] = found.where("doc_id = 904").collect()
    assert row.text.endswith(" [secret]'") and row.n_chars == len(row.text) and row.secrets == "kept secrets"


def test_all_stages_one_after_the_other(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    kept = ids(packed)
    assert kept <= set(range(1, LABELLED)) | {904} and not kept & set(range(0, LABELLED, 4)) and len(kept) > LABELLED // 2
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("length")).where("length > 2048").count() == 0


def test_an_empty_corpus(spark, folder, tmp_path):
    documents_of(spark, folder).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_packing_reads_no_more_than_it_needs(spark, folder):
    assert pack_documents(documents_of(spark, folder)).count() == documents_of(spark, folder).count()
