"""Small made-up documents with odd rows: nulls, empty and long texts, ties and repeats."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, length int"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 8))) for _ in range(words))


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    shared = sentence(rng, 60)
    return [
        None,
        "",
        " \n\t ",
        "12 ½ !!",
        shared,
        shared,
        shared + " more",
        "It's  we'll\n\nÉté Σίσυφος 日本語 🙂 a\x00b",
        sentence(rng, 6000),
        *(sentence(rng, rng.randint(1, 400)) for _ in range(30)),
    ]


@pytest.fixture(scope="session")
def documents(spark):
    """Odd documents; the last two rows repeat one and lack an id. Two columns clash with names used inside."""
    texts = odd_texts()
    rows = [(i, text, "en" if i % 2 else None, "s", len(text or ""), "k", 7) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, texts[9], None, None, None, None, None)], DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
