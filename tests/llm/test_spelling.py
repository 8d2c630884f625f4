"""Spelling variants against comparing every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from area_analytics.llm import spelling
from area_analytics.llm.spelling import count_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def brute_force(counts, times):
    near = {w: [v for v in counts if v != w and one_edit(v, w)] for w in counts}
    best = {w: min(others, key=lambda v: (-counts[v], v)) for w, others in near.items() if others}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}
    found = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        found.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(found, key=str)


def made_up_counts(rng, letters, size):
    """Random words and misspellings of them, in runs that lead from rare to frequent."""
    counts = {}
    while len(counts) < size:
        word = "".join(rng.choice(letters) for _ in range(rng.randint(1, 11)))
        for n in (rng.randint(1, 3), 30, 400, 4000):
            counts.setdefault(word, n)
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice(letters) + word[at:], word[:at] + rng.choice(letters) + word[at + 1 :]]) or "a"
    return counts


@pytest.mark.parametrize(("letters", "dense", "together"), [("ab", 30, 50), ("abcdeé", 20_000, 100_000), ("aé🙂日", 5, 1)])
def test_equals_comparing_all_pairs(spark, monkeypatch, letters, dense, together):
    monkeypatch.setattr(spelling, "DENSE_PART", dense)
    monkeypatch.setattr(spelling, "SCANNED_TOGETHER", together)
    monkeypatch.setattr(spelling, "STATES_TOGETHER", 500)
    counts = made_up_counts(random.Random(letters), letters, 400)
    words = spark.createDataFrame([*counts.items(), (None, 4), ("", 5)], "word string, n bigint")
    assert sorted(map(tuple, spelling_variants(words).collect()), key=str) == brute_force(counts, 10)


def test_a_chain_of_forms_leads_to_its_last(spark):
    chain = [("abcdefg", 1), ("abcdefgh", 10), ("abcdefghi", 100), ("abcdefghij", 1000), ("abcdefghijk", 10_000), ("zzzzzzz", 1)]
    found = {row.word: row for row in spelling_variants(spark.createDataFrame([*chain, chain[-1]], "word string, n bigint")).collect()}
    assert {word: found[word].root for word, _ in chain[:-1]} == {word: "abcdefghijk" for word, _ in chain[:-1]}
    assert found["zzzzzzz"].asDict() == {"word": "zzzzzzz", "form": None, "root": "zzzzzzz", "n": 2, "n_near": 0, "form_n": None}


def test_word_counts_of_whole_texts(spark, documents):
    expected = Counter()
    for row in documents.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            if len(run) >= 3:
                expected[re.sub("[A-Z]", lambda m: m.group().lower(), run)] += 1
    assert dict(count_words(documents, 3).collect()) == dict(expected)


def test_no_words(spark, no_documents):
    assert spelling_variants(count_words(no_documents)).count() == 0
