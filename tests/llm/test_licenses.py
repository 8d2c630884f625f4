"""License notices against a comparison of every window with every template, and SPDX marks."""

from __future__ import annotations

import random

import pytest

from area_analytics.llm import license_scan
from area_analytics.llm.license_scan import find_licenses

from .conftest import sentence


def brute_force(text, template):
    """The largest share of the template's shingles in any window as long as the template."""
    texts, wanted = ([tuple(words[i : i + 5]) for i in range(len(words) - 4)] for words in (text.split(), template.split()))
    shares = [len(set(wanted) & set(texts[i : i + len(wanted)])) / len(set(wanted)) for i in range(len(texts))]
    return max(shares, default=0)


def edited(rng, notice, edits):
    words = notice.split()
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randint(0, 1)] = [sentence(rng, 1)] * rng.randint(0, 1)
    return " ".join(words)


@pytest.mark.parametrize("together", [2000, 40])
def test_every_window_against_every_template(spark, monkeypatch, together):
    monkeypatch.setattr(license_scan, "TOGETHER", together)
    rng = random.Random(12)
    notices = {f"L{n}": sentence(rng, n) for n in (5, 6, 9, 14, 15, 16, 20, 30, 60, 120)}
    texts = []
    for notice in notices.values():
        for edits in range(6):
            texts.append(" ".join([sentence(rng, rng.randint(0, 90)), edited(rng, notice, edits), sentence(rng, rng.randint(0, 90))]))
    texts += [" ".join(edited(rng, notice, 1) for notice in [*notices.values()] * 2), notices["L60"][40:], *notices.values()]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), notices).collect()
    shares = {(i, name): brute_force(text, notice) for i, text in enumerate(texts) for name, notice in notices.items()}
    expected = {key: share for key, share in shares.items() if share >= 0.8}
    assert {name for _, name in expected} == set(notices)
    assert {(r.doc_id, r.license): r.containment for r in found} == pytest.approx(expected)


def test_licenses_named_by_marks(spark):
    texts = {
        "// SPDX-License-Identifier: MIT\nint x;": [("MIT", 1)],
        "a b\n# spdx-license-identifier: (GPL-2.0-only WITH Linux-syscall-note) OR EPL-2.0 */": [("EPL-2.0", 7), ("GPL-2.0", 3)],
        "SPDX-License-Identifier: Apache-2.0\nno or MIT": [("Apache-2.0", 1)],
        "SPDX-License-Identifier: Unheard-Of": [],
        "SPDX-License-Identifier:": [],
        "MIT": [],
    }
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert [sorted((r.license, r.word) for r in found if r.doc_id == i) for i in range(len(texts))] == list(texts.values())
