"""License notices in whole texts, in DataFrame and SQL expressions alone.

Texts are read as shingles of five words. Overlapping windows of eight shingles are reduced
to MinHash signatures, and a window retrieves the templates that have one with an equal
band. The shared shingle says where in the text the template would begin. There, a window
as long as the template is compared with it exactly: the share of the template's shingles
that it holds. Licenses that differ by a version or a clause have similar wordings, so a
window counts only for the license whose wording it holds most of.

Marks of two words, as in ``SPDX-License-Identifier: MIT``, are read word by word.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.llm.license_texts import OTHER_LICENSES, WORDINGS

#: Usual one-line notices of public licenses.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8
#: Shingles in a window of a text, and from one window's start to the next. Templates have a
#: window at every shingle, so one of them always lines up with the text's.
WINDOW, STEP = 8, 4
#: Bands of one row each: windows with similarity J share one with probability 1 - (1 - J)^8.
#: The worst case is a template that only just holds a whole window and lacks a fifth of its
#: shingles there: J = 0.6, found 999 times in 1,000. Longer ones have more windows.
BANDS = 8
#: A template with fewer shingles may hold no whole window. Each shingle is a window for it.
LEAST_WINDOWED = WINDOW + STEP - 1
#: Shingles of a text that one row carries on, so that long texts stay in small rows.
TOGETHER = 2000

#: One permutation of all hashes for each band. They differ in the leading three bits, which
#: decide most minima.
_MASKS = [(k << 61 | random.Random(k).getrandbits(61)) - (1 << 63) for k in range(BANDS)]
_WORDS = r"regexp_extract_all(lower(cast(text AS string)), '[\\p{L}\\p{N}]+(?:[.-][\\p{L}\\p{N}]+)*', 0)"
_SHINGLE = "xxhash64(" + ", ".join(f"element_at(words, i + {j})" for j in range(SHINGLE_WORDS)) + ")"
_PLACES = f"if(size(words) < {SHINGLE_WORDS}, cast(array() AS array<int>), sequence(1, size(words) - {SHINGLE_WORDS - 1}))"
_SHINGLES = f"transform({_PLACES}, i -> {_SHINGLE})"
_SPDX_TAG = "spdx-license-identifier"


def find_licenses(documents: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """``doc_id, license, containment, word``: notices that the documents' texts hold.

    One row for each document and license found, with the best match's share of the
    template's shingles (0.8 to 1) and the word (from 0) where the first such match begins.
    Documents without a notice, null and empty texts give no row. Templates need at least
    five words. Without ``notices``, the usual one-line notices, file headers and opening
    passages of public licenses are looked for. Licenses named by an SPDX mark count as
    wholly contained, at the word that names them; names without a template are known only
    without ``notices``.
    """
    given = [*NOTICES.items(), *WORDINGS] if notices is None else list(notices.items())
    names = sorted({name for name, _ in given} | set(OTHER_LICENSES if notices is None else ()))
    found = _named_licenses(documents, names).unionByName(_worded_licenses(documents, given))
    best = F.max(F.struct("containment", (-F.col("word")).alias("place"))).alias("best")
    return found.groupBy("doc_id", "license").agg(best).selectExpr("doc_id", "license", "best.containment", "-best.place AS word")


def _named_licenses(documents: DataFrame, names: list[str]) -> DataFrame:
    """Licenses in SPDX marks: an identifier, or several joined by ``or`` and ``and``."""
    marked = documents.where(F.lower(F.col("text").cast("string")).contains(_SPDX_TAG))
    words = marked.select("doc_id", F.explode(F.array(F.expr(_WORDS))).alias("words"))
    # After the mark comes a license, then perhaps an operator and one more license.
    start = "named_struct('awaits', '', 'at', 0L, 'found', cast(array() AS array<struct<name:string, word:bigint>>))"
    step = f"""named_struct(
        'awaits', CASE WHEN w = '{_SPDX_TAG}' THEN 'license' WHEN seen.awaits = 'license' THEN 'operator'
                       WHEN seen.awaits = 'operator' AND w IN ('or', 'and') THEN 'license'
                       WHEN seen.awaits = 'operator' AND w = 'with' THEN 'exception'
                       WHEN seen.awaits = 'exception' THEN 'operator' ELSE '' END,
        'at', seen.at + 1,
        'found', if(seen.awaits = 'license', concat(seen.found, array(named_struct(
            'name', regexp_replace(w, '-(only|or-later)$', ''), 'word', seen.at))), seen.found))"""
    named = words.select("doc_id", F.explode(F.expr(f"aggregate(words, {start}, (seen, w) -> {step}).found")).alias("mark"))
    known = documents.sparkSession.createDataFrame([(name.lower(), name) for name in names], "name string, license string")
    named = named.selectExpr("doc_id", "mark.name", "mark.word").join(F.broadcast(known), "name")
    return named.selectExpr("doc_id", "license", "1D AS containment", "word")


def _worded_licenses(documents: DataFrame, given: list[tuple[str, str]]) -> DataFrame:
    """Every place that holds most of a template's shingles, and of no other license's more."""
    spark = documents.sparkSession
    templates = spark.createDataFrame(given, "license string, text string").select("license", F.expr(_WORDS).alias("words"))
    templates = templates.select("license", F.expr(_SHINGLES).alias("shingles")).distinct().collect()
    templates = [(row.license, row.shingles) for row in templates if row.shingles]
    if not templates:
        return documents.select("doc_id").limit(0).selectExpr("doc_id", "'' AS license", "0D AS containment", "0L AS word")
    longest = max(len(shingles) for _, shingles in templates)
    bands = {(*mark, t) for t, (_, shingles) in enumerate(templates) for mark in _template_bands(shingles)}

    # One-row generators: otherwise the filters below would be moved down with copies of
    # these expressions, and split the text again for every word.
    words = documents.select("doc_id", F.explode(F.array(F.expr(_WORDS))).alias("words"))
    texts = words.select("doc_id", F.explode(F.array(F.expr(_SHINGLES))).alias("all")).where("size(all) > 0")
    part = f"""transform(sequence(0, size(all) - 1, {TOGETHER}), first -> struct(
        first, greatest(first - {longest}, 0) AS base, least(first + {TOGETHER}, size(all)) AS end,
        slice(all, greatest(first - {longest}, 0) + 1, {TOGETHER + 2 * longest + WINDOW}) AS s))"""
    parts = texts.select("doc_id", F.explode(F.expr(part)).alias("part")).select("doc_id", "part.*")
    # A band is a shingle, so where no shingle is a template's, no band can be either.
    parts = parts.where(f"arrays_overlap(s, array({_longs(sorted({band[1] for band in bands}))}))")
    marks = parts.select("doc_id", "base", "s", F.explode(F.array(F.expr(_text_bands(bands)))).alias("marks")).where("size(marks) > 0")
    near = f"""transform(marks, m -> struct(m.band, m.s, m.at + base - 1 AS place,
        greatest(m.at - {longest}, 1) + base - 1 AS since, slice(s, greatest(m.at - {longest}, 1), {2 * longest}) AS around))"""
    places = marks.select("doc_id", F.explode(F.expr(near)).alias("mark")).select("doc_id", "mark.*")

    # The templates are a short list given by the caller.
    index = spark.createDataFrame(sorted(bands), "band int, s bigint, at int, template int")
    known = [(name, len(shingles), list(dict.fromkeys(shingles))) for name, shingles in templates]
    details = spark.createDataFrame(
        [(t, *template, _rivals(template, known)) for t, template in enumerate(known)],
        "template int, license string, span int, wanted array<bigint>, rivals array<struct<span:int, wanted:array<bigint>>>",
    )
    windows = places.join(F.broadcast(index), ["band", "s"]).join(F.broadcast(details), "template")
    windows = windows.withColumn("word", F.expr("greatest(place - at, 0)"))
    windows = windows.withColumn("near", F.expr(f"slice(around, word - since + 1, {longest})"))
    held = "size(array_intersect({0}wanted, slice(near, 1, {1}span)))"
    windows = windows.withColumn("held", F.expr(held.format("", ""))).where(f"held / size(wanted) >= {LEAST_CONTAINMENT}")
    # Another license's wording fits better if it shares more with the window, or as much
    # and goes on beyond it.
    longer = f"size(r.wanted) > size(wanted) AND {held.format('r.', 'r.')} / size(r.wanted) >= {LEAST_CONTAINMENT}"
    better = f"exists(rivals, r -> {held.format('r.', '')} > held OR ({held.format('r.', '')} = held AND {longer}))"
    return windows.where(f"NOT {better}").selectExpr("doc_id", "license", "held / size(wanted) AS containment", "cast(word AS bigint) AS word")


def _template_bands(shingles: list[int]) -> set[tuple[int, int, int]]:
    """Band, shingle and its place (from 0), for all windows of a template.

    A band stands for the shingle that comes first in the band's permutation. Band -1 is for
    windows of a single shingle.
    """
    if len(shingles) < LEAST_WINDOWED:
        return {(-1, s, at) for at, s in enumerate(shingles)}
    found = set()
    for start in range(len(shingles) - WINDOW + 1):
        window = range(start, start + WINDOW)
        for band, mask in enumerate(_MASKS):
            at = min(window, key=lambda at: shingles[at] ^ mask)
            found.add((band, shingles[at], at))
    return found


def _text_bands(bands: set[tuple[int, int, int, int]]) -> str:
    """SQL for the bands of a text's windows that some template has: ``band, s, at`` (from 1)."""
    single, windowed = (sorted({s for band, s, _, _ in bands if (band < 0) == alone}) for alone in (True, False))
    marks = []
    if single:
        own = f"filter(sequence(first - base + 1, end - base), at -> element_at(s, at) IN ({_longs(single)}))"
        marks.append(f"transform({own}, at -> struct(-1 AS band, element_at(s, at) AS s, at))")
    if windowed:
        least = "array_min(transform(w.window, h -> h ^ mask)) ^ mask"
        every = f"transform(sequence(first - base + 1, end - base, {STEP}), at -> struct(at, slice(s, at, {WINDOW}) AS window))"
        starts = f"filter({every}, w -> exists(w.window, h -> h IN ({_longs(windowed)})))"
        signature = f"transform(array({_longs(_MASKS)}), (mask, band) -> struct(band, {least} AS s, w.at, w.window))"
        shared = f"filter(flatten(transform({starts}, w -> {signature})), m -> m.s IN ({_longs(windowed)}))"
        place = "cast(m.at + array_position(m.window, m.s) - 1 AS int)"
        marks.append(f"array_distinct(transform({shared}, m -> struct(m.band, m.s, {place} AS at)))")
    return f"concat({', '.join(marks)})"


def _longs(numbers: list[int]) -> str:
    return ", ".join(f"{n}L" if n > -(1 << 63) else "(-9223372036854775807L - 1L)" for n in numbers)


def _rivals(template: tuple[str, int, list[int]], known: list[tuple[str, int, list[int]]]) -> list[tuple[int, list[int]]]:
    """Templates of other licenses that could fit a window as well as this one."""
    name, _, wanted = template
    least = (2 * LEAST_CONTAINMENT - 1) * len(wanted)
    return [(span, own) for other, span, own in known if other != name and len(set(own) & set(wanted)) >= least]
