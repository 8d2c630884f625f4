"""Spans of likely secrets in whole texts, in SQL expressions alone.

Three fixed patterns find keyed assignments, access keys and long hexadecimal numbers.
Two Markov models of characters find the rest: one learnt from random strings, one from
ordinary words and identifiers. A long run of key characters is a secret if the first
model explains its letter pairs clearly better than the second.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from area_analytics.llm.samples import bounded_sample


@dataclass(frozen=True)
class SecretPattern:
    """A kind of secret: ``value_group`` of the pattern must have ``least`` characters."""

    kind: str
    pattern: str
    value_group: int
    least: int


PATTERNS = (
    SecretPattern(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretPattern("hex", r"[0-9a-f]{16,}", 0, 16),
)
RANDOM_KIND = "random"
#: Characters that the Markov models tell apart; all others count as one more.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Runs shorter than this carry too few letter pairs to be judged.
LEAST_RUN = 20
RUN = rf"[A-Za-z0-9+/_=-]{{{LEAST_RUN},}}"
WORD = r"[A-Za-z0-9+/_=-]{6,}"
#: Documents whose strings train the models, at most (about).
MAX_DOCUMENTS = 20_000
#: Log-likelihood ratio, in hundredths, from which a run is a secret.
LEAST_RATIO = 1000

#: Lines whose places are worked out together.
LINES_TOGETHER = 500

_SPAN = "struct<start:int,end:int,value:string>"
_FOUND = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _spans(text: str, pattern: str) -> str:
    """SQL for the pattern's matches with their places, counted in characters from 0.

    A match is the next occurrence of its own text after the match before: an earlier
    occurrence would have matched itself.
    """
    found = f"locate(m, {text}, acc.next)"
    return f"""aggregate(
        regexp_extract_all({text}, {_literal(pattern)}, 0),
        struct(1 AS next, cast(array() AS array<{_SPAN}>) AS spans),
        (acc, m) -> struct(
            {found} + length(m) AS next,
            concat(acc.spans, array(struct({found} - 1 AS start, {found} - 1 + length(m) AS end, m AS value))) AS spans),
        acc -> acc.spans)"""


def _pattern_spans(rule: SecretPattern, text: str) -> str:
    value = f"regexp_extract(s.value, {_literal(rule.pattern)}, {rule.value_group})" if rule.value_group else "s.value"
    return f"filter({_spans(text, rule.pattern)}, s -> length({value}) >= {rule.least})"


def _ratio(value: str, ratios: list[int]) -> str:
    """SQL for the log-likelihood ratio of a run, whose characters are looked up once each."""
    pair = f"element_at(array({','.join(map(str, ratios))}), a * {len(ALPHABET) + 1} + b + 1)"
    return f"""transform(
        array(transform(split({value}, ''), c -> locate(c, '{ALPHABET}'))),
        codes -> aggregate(
            zip_with(slice(codes, 1, size(codes) - 1), slice(codes, 2, size(codes) - 1), (a, b) -> {pair}), 0L, (sum, x) -> sum + x))[0]"""


def _line_secrets(line: str, ratios: list[int], least_ratio: int) -> str:
    """SQL for the secrets of one line, in order. No pattern can match beyond a line's end."""
    kinds = [rule.kind for rule in PATTERNS]
    fixed = ", ".join(f"{_pattern_spans(rule, line)} AS {rule.kind}" for rule in PATTERNS)
    runs = f"filter({_spans(line, RUN)}, s -> {_ratio('s.value', ratios)} >= {least_ratio})"
    known = f"concat({', '.join(f'found.{kind}' for kind in kinds)})"
    free = f"filter(found.runs, s -> not exists({known}, k -> k.start < s.end and s.start < k.end))"
    lists = [*(f"found.{kind}" for kind in kinds), free]
    ranked = [f"transform({spans}, s -> struct(s.start, {i} AS rank, s.end, '{kind}' AS kind, s.value))" for i, (kind, spans) in enumerate(zip([*kinds, RANDOM_KIND], lists, strict=True))]
    some = "|".join([*(rule.pattern for rule in PATTERNS), RUN])
    return f"""if({line} rlike {_literal(some)},
        transform(array(struct({fixed}, {runs} AS runs)), found -> array_sort(concat({', '.join(ranked)})))[0],
        cast(array() AS array<{_FOUND}>))"""


def _moved(spans: str, by: str) -> str:
    return f"transform({spans}, s -> struct(s.start + {by} AS start, s.rank, s.end + {by} AS end, s.kind, s.value))"


def labelled_strings(documents: DataFrame, max_documents: int = MAX_DOCUMENTS, seed: int = 6) -> DataFrame:
    """Strings to learn from, ``value, is_secret``, out of about ``max_documents`` documents.

    What the fixed patterns find is secret; other words of six or more characters are not.
    """
    texts = bounded_sample(documents.select("doc_id", F.col("text").cast("string").alias("text")), "doc_id", max_documents, seed)
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text"))
    known = lines.select("text", F.flatten(F.array(*[F.expr(_pattern_spans(rule, "text")) for rule in PATTERNS])).alias("spans"))
    secrets = known.select(F.explode("spans.value").alias("value"))
    secrets = secrets.select(F.regexp_extract("value", r"([A-Za-z0-9+/_.=-]+)$", 1).alias("value"), F.lit(True).alias("is_secret"))
    words = known.where("size(spans) = 0").select(F.explode(F.expr(f"regexp_extract_all(text, {_literal(WORD)}, 0)")).alias("value"))
    return secrets.unionByName(words.select("value", F.lit(False).alias("is_secret")))


def fit_ratios(samples: DataFrame) -> list[int]:
    """Log-likelihood ratios of all letter pairs, in hundredths, from labelled strings.

    ``samples`` has ``value`` and ``is_secret``. Spark counts the pairs; one row for each
    pair and label comes back, at most. Half an occurrence is added to each pair, so that
    without samples every ratio is 0.
    """
    size = len(ALPHABET) + 1
    codes = samples.where("length(value) > 1").select("is_secret", F.expr(f"transform(split(value, ''), c -> locate(c, '{ALPHABET}'))").alias("codes"))
    pairs = codes.select("is_secret", F.expr("inline(zip_with(slice(codes, 1, size(codes) - 1), slice(codes, 2, size(codes) - 1), (a, b) -> struct(a, b)))"))
    counts = {True: [[0.5] * size for _ in range(size)], False: [[0.5] * size for _ in range(size)]}
    for row in pairs.groupBy("is_secret", "a", "b").count().where("is_secret is not null").collect():
        counts[row.is_secret][row.a][row.b] += row["count"]
    logs = {label: [[math.log(n / sum(row)) for n in row] for row in table] for label, table in counts.items()}
    return [round(100 * (logs[True][a][b] - logs[False][a][b])) for a in range(size) for b in range(size)]


def find_secrets(documents: DataFrame, ratios: list[int], least_ratio: int = LEAST_RATIO) -> DataFrame:
    """``documents`` with ``secrets``: an array of ``start, rank, end, kind, value``, in order.

    Places count characters (code points) from 0, ``end`` exclusive; ``rank`` numbers the
    kinds as listed. Matches of one kind don't overlap; those of different kinds may, but
    a run found by the Markov models is left out where a pattern has found something.
    Null and empty texts have an empty array. A column named ``secrets`` is replaced.

    Each line is scanned on its own, so the time grows with the length of a text and not
    with its square. Places are added up within blocks of lines, then over the blocks.
    """
    documents = documents.drop("secrets")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    work = documents.select(F.struct(*documents.columns).alias("row"), F.split(text, "\n").alias("lines"))
    lines = f"transform(lines, line -> struct(length(line) + 1 AS length, {_line_secrets('line', ratios, least_ratio)} AS found))"
    work = work.select("row", F.expr(lines).alias("lines"))
    none = f"cast(array() AS array<{_FOUND}>)"
    block = f"""aggregate(slice(lines, i * {LINES_TOGETHER} + 1, {LINES_TOGETHER}), struct(0 AS length, {none} AS found),
        (acc, line) -> struct(acc.length + line.length AS length,
            if(size(line.found) = 0, acc.found, concat(acc.found, {_moved('line.found', 'acc.length')})) AS found))"""
    work = work.select("row", F.expr(f"transform(sequence(0, (size(lines) - 1) div {LINES_TOGETHER}), i -> {block})").alias("blocks"))
    placed = f"""aggregate(blocks, struct(0 AS length, cast(array() AS array<array<{_FOUND}>>) AS found),
        (acc, block) -> struct(acc.length + block.length AS length,
            if(size(block.found) = 0, acc.found, concat(acc.found, array({_moved('block.found', 'acc.length')}))) AS found),
        acc -> flatten(acc.found))"""
    return work.select("row.*", F.expr(placed).alias("secrets"))


def mask_secrets(documents: DataFrame, ratios: list[int], mask: str = "[secret]", least_ratio: int = LEAST_RATIO) -> DataFrame:
    """``documents`` with each secret in ``text`` replaced by ``mask``; overlapping ones by one.

    Finds what :func:`find_secrets` finds. Texts without a secret, null ones included, and
    all other columns stay as they are.
    """
    joined = f"""aggregate({_line_secrets('line', ratios, least_ratio)}, struct(1 AS next, '' AS text), (acc, s) -> if(s.start + 1 < acc.next,
            struct(greatest(acc.next, s.end + 1) AS next, acc.text AS text),
            struct(s.end + 1 AS next, concat(acc.text, substring(line, acc.next, s.start + 1 - acc.next), {_literal(mask)}) AS text)),
        acc -> concat(acc.text, substring(line, acc.next)))"""
    masked = F.expr(f"array_join(transform(split(cast(text AS string), '\\n'), line -> {joined}), '\\n')")
    return documents.withColumn("text", masked)
