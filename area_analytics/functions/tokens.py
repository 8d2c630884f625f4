"""Quote-blind token handling of delimited text lines.

The export files are split at every separator, ignoring quotes, and trailing empty tokens
are dropped (the classic ``String.split`` rule). Consequences that the cleaning relies
on: ``a,b,,`` has 2 tokens, an empty line has one empty token, an all-separator line has
none, and a quoted field holding a separator yields extra tokens.

Token counting and picking work on the raw bytes with ``octet_length``/``replace`` and
``substring_index`` instead of materialising an array per line: filters on the width are
cheap to push down and the picked fields never copy the whole line.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from area_analytics.functions.columns import as_column


def _stripped(value: Column, sep: str) -> Column:
    return F.rtrim(value, F.lit(sep))


def token_count(value, sep: str = ",") -> Column:
    """Number of tokens after a quote-blind split with trailing empty tokens dropped."""
    value = as_column(value)
    stripped = _stripped(value, sep)
    removed = F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit(sep), F.lit("")))
    width = len(sep.encode())
    separators = removed if width == 1 else (removed / width).cast("int")
    return (
        F.when(value == "", F.lit(1))
        .when(stripped == "", F.lit(0))
        .otherwise(separators + 1)
        .cast("int")
    )


def token(value, position: int, sep: str = ",") -> Column:
    """Token at ``position`` (0-based; negative counts from the end, -1 is the last).

    Only meaningful where the line has enough tokens; callers filter on
    :func:`token_count` first, as the cleaning rules do.
    """
    stripped = _stripped(as_column(value), sep)
    if position >= 0:
        return F.substring_index(F.substring_index(stripped, sep, position + 1), sep, -1)
    return F.substring_index(F.substring_index(stripped, sep, position), sep, 1)


def split_fields(value, sep: str = ",") -> Column:
    """The token array itself, for callers that need every token."""
    value = as_column(value)
    stripped = _stripped(value, sep)
    return F.when((value != "") & (stripped == ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, _regex_literal(sep), -1)
    )


def split_once(df: DataFrame, value: str, positions: Mapping[str, int], keep=(), sep: str = ",") -> DataFrame:
    """``keep`` columns, the token count ``tokens`` and the named tokens, splitting each line once.

    The fields come out of a one-row ``inline`` generator. Catalyst does not push filters
    below a generator, so checks on the fields read the split once instead of receiving a
    private copy of the split expression each; that also keeps the generated code of the
    filter small enough for the JVM to compile. Missing positions give null.
    """
    line = F.col(value)
    stripped = _stripped(line, sep)
    split = df.select(*keep, line.alias("_line"), F.split(stripped, _regex_literal(sep), -1).alias("_tokens"))
    t = F.col("_tokens")
    # An all-separator line strips to '' and would split into one empty token; it has none.
    none = (F.col("_line") != "") & (F.size(t) == 1) & (F.get(t, 0) == "")
    count = F.when(none, F.lit(0)).otherwise(F.size(t)).cast("int")
    picked = [(F.get(t, p) if p >= 0 else F.try_element_at(t, F.lit(p))).alias(name) for name, p in positions.items()]
    row = F.struct(*[F.col(k) for k in keep], count.alias("tokens"), *picked)
    return split.select(F.inline(F.array(row)))


def pick_fields(value, positions: Mapping[str, int], sep: str = ",") -> list[Column]:
    """Named tokens, front (``k >= 0``) or back (``k < 0``) positions."""
    return [token(value, pos, sep).alias(name) for name, pos in positions.items()]


def join_fields(cols, sep: str = ",") -> Column:
    """Join fields with ``sep``, keeping blank and null positions as empty fields."""
    return F.array_join(F.array(*[as_column(c) for c in cols]), sep, "")


def trim_fields(tokens, chars: str = "".join(chr(c) for c in range(0x21))) -> Column:
    """Strip control characters and spaces (code points up to U+0020) from each token."""
    return F.transform(as_column(tokens), lambda t: F.btrim(t, F.lit(chars)))


def strip_edges(value, left: int, right: int) -> Column:
    """Drop ``left`` characters from the front and ``right`` from the back."""
    value = as_column(value)
    return value.substr(F.lit(left + 1), F.greatest(F.length(value) - left - right, F.lit(0)))


def array_to_columns(df: DataFrame, tokens: str, names: list[str], sep: str | None = None) -> DataFrame:
    """Turn the first elements of an array column into named columns.

    With ``sep``, each element is split again and its first piece is kept.
    """
    arr = F.col(tokens)
    if sep is not None:
        arr = F.transform(arr, lambda t: F.get(F.split(t, _regex_literal(sep), -1), 0))
    others = [c for c in df.columns if c != tokens]
    return df.select(*others, *[F.get(arr, i).alias(n) for i, n in enumerate(names)])


def keep_width(df: DataFrame, value: str, n: int, sep: str = ",") -> DataFrame:
    """Keep lines with exactly ``n`` tokens."""
    return df.filter(token_count(value, sep) == n)


def drop_prefixed(df: DataFrame, value: str, prefix: str) -> DataFrame:
    """Drop empty lines and lines starting with ``prefix`` (header lines)."""
    col = F.col(value)
    return df.filter((col != "") & ~col.startswith(prefix))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
