"""Quote-blind tokenising, typing and recoding of single columns."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from area_analytics.functions import typing as ty
from area_analytics.functions.recode import bucket, flag_above, in_domain, only_digits, recode, substring_of
from area_analytics.functions.rounding import round_half_up
from area_analytics.functions.tokens import join_fields, split_fields, strip_edges, token, token_count


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def java_split(line: str) -> list[str]:
    """Brute-force reference of the quote-blind split: trailing empty tokens dropped."""
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


LINES = ["a,b,,", "a,,b", 'a,"b,c"', "", ",,,", "x", "a,b,c\r", ",a", "é,ü,,ß", "1,2,3,4,5,6,7,8,9,10,11,12,13,14,,"]


def test_token_count_matches_brute_force(spark):
    assert _one(spark, token_count("v"), LINES) == [len(java_split(x)) for x in LINES]


def test_split_fields_matches_brute_force(spark):
    assert _one(spark, split_fields("v"), LINES) == [java_split(x) for x in LINES]


def test_tokens_from_both_ends(spark):
    wide = [x for x in LINES if len(java_split(x)) >= 3]
    for pos in (0, 1, 2, -1, -2, -3):
        assert _one(spark, token("v", pos), wide) == [java_split(x)[pos] for x in wide]


def test_edge_widths(spark):
    assert _one(spark, token_count("v"), ["a,b,,", "a,,b", 'a,"b,c"']) == [2, 3, 3]


def test_join_fields_keeps_blank_and_null_positions(spark):
    df = spark.createDataFrame([("a", "", None)], "x string, y string, z string")
    assert df.select(join_fields(["x", "y", "z"])).first()[0] == "a,,"


def test_strip_edges(spark):
    assert _one(spark, strip_edges("v", 1, 3), ['"-73.987654\t1"', "-73.987654\t1"]) == ["-73.987654", "73.98765"]


def test_typing(spark):
    assert _one(spark, ty.to_zip("v"), ["01001", "N/A", "99999999999", " 10036 ", "10036-1234", "", "1.5"]) == [
        1001,
        None,
        None,
        10036,
        None,
        None,
        None,
    ]
    assert _one(spark, ty.to_decimal("v"), ["40.1234565", "12345.1", "x", "-73.123456789"]) == [
        Decimal("40.123457"),
        None,
        None,
        Decimal("-73.123457"),
    ]


def test_validation_predicates(spark):
    assert _one(spark, in_domain(F.col("v"), ["Bronx"]), ["Bronx", "", "BRONX", "0"]) == [True, True, False, False]
    assert _one(spark, only_digits(F.col("v")), ["10001", "7", "", "-1", "1.5", "N/A", "12\n"]) == [
        True,
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert _one(spark, substring_of(F.col("v"), "ABCPNZ"), ["A", "AB", "", "PNZ", "AC", "G", "a"]) == [
        True,
        True,
        True,
        True,
        False,
        False,
        False,
    ]


def test_recoding(spark):
    assert _one(spark, recode(F.col("v"), ["N", "Z", ""], "N"), ["N", "Z", "", "P", "A"]) == ["N", "N", "N", "P", "A"]
    assert _one(spark, flag_above(F.col("v"), 17), ["17", "18", "", "99999999999"]) == [0, 1, None, None]
    grades = _one(spark, bucket(F.col("v"), [14, 28], [1.0, 2.0, 3.0]), [13.99, 14.0, 27.99, 28.0, None], "v double")
    assert grades == [1.0, 2.0, 2.0, 3.0, None]


def test_round_half_up_is_exact(spark):
    df = spark.createDataFrame([(23 * 100, 160), (1, 8), (2, 3), (0, 0), (1005, 1000), (29, 200)], "a bigint, b bigint")
    got = [r[0] for r in df.select(round_half_up("a", "b")).collect()]
    assert got == [14.38, 0.13, 0.67, None, 1.01, 0.15]
