"""Single building blocks on made-up odd rows and the sample, against DuckDB SQL."""

from __future__ import annotations

import os

import pytest

from area_analytics import blocks, blocks_sql
from tests.conftest import rows_of
from tests.odd_rows import write_tables
from tests.test_reference_sql import duck

CASES = {
    "filter_header_prefix": (blocks.filter_header_prefix, blocks_sql.FILTER_HEADER_PREFIX_SQL),
    "filter_field_count": (blocks.filter_field_count, blocks_sql.FILTER_FIELD_COUNT_SQL),
    "project_by_position": (blocks.project_by_position, blocks_sql.PROJECT_BY_POSITION_SQL),
    "project_from_both_ends": (blocks.project_from_both_ends, blocks_sql.PROJECT_FROM_BOTH_ENDS_SQL),
    "filter_in_domain": (blocks.filter_in_domain, blocks_sql.FILTER_IN_DOMAIN_SQL),
    "filter_digits": (blocks.filter_digits, blocks_sql.FILTER_DIGITS_SQL),
    "filter_grade_code": (blocks.filter_grade_code, blocks_sql.FILTER_GRADE_CODE_SQL),
    "filter_header_row": (blocks.filter_header_row, blocks_sql.FILTER_HEADER_ROW_SQL),
    "project_rename": (blocks.project_rename, blocks_sql.PROJECT_RENAME_SQL),
    "filter_not_null": (blocks.filter_not_null, blocks_sql.FILTER_NOT_NULL_SQL),
    "count_distinct_keys": (blocks.count_distinct_keys, blocks_sql.COUNT_DISTINCT_KEYS_SQL),
    "distinct_values": (blocks.distinct_values, blocks_sql.DISTINCT_VALUES_SQL),
    "mean_coordinates": (blocks.mean_coordinates, blocks_sql.MEAN_COORDINATES_SQL),
    "group_mean_rounded": (blocks.group_mean_rounded, blocks_sql.GROUP_MEAN_ROUNDED_SQL),
    "group_conditional_pct": (blocks.group_conditional_pct, blocks_sql.GROUP_CONDITIONAL_PCT_SQL),
    "top_frequent_key": (blocks.top_frequent_key, blocks_sql.TOP_FREQUENT_KEY_SQL),
    "split_fields": (blocks.split_fields_block, blocks_sql.SPLIT_FIELDS_SQL),
    "join_fields": (blocks.join_fields_block, blocks_sql.JOIN_FIELDS_SQL),
    "strip_edges": (blocks.strip_edges_block, blocks_sql.STRIP_EDGES_SQL),
    "array_to_columns": (blocks.array_to_columns_block, blocks_sql.ARRAY_TO_COLUMNS_SQL),
    "cast_int": (blocks.cast_int, blocks_sql.CAST_INT_SQL),
    "scan_text_lines": (blocks.scan_text_lines, blocks_sql.SCAN_TEXT_LINES_SQL),
    "sink_delimited": (blocks.sink_delimited, blocks_sql.SINK_DELIMITED_SQL),
    "sink_key_count": (blocks.sink_key_count, blocks_sql.SINK_KEY_COUNT_SQL),
}


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    return {
        "made": write_tables(spark, str(tmp_path_factory.mktemp("odd-blocks"))),
        "sample": os.path.join(data_root, "sf0.001"),
    }


@pytest.mark.parametrize("which", ["made", "sample"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_block_matches_reference_sql(spark, folders, which, name):
    fn, sql = CASES[name]
    folder = folders[which]
    assert rows_of(fn(spark, folder).collect()) == rows_of(duck(folder).execute(sql).fetchall())


def test_trim_fields_strips_control_characters(spark, folders):
    rows = {r.line_id: r.tokens for r in blocks.trim_fields_block(spark, folders["made"]).collect()}
    split = {r.line_id: r.tokens for r in blocks.split_fields_block(spark, folders["made"]).collect()}
    for line_id, tokens in split.items():
        assert rows[line_id] == [t.strip("".join(chr(c) for c in range(0x21))) for t in tokens]


def test_report_lines(spark, folders):
    lines = [r.value for r in blocks.sink_report(spark, folders["sample"]).collect()]
    assert [line.split(":")[0] for line in lines] == [
        "accuracy",
        "pearson_critical_percentage",
        "pearson_average_score",
        "pearson_zip_grade",
    ]
    assert blocks.ml_accuracy(spark, folders["sample"]).first().accuracy is not None
