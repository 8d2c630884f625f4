"""Streams fed file by file, stopped and restarted from their checkpoints, must end with
exactly the batch reports; the keyed complaint merge must not depend on merge order."""

from __future__ import annotations

import datetime as dt

import pytest

from area_analytics.plans import analysis, complaints, ingest, inspections
from area_analytics.streaming import analysis as stream_analysis
from area_analytics.streaming import complaints as stream_complaints
from area_analytics.streaming import inspections as stream_inspections
from area_analytics.streaming import runner, upsert
from tests.conftest import LINE_COLUMNS, rows_of
from tests.odd_rows import complaint_line, complaint_values, inspection_values


def _rows(values, files, start=dt.datetime(2019, 2, 1, 5, 0)):
    """Spread lines round-robin over ``files`` export files, each landing a month later."""
    out = []
    for i, v in enumerate(values):
        f = i % files
        out.append((i + 1, f"export_{f:03d}.csv", i // files + 1, v, start + dt.timedelta(days=31 * f)))
    return out


def _land(spark, rows, landing: str, files: list[str]) -> None:
    """Write the rows of the given export files into the landing folder, one Parquet file each."""
    for name in files:
        part = [r for r in rows if r[1] == name]
        spark.createDataFrame(part, LINE_COLUMNS).coalesce(1).write.parquet(f"{landing}/{name}")


def _stream_in_two_runs(spark, scratch, rows, start_query):
    """Land half the files, run to completion, land the rest, restart from the checkpoint."""
    names = sorted({r[1] for r in rows})
    landing = f"{scratch}/landing"
    _land(spark, rows, landing, names[: len(names) // 2])
    lines = runner.line_stream(spark, f"{landing}/*", files_per_batch=1)
    runner.run(start_query(lines))
    _land(spark, rows, landing, names[len(names) // 2 :])
    lines = runner.line_stream(spark, f"{landing}/*", files_per_batch=1)
    runner.run(start_query(lines))


@pytest.fixture()
def complaint_rows():
    # Repeated lines land in different files, so duplicates arrive in different batches.
    values = complaint_values() * 2 + [complaint_line(99, zip_code="11201", borough="BROOKLYN")]
    return _rows(values, files=5)


def test_complaint_counts_stream_equals_batch(spark, scratch, complaint_rows):
    out, ckpt = f"{scratch}/counts", f"{scratch}/ckpt"
    _stream_in_two_runs(
        spark, scratch, complaint_rows,
        lambda lines: runner.start_complete(stream_complaints.complaint_counts_by_zip(lines), out, ckpt),
    )
    batch = complaints.complaint_counts_by_zip(complaints.clean_complaints(spark.createDataFrame(complaint_rows, LINE_COLUMNS)))
    assert rows_of(runner.read_current(spark, out).collect()) == rows_of(batch.collect())


def test_monthly_counts_stream_equals_batch(spark, scratch, complaint_rows):
    out, ckpt = f"{scratch}/monthly", f"{scratch}/ckpt"
    _stream_in_two_runs(
        spark, scratch, complaint_rows,
        lambda lines: runner.start_complete(stream_complaints.monthly_complaint_counts(lines), out, ckpt),
    )
    batch = complaints.monthly_complaint_counts(complaints.clean_complaints(spark.createDataFrame(complaint_rows, LINE_COLUMNS)))
    assert rows_of(runner.read_current(spark, out).collect()) == rows_of(batch.collect())


def test_clean_inspections_stream_writes_each_row_once(spark, scratch):
    rows = _rows(inspection_values() * 2, files=4)
    out, ckpt = f"{scratch}/rows", f"{scratch}/ckpt"
    q_out, q_ckpt = f"{scratch}/quarantine", f"{scratch}/qckpt"

    def start(lines):
        runner.run(runner.start_append(stream_inspections.rejected_lines(lines), q_out, q_ckpt))
        return runner.start_append(stream_inspections.enriched_rows(lines), out, ckpt)

    _stream_in_two_runs(spark, scratch, rows, start)
    lines = spark.createDataFrame(rows, LINE_COLUMNS)
    written = spark.read.parquet(out).select(*inspections.ENRICHED_COLUMNS)
    assert rows_of(written.collect()) == rows_of(inspections.enrich_inspections(lines).collect())
    assert written.count() == written.distinct().count()
    assert spark.read.parquet(q_out).count() == inspections.inspection_rejects(lines).count()


def test_zip_analysis_stream_equals_batch(spark, scratch, complaint_rows):
    i_rows = _rows(inspection_values(), files=3)
    out = f"{scratch}/analysis"
    c_land, i_land = f"{scratch}/c", f"{scratch}/i"
    c_names, i_names = sorted({r[1] for r in complaint_rows}), sorted({r[1] for r in i_rows})

    def run_once():
        c = runner.line_stream(spark, f"{c_land}/*", files_per_batch=2)
        i = runner.line_stream(spark, f"{i_land}/*", files_per_batch=1)
        result = stream_analysis.zip_analysis_from_totals(stream_analysis.zip_analysis_totals(c, i))
        runner.run(runner.start_complete(result, out, f"{scratch}/ckpt"))

    _land(spark, complaint_rows, c_land, c_names[:2])
    _land(spark, i_rows, i_land, i_names[:1])
    run_once()
    _land(spark, complaint_rows, c_land, c_names[2:])
    _land(spark, i_rows, i_land, i_names[1:])
    run_once()
    c_lines = spark.createDataFrame(complaint_rows, LINE_COLUMNS)
    i_lines = spark.createDataFrame(i_rows, LINE_COLUMNS)
    batch = analysis.zip_analysis(
        complaints.complaint_counts_by_zip(complaints.clean_complaints(c_lines)),
        analysis.zip_scorecard(inspections.enrich_inspections(i_lines)),
    )
    assert batch.count() > 0
    assert rows_of(runner.read_current(spark, out).collect()) == rows_of(batch.collect())


def _upsert_rows():
    # Made-up exports: key 1 is updated twice, key 2 appears in one file twice (later line wins).
    t = dt.datetime(2019, 3, 1, 5)
    return [
        (1, "export_a.csv", 1, complaint_line(1, status="Open"), t),
        (2, "export_a.csv", 2, complaint_line(2, status="Open"), t),
        (3, "export_a.csv", 3, complaint_line(2, status="Assigned"), t),
        (4, "export_b.csv", 1, complaint_line(1, status="Assigned"), t + dt.timedelta(days=31)),
        (5, "export_b.csv", 2, complaint_line(3, status="Open"), t + dt.timedelta(days=31)),
        (6, "export_c.csv", 1, complaint_line(1, status="Closed"), t + dt.timedelta(days=62)),
        (7, "export_c.csv", 2, "", t + dt.timedelta(days=62)),
    ]


@pytest.mark.parametrize("order", [["export_a.csv", "export_b.csv", "export_c.csv"], ["export_c.csv", "export_a.csv", "export_b.csv"]])
def test_keyed_merge_is_order_independent_and_resumable(spark, scratch, order):
    rows = _upsert_rows()
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    for name in order:
        # Files land one after another; the merge stops after each and resumes.
        _land(spark, rows, landing, [name])
        lines = runner.line_stream(spark, f"{landing}/*", files_per_batch=1)
        runner.run(upsert.start_merge(lines, table, ckpt))
    merged = upsert.current_complaints(spark, table)
    expected = ingest.upsert_complaints_by_key(spark.createDataFrame(rows, LINE_COLUMNS))
    assert rows_of(merged.collect()) == rows_of(expected.collect())
    status = {r.unique_key: r.status for r in merged.collect()}
    assert status == {1: "Closed", 2: "Assigned", 3: "Open"}


def test_merge_of_exports_without_complaints(spark, scratch):
    rows = [r for r in _upsert_rows() if not r[3]]
    landing, table = f"{scratch}/landing", f"{scratch}/table"
    _land(spark, rows, landing, ["export_c.csv"])
    runner.run(upsert.start_merge(runner.line_stream(spark, f"{landing}/*", 1), table, f"{scratch}/ckpt"))
    assert upsert.current_complaints(spark, table).count() == 0


def test_merging_a_file_twice_changes_nothing(spark, scratch):
    rows = _upsert_rows()
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    _land(spark, rows, landing, ["export_a.csv", "export_b.csv", "export_c.csv"])
    runner.run(upsert.start_merge(runner.line_stream(spark, f"{landing}/*", 1), table, ckpt))
    before = rows_of(upsert.current_complaints(spark, table).collect())
    # The same export delivered again under another landing name.
    again = [r for r in rows if r[1] == "export_a.csv"]
    spark.createDataFrame(again, LINE_COLUMNS).coalesce(1).write.parquet(f"{landing}/export_a_again")
    runner.run(upsert.start_merge(runner.line_stream(spark, f"{landing}/*", 1), table, ckpt))
    assert rows_of(upsert.current_complaints(spark, table).collect()) == before


def test_monthly_stream_counts_late_lines_in_their_creation_month(spark, scratch):
    # Made-up exports: the June file still carries complaints created in January.
    feb, jun = dt.datetime(2019, 2, 1, 5), dt.datetime(2019, 7, 1, 5)
    rows = [
        (1, "export_2019_01.csv", 1, complaint_line(1, created="01/10/2019 10:00:00 AM"), feb),
        (2, "export_2019_01.csv", 2, complaint_line(2, created="01/11/2019 10:00:00 AM"), feb),
        (3, "export_2019_06.csv", 1, complaint_line(3, created="01/12/2019 10:00:00 AM"), jun),
        (4, "export_2019_06.csv", 2, complaint_line(4, created="06/12/2019 10:00:00 PM"), jun),
        (5, "export_2019_06.csv", 3, complaint_line(1, created="01/10/2019 10:00:00 AM"), jun),
    ]
    out, ckpt = f"{scratch}/monthly", f"{scratch}/ckpt"
    _stream_in_two_runs(
        spark, scratch, rows, lambda lines: runner.start_complete(stream_complaints.monthly_complaint_counts(lines), out, ckpt)
    )
    got = {(r.zip, r.month.isoformat()): r.n for r in runner.read_current(spark, out).collect()}
    assert got == {(10036, "2019-01-01"): 3, (10036, "2019-06-01"): 1}


def test_combining_copies_keeps_every_distinct_row(spark):
    from area_analytics.streaming.combine import combine_copies

    # Made-up rows: one record repeated on a third of them, nulls included.
    rows = [("hot", None)] * 300 + [(f"r{i}", i % 7 if i % 5 else None) for i in range(600)]
    df = spark.createDataFrame(rows, "a string, b int").repartition(4)
    combined = combine_copies(df)
    assert sorted(map(tuple, combined.distinct().collect()), key=str) == sorted(map(tuple, df.distinct().collect()), key=str)
    assert combined.filter("a = 'hot'").count() <= 4 * 2


def test_readers_skip_an_unfinished_version(spark, scratch):
    table = f"{scratch}/table"
    runner.replace_table(table)(spark.createDataFrame([(1, 5)], "zip int, row_count bigint"), 0)
    # A later batch that stopped mid-write leaves a folder without its commit marker.
    spark.createDataFrame([(1, 99)], "zip int, row_count bigint").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(runner.version_folder(table, 1))
    assert runner.committed_versions(spark, table) == [0]
    assert [tuple(r) for r in runner.read_current(spark, table).collect()] == [(1, 5)]
    empty = runner.read_current(spark, f"{scratch}/none", "zip int, row_count bigint")
    assert empty.count() == 0 and empty.columns == ["zip", "row_count"]


def test_writer_removes_only_its_own_old_versions(spark, scratch):
    table = f"{scratch}/table"
    for first in (0, 4):  # two runs of four batches
        write = runner.replace_table(table)
        for batch in range(first, first + 4):
            write(spark.createDataFrame([(1, batch)], "zip int, row_count bigint"), batch)
    assert runner.committed_versions(spark, table) == [2, 3, 6, 7]
    assert [tuple(r) for r in runner.read_current(spark, table).collect()] == [(1, 7)]
