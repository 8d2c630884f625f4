"""Large extracts are written by many tasks, and still in order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from area_analytics.plans import approx, followups
from area_analytics.sources import sinks
from tests.odd_rows import complaint_line


def test_sorted_extract_has_several_parts_in_order(spark, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(5000).select(F.sha2(F.col("id").cast("string"), 256).alias("a"), F.lit("b").alias("b"))
        sinks.write_delimited(rows, f"{scratch}/out", ordered=True)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(name for name in os.listdir(f"{scratch}/out") if name.startswith("part-"))
    lines = [line for name in parts for line in open(f"{scratch}/out/{name}").read().splitlines()]
    assert len(parts) > 1 and len(lines) == 5000 and lines == sorted(lines)


def test_top_zips_of_a_million_complaints_stay_within_their_error(spark):
    line = complaint_line("1", zip_code="ZIP", lat="LATITUDE")
    # A third of the complaints in one ZIP, the others spread over fifty.
    area = F.when(F.col("id") % 3 == 0, F.lit(10001)).otherwise(10002 + F.col("id") % 50).cast("string")
    value = F.replace(F.replace(F.lit(line), F.lit("ZIP"), area), F.lit("LATITUDE"), F.concat(F.lit("40."), F.col("id").cast("string")))
    total = 1_000_000
    lines = spark.range(total).select(value.alias("value"))
    exact = {str(r[0]): r[1] for r in spark.range(total).groupBy(area).count().collect()}
    found = approx.approx_top_complaint_zips(lines).collect()
    assert found[0].zip == 10001 and len(found) == 10
    assert all(abs(r.est_count - exact[str(r.zip)]) <= 0.01 * total for r in found)


def test_days_to_close_ignore_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT '10001' incident_zip, timestamp'2019-03-09 12:00:00' created_at, timestamp'2019-03-10 12:00:00' closed_at")
        assert float(followups.complaint_resolution_days(row).first().mean_days) == 1.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
