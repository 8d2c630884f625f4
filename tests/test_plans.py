"""Shape of the physical plans, which is what makes the reports hold at scale: the scan
reads only the raw text column, every hash exchange is fed by a map-side partial
aggregate, no Python runs per row, and no broadcast is forced into the plan."""

from __future__ import annotations

import os
import re

import pytest

from area_analytics import study
from area_analytics.workspace import checkpointed, fresh_folder, shared_root

AGGREGATING = [
    "clean_complaints",
    "complaint_counts_by_zip",
    "enrich_inspections",
    "zip_scorecard",
    "zip_analysis",
    "profile_complaints",
    "cleaning_stage_counts",
    "complaint_key_versions",
    "upsert_complaints_by_key",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _initial(df) -> str:
    plan = _plan(df)
    return plan.split("== Initial Plan ==")[-1] if "== Initial Plan ==" in plan else plan


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["clean_complaints", "enrich_inspections", "complaint_counts_by_zip", "zip_analysis"])
def test_scans_read_only_the_line_text(spark, folder, name):
    plan = _initial(getattr(study, name)(spark, folder))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas
    for schema in schemas:
        assert schema == "struct<value:string>"


@pytest.mark.parametrize("name", AGGREGATING)
def test_hash_exchanges_are_fed_by_partial_aggregates(spark, folder, name):
    if name == "upsert_complaints_by_key":
        # Built by the keyed merge; check the same per-key reduction on the batch path.
        from area_analytics.plans import ingest
        from area_analytics.sources.tables import StudyTables

        df = ingest.upsert_complaints_by_key(StudyTables(spark, folder).complaint_lines)
    else:
        df = getattr(study, name)(spark, folder)
    lines = [line.strip(" :+-") for line in _initial(df).splitlines()]
    for i, line in enumerate(lines):
        if line.startswith("Exchange hashpartitioning"):
            below = lines[i + 1] if i + 1 < len(lines) else ""
            assert "Aggregate" in below, (name, line, below)
            assert "partial_" in below or "functions=[]" in below, (name, below)


@pytest.mark.parametrize("name", AGGREGATING + ["zip_borough_conflicts", "unknown_zips", "ingest_inspection_exports"])
def test_no_python_runs_per_row(spark, folder, name):
    plan = _plan(getattr(study, name)(spark, folder))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_no_broadcast_is_forced_and_the_join_adds_no_shuffle(spark, folder):
    df = study.zip_analysis(spark, folder)
    assert "Hint" not in df._jdf.queryExecution().analyzed().toString()
    # Without broadcasts, the join of the two per-ZIP aggregates reuses their hash
    # partitioning on the ZIP: exactly one exchange per dedup and one per aggregate.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(study.zip_analysis(spark, folder))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 4


def test_workspace_uses_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = fresh_folder(spark, "x"), fresh_folder(spark, "x")
    assert a != b and a.startswith(root.rstrip("/"))
    df = checkpointed(spark.range(10))
    assert df.count() == 10
    assert "ExistingRDD" in _plan(df)  # read back from the checkpoint, lineage cut


def test_cluster_without_a_shared_folder_is_refused():
    # A stand-in session object: a cluster master with no checkpoint folder configured.
    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Conf:
        def get(self, key, default=None):
            return default

    class Session:
        sparkContext = Context()
        conf = Conf()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(Session())
