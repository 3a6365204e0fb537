"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from eventquay.catalog import jobs
from eventquay.operators.screening import get_accepted_events
from eventquay.operators.upsert import with_arrival
from eventquay.sources.datasets import STORED_EVENTS, WIRE_EVENTS
from eventquay.sources.event_table import EventTable
from eventquay.storage import workspace
from tests.support.builders import make_df, sent


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def job_plan(spark, sample_dir, plan_of):
    return lambda name: plan_of(jobs()[name](spark, sample_dir))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("normalize_events", 0),
        ("validate_events", 0),
        ("session_summary", 1),
        ("category_summary", 1),
        ("dedup_latest_arrival", 2),
        ("double_fired_events", 1),
        ("reconcile_source_sink", 2),
    ],
)
def test_jobs_have_expected_shuffle_count(job_plan, name, expected):
    plan = job_plan(name)
    assert count_shuffles(plan) == expected
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "pattern"),
    [
        ("validate_events", r"PushedFilters: .*IsNotNull\(event_id\).*In\(event_type"),
        (
            "session_summary",
            r"struct<event_type:string,timestamp:timestamp,session_id:string>",
        ),
        ("top_products_per_category", r"WindowGroupLimit .*Partial"),
        ("reconcile_source_sink", r"partial_max_by"),
    ],
)
def test_plans_use_pushdown_column_pruning_and_partial_aggregation(
    job_plan, name, pattern
):
    assert re.search(pattern, job_plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "dedup_latest_arrival",
        "event_version_history",
        "sessionize_by_inactivity",
        "product_price_history",
    ],
)
def test_hot_keys_add_no_extra_scan_or_parse(
    spark, hostile_dir, plan_of, monkeypatch, name
):
    plans, write_parquet = [], DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        plans.append(plan_of(writer._df))
        write_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    result = jobs()[name](spark, hostile_dir)
    combined_plans = "".join(plans) + plan_of(result)
    assert combined_plans.count(hostile_dir) == 1
    assert combined_plans.count("from_json(") <= 1


def test_validation_parses_each_record_once(spark, sample_dir, plan_of):
    plan = plan_of(get_accepted_events(WIRE_EVENTS.read(spark, sample_dir)))
    assert plan.count("from_json(") == plan.count(" as timestamp)") == 1


def test_small_upserts_are_merged_without_shuffling_the_table(
    spark, sample_dir, tmp_path, plan_of
):
    table = EventTable(spark, str(tmp_path)).create(STORED_EVENTS.path(sample_dir))
    table.upsert(
        get_accepted_events(with_arrival(make_df(spark, [sent("a")], WIRE_EVENTS)))
    )
    assert count_shuffles(plan_of(table.read())) == 0


def test_materialize_writes_under_configured_workspace_root(spark):
    root = workspace.get_shared_root(spark).removeprefix("file:")
    files = workspace.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(root in file for file in files)
