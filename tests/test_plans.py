"""Tests for physical plan properties that jobs need to scale to large and skewed tables."""

import re
from collections import Counter

import pytest

from annals.audits import extracts, histories, previews
from annals.entities import GRANTS, SMALL_AID, STATE_AID
from annals.operators.groups import aggregate_by_keys
from annals.operators.joins import lookup_join
from annals.operators.versions import change_events, current_fields, get_current_rows
from annals.plans.batch import Batch
from annals.plans.entity_syncs import bootstrap_history
from annals.plans.merge import prepare_merge
from annals.reports import beneficiaries, sketches, time_travel, views
from annals.session import materialize
from annals.sources.pages import explode_pages
from annals.sources.tables import LandingZone, read_table
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    get_physical_plan,
    rows_of,
    get_shuffled_columns,
    written_frames,
)


def capture_job_dataframes(job, *args):
    """Run a job and return the intermediate DataFrames it writes, followed by its result."""
    with written_frames() as written_dfs:
        result_df = job(*args)
    return [*written_dfs, result_df]


def get_python_udf_inputs(plan):
    return re.findall(r"EvalPython \[\w+\((\w+)#", plan)


@pytest.fixture(autouse=True)
def whole_plans(configured, as_if_large):
    with configured({"spark.sql.maxMetadataStringLength": 2000}):
        yield


def get_staging_plan(spark, data_dir, entity):
    landing = LandingZone(spark, data_dir)
    return get_physical_plan(
        entity.source.stage(
            lambda name: landing.rows(name, landing.runs(entity.name)[:2]), entity.rules
        )
    )


def test_staging_pushes_down_extract_filter_and_does_not_shuffle(spark, sample):
    plan = get_staging_plan(spark, sample.folder, GRANTS)
    assert "PushedFilters: [In(extract_id" in plan
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_staging_typed_rows_uses_no_python_udfs(spark, sample):
    assert "Python" not in get_staging_plan(spark, sample.folder, SMALL_AID)


@pytest.mark.parametrize(
    ("job", "branches"),
    [
        (extracts.canonical_fingerprints, 3),
        (extracts.dedupe_batch, 1),
        (
            lambda spark, data_dir: explode_pages(
                read_table(spark, data_dir, "aid_pages"), STATE_AID.rules
            ),
            1,
        ),
        (time_travel.field_changes, 1),
    ],
)
def test_python_udf_is_evaluated_once_per_branch(spark, sample, job, branches):
    assert get_physical_plan(job(spark, sample.folder)).count("EvalPython") == branches


@pytest.mark.parametrize(
    "job", [views.current_grants_typed, beneficiaries.top_beneficiaries]
)
def test_payloads_are_parsed_once_in_jvm_and_partially_aggregated_before_shuffle(
    spark, sample, job
):
    plan = get_physical_plan(capture_job_dataframes(job, spark, sample.folder)[0])
    assert plan.count("from_json(StructField(all") == 1 and get_python_udf_inputs(
        plan
    ) == ["_rejected"]
    assert re.search(r"Aggregate\(key=\[natural_key.*partial_max", plan)


def test_key_extraction_without_hashing_uses_python_udfs_only_as_fallback(
    spark, sample
):
    assert get_python_udf_inputs(
        get_physical_plan(extracts.boundary_audit(spark, sample.folder))
    ) == ["_other", "_rejected"]


@pytest.mark.parametrize(
    "job",
    [
        beneficiaries.top_beneficiaries,
        previews.classify_batch_changes,
        time_travel.change_feed,
    ],
)
def test_reports_do_not_shuffle_payloads(spark, sample, job):
    shuffled_columns = get_shuffled_columns(
        capture_job_dataframes(job, spark, sample.folder)[0]
    )
    assert "valid_from" in shuffled_columns and "payload" not in shuffled_columns


@pytest.mark.parametrize("unique", [True, False])
def test_current_target_rows_are_ranked_only_if_duplicate_keys_are_possible(
    spark, odd, target, unique
):
    history_df = read_table(spark, odd.folder, "grant_history")
    history = target.history(GRANTS.name)
    history.replace(get_current_rows(history_df) if unique else history_df)
    history.tidy()
    *_, grants_df = job_dfs = capture_job_dataframes(
        views.current_grants_typed, spark, target.location
    )
    assert all("Exchange" not in get_physical_plan(df) for df in job_dfs) == unique
    assert_same_rows(grants_df, rows_of(views.current_grants_typed(spark, odd.folder)))


@pytest.mark.parametrize("operator", [current_fields, change_events])
def test_payloads_are_rescanned_only_for_ties_between_distinct_rows(
    spark, odd, configured, operator
):
    history_df = read_table(spark, odd.folder, "grant_history")
    current_df = materialize(get_current_rows(history_df), "untied")
    ranked_df, result_df = capture_job_dataframes(
        operator, materialize(current_df.union(current_df), "copies")
    )
    assert get_physical_plan(ranked_df).count("FileScan") == 1 and not re.search(
        "payload|Join", get_physical_plan(result_df)
    )

    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ranked_df, result_df = capture_job_dataframes(operator, history_df)
        assert "payload" in get_physical_plan(
            result_df
        ) and "Broadcast" not in get_physical_plan(ranked_df) + get_physical_plan(
            result_df
        )
    distinct_row_counts = Counter(
        (row.natural_key, row.valid_from) for row in set(odd.grant_history)
    )
    tied_keys = {
        key for (key,) in rows_of(ranked_df.where("_tied").select("natural_key"))
    }
    assert tied_keys and tied_keys <= {
        key for (key, _), count in distinct_row_counts.items() if count > 1
    }


@pytest.mark.parametrize(
    "job", [views.current_call_attributes, time_travel.grant_call_timeline]
)
def test_reports_use_no_python_udfs_when_target_has_no_edge_case_records(
    spark, sample, target, job
):
    for entity, table_name in histories.HISTORY_TABLES.items():
        bootstrap_history(target, entity, read_table(spark, sample.folder, table_name))
    assert any(len(row.payload) > 1000 for row in sample.call_history)
    *_, result_df = job_dfs = capture_job_dataframes(job, spark, target.location)
    assert not any("Python" in get_physical_plan(df) for df in job_dfs)
    assert_same_rows(result_df, rows_of(job(spark, sample.folder)))


def test_bootstrapped_history_is_classified_with_one_outer_join_and_no_payload(
    spark, sample, target
):
    landing = LandingZone(spark, sample.folder)
    history = target.history(GRANTS.name)
    bootstrap_history(target, GRANTS, landing.table("grant_history"))
    weekly_runs = [
        run for run in landing.runs(GRANTS.name) if run.run_type == "weekly"
    ][:1]
    with Batch.landed(
        landing, GRANTS, weekly_runs
    ) as batch, written_frames() as written_dfs:
        assert prepare_merge(history, batch).rows_per_key > 1
    classification_plan = get_physical_plan(written_dfs[1])
    assert (
        classification_plan.count("Outer") == 1 and "payload" not in classification_plan
    )


def test_date_filters_and_projections_are_pushed_down(spark, sample):
    plan = get_physical_plan(views.lookback_slices(spark, sample.folder))
    assert "GreaterThanOrEqual(reg_date,2020-01-01)" in plan and "payload" not in plan
    assert "LessThanOrEqual(valid_from" in get_physical_plan(
        time_travel.snapshot_as_of(spark, sample.folder)
    )


@pytest.mark.parametrize(
    "job",
    [
        previews.dry_run_diff_stats,
        previews.reconcile_counts,
        histories.version_lineage,
        time_travel.grants_with_call_version,
        time_travel.grant_call_timeline,
        beneficiaries.grants_during_ban,
        sketches.approx_extract_overlap,
    ],
)
def test_range_conditions_become_equi_joins(spark, sample, job):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(job(spark, sample.folder)),
    )


def test_lookup_join_splits_skewed_partitions(spark, configured):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "sha1(string(id)) AS v"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(skew_join_conf):
        assert "skew=true" in get_final_plan(
            lookup_join(
                skewed_df, aggregate_by_keys(skewed_df, ["key"], n="count(*)"), ["key"]
            )
        )
