"""Tests for streaming jobs with out-of-order input, restarts between micro-batches, and batch replay."""

import random
from datetime import date, timedelta
from itertools import batched, product

import pytest

from annals.functions.dates import utc_midnight
from annals.streaming import details, grants, monitor, versions
from tests.brute_force import audits, basics, streams, syncs
from tests.helpers import assert_same_rows, task_metrics, write_rows

STREAMED_TABLES = {
    grants.stream_grant_versions: ["grant_records"],
    grants.stream_distinct_records: ["grant_records"],
    grants.stream_fetch_volume: ["grant_records"],
    grants.stream_call_totals: ["grant_records"],
    details.stream_quarantine_details: ["detail_responses"],
    details.stream_listing_detail_join: ["listing_records", "detail_responses"],
    monitor.stream_run_monitor: ["sync_runs"],
}


def remove_batch_commit(job_dir, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash after writing output but before committing."""
    assert (commit_dirs := list(job_dir.glob("**/checkpoint/commits")))
    for commit_dir, filename in product(
        commit_dirs, (f"{batch_id}", f".{batch_id}.crc")
    ):
        (commit_dir / filename).unlink()


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_result_is_independent_of_micro_batch_boundaries(spark, odd, tmp_path, job):
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    write_rows(data_dir / "extracts.parquet", "extracts", odd.extracts)
    for batch_id in range(3):
        for table in STREAMED_TABLES[job]:
            rows = getattr(odd, table)
            shuffled_rows = random.Random(table).sample(rows, len(rows))
            write_rows(
                data_dir / f"{table}.parquet" / f"{batch_id}.parquet",
                table,
                shuffled_rows[batch_id::3],
            )
        result_df = job(spark, str(data_dir), str(job_dir))
        if batch_id == 1:
            remove_batch_commit(job_dir, batch_id)
    assert_same_rows(result_df, getattr(streams, job.__name__)(odd))


def test_in_order_fetches_extend_current_versions(spark, odd, tmp_path):
    rows = sorted(odd.grant_records, key=lambda row: row.fetched_at)
    for batch_id, batch_rows in enumerate(batched(rows, len(rows) // 3 + 1)):
        write_rows(
            tmp_path / "grant_records.parquet" / f"{batch_id}.parquet",
            "grant_records",
            batch_rows,
        )
        result_df = grants.stream_grant_versions(
            spark, str(tmp_path), str(tmp_path / "job")
        )
    assert_same_rows(result_df, streams.stream_grant_versions(odd))


def test_streamed_extracts_are_applied_exactly_once(spark, odd, tmp_path):
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    write_rows(data_dir / "grant_records.parquet", "grant_records", odd.grant_records)
    extracts = sorted(odd.extracts, key=lambda extract: extract.run_ts)
    for batch_id, rows in enumerate([extracts[:20], extracts[20:70], extracts[70:]]):
        write_rows(
            data_dir / "extracts.parquet" / f"{batch_id}.parquet", "extracts", rows
        )
        result_df = grants.stream_extract_sync(spark, str(data_dir), str(job_dir))
        if batch_id == 1:
            remove_batch_commit(job_dir, batch_id)
    assert_same_rows(result_df, syncs.stream_extract_sync(odd))


def test_invalid_records_are_quarantined(spark, odd, tmp_path):
    grants.stream_grant_versions(spark, odd.folder, str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/records").where(
        "route = 'quarantined'"
    )
    invalid_rows = [
        row
        for row in odd.grant_records
        if not (audits.grant_key(row) and audits.grant_date(row))
    ]
    assert invalid_rows
    assert_same_rows(
        quarantined_df.select("record_id", "payload"),
        [(row.record_id, row.payload) for row in invalid_rows],
    )


def fetched(record_id, minute, grant_id, amount):
    day = date(2025, 1, 1)
    payload = f'{{"id":{grant_id},"fechaAlta":"{day}","importe":{amount}}}'
    return (
        record_id,
        0,
        utc_midnight(2025, 1, 1) + timedelta(minutes=minute),
        day,
        day,
        f"call {amount}",
        payload,
    )


@pytest.mark.parametrize(
    ("job", "batches"),
    [(grants.stream_grant_versions, 20), (grants.stream_call_totals, 5)],
)
def test_records_read_per_micro_batch_stay_bounded(
    spark, tmp_path, configured, job, batches
):
    rng, records_read = random.Random(1), []
    for batch_id in range(batches):
        # Each batch samples from the full range of keys and fetch timestamps.
        rows = [
            fetched(
                100 * batch_id + n,
                rng.randrange(99),
                rng.randrange(150),
                rng.randrange(2),
            )
            for n in range(40)
        ]
        write_rows(
            tmp_path / "grant_records.parquet" / f"{batch_id}.parquet",
            "grant_records",
            rows,
        )
        with configured({"spark.sql.shuffle.partitions": "2"}), task_metrics(
            spark, tmp_path / f"log{batch_id}"
        ) as tasks:
            result_df = job(spark, str(tmp_path), str(tmp_path / "job"))
        records_read.append(
            sum(task["Input Metrics"]["Records Read"] for task in tasks)
        )
    assert 0 < max(records_read) <= 1.2 * records_read[1]
    assert_same_rows(result_df, getattr(streams, job.__name__)(basics.Tables(tmp_path)))


def test_key_exceeding_state_fetch_limit_is_still_versioned(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_FETCHES", 10)
    rng = random.Random(2)
    for batch_id, grant_ids in enumerate(
        [[1] * 40 + [2] * 7 + [3], [1] * 2 + [2] * 7 + [3], [2, 3] * 3]
    ):
        rows = [
            fetched(100 * batch_id + n, rng.randrange(30), key, rng.randrange(2))
            for n, key in enumerate(grant_ids)
        ]
        write_rows(
            tmp_path / "grant_records.parquet" / f"{batch_id}.parquet",
            "grant_records",
            rows,
        )
        result_df = grants.stream_grant_versions(
            spark, str(tmp_path), str(tmp_path / "job")
        )
        assert_same_rows(
            result_df, streams.stream_grant_versions(basics.Tables(tmp_path))
        )


@pytest.mark.parametrize(
    "job", [grants.stream_grant_versions, grants.stream_call_totals]
)
def test_keys_sharing_a_state_entry_stay_isolated_across_arrow_batches(
    spark, tmp_path, configured, job
):
    rng = random.Random(3)
    grant_ids = [1, 2, 10, 11, 12, -1, '"11"', "null", "1.1", "[1]"]
    for batch_id in range(2):
        sampled_ids = rng.sample(grant_ids, 7)
        rows = [
            fetched(
                100 * batch_id + n,
                rng.randrange(30),
                rng.choice(sampled_ids),
                rng.randrange(3),
            )
            for n in range(60)
        ]
        write_rows(
            tmp_path / "grant_records.parquet" / f"{batch_id}.parquet",
            "grant_records",
            rows,
        )
        with configured(
            {
                "spark.sql.shuffle.partitions": "2",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
            }
        ):
            result_df = job(spark, str(tmp_path), str(tmp_path / "job"))
    assert_same_rows(result_df, getattr(streams, job.__name__)(basics.Tables(tmp_path)))
