"""Tests for remote fetching and the related CLI commands, using a fake source."""

import time
from datetime import date
from itertools import pairwise

import pytest
from pyspark import TaskContext, cloudpickle

from annals.cli import main
from annals.entities import GRANTS
from annals.sources.remote import Response, RateLimitedUpstream
from tests import fake_source
from tests.brute_force import basics
from tests.helpers import write_tables

MONDAY = date(2025, 3, 3)

cloudpickle.register_pickle_by_value(fake_source)


def make_requests_df(spark, count):
    return spark.range(count).selectExpr(
        "string(id) AS endpoint", "map('a', 'b') AS params", "0 AS page_no"
    )


def test_all_workers_share_one_rate_limit(spark):
    upstream = RateLimitedUpstream(
        lambda *_: Response(repr(time.time())), workers=4, spacing=0.05
    )
    start_times = sorted(
        float(row.body) for row in upstream.ask(make_requests_df(spark, 40)).collect()
    )
    intervals = sorted(later - earlier for earlier, later in pairwise(start_times))
    assert start_times[-1] - start_times[0] >= 38 * upstream.spacing
    assert intervals[len(intervals) // 5] >= upstream.spacing / 2


def test_requests_are_retried_up_to_max_attempts(spark):
    attempt_counts = {}

    def flaky_fetch(endpoint, *_):
        attempt_counts[endpoint] = attempt_counts.get(endpoint, 0) + 1
        if attempt_counts[endpoint] <= int(endpoint):
            raise TimeoutError("slow")
        return Response(str(attempt_counts[endpoint]))

    responses = (
        RateLimitedUpstream(flaky_fetch, spacing=0, attempts=3, retry_wait=0)
        .ask(make_requests_df(spark, 4))
        .orderBy("endpoint")
        .collect()
    )
    assert [row.body or row.error for row in responses] == [
        "1",
        "2",
        "3",
        "TimeoutError: slow",
    ]
    assert [row.retries for row in responses] == [0, 1, 2, 3]


def test_concurrent_requests_maintain_throughput_with_slow_responses(spark):
    def slow_fetch(*_):
        start_time = time.time()
        time.sleep(0.9)
        return Response(repr(start_time))

    start_times = sorted(
        float(row.body)
        for row in RateLimitedUpstream(slow_fetch)
        .ask(make_requests_df(spark, 48))
        .collect()
    )
    assert 9.5 / 2 <= 47 / (start_times[-1] - start_times[0]) <= 9.6
    assert all(
        later - earlier >= 0.9
        for earlier, later in zip(start_times, start_times[8:], strict=False)
    )


def test_task_retry_refetches_only_its_partition_of_one_request_batch(spark, tmp_path):
    def fetch_with_task_failure(endpoint, *_):
        with open(tmp_path / "asked", "a") as request_log:
            print(endpoint, file=request_log)
        if endpoint == "77" and TaskContext.get().attemptNumber() == 0:
            raise SystemExit("executor lost")
        return Response(endpoint)

    responses_df = RateLimitedUpstream(
        fetch_with_task_failure, spacing=0, slice_requests=40
    ).ask(make_requests_df(spark, 200))
    assert sorted(int(row.body) for row in responses_df.collect()) == list(range(200))
    assert 200 < len((tmp_path / "asked").read_text().split()) < 240


def test_sync_command_fetches_and_merges_records(spark, target, tmp_path, capsys):
    sync_args = ["sync", GRANTS.name, "--target", target.location]
    fetcher_args = ["--fetcher", "tests.fake_source:fetch"]
    assert (
        main(
            [
                *sync_args,
                *fetcher_args,
                "--since",
                "2024-02-28",
                "--until",
                "2024-03-01",
            ]
        )
        == 0
    )
    assert "backfill success: fetched=3 inserted=3" in capsys.readouterr().out
    assert (
        main(
            [
                *sync_args,
                *fetcher_args,
                "--since",
                "2024-03-01",
                "--until",
                "2024-03-02",
            ]
        )
        == 0
    )
    assert "fetched=2 inserted=1 updated=0 touched=1" in capsys.readouterr().out
    assert (
        main(
            [
                *sync_args,
                "--landing",
                write_tables(tmp_path / "landing"),
                "--window",
                "daily",
            ]
        )
        == 1
    )
    assert "not done" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["nothing"],
        [GRANTS.name],
        [GRANTS.name, "--window", "daily", "--since", "2024-01-01"],
        ["sectores", "--since", "x"],
    ],
)
def test_invalid_arguments_exit_without_starting_a_run(
    spark, target, tmp_path, arguments
):
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "sync",
                *arguments,
                "--landing",
                str(tmp_path),
                "--target",
                target.location,
            ]
        )
    assert exc_info.value.code == 2 and target.log.events().isEmpty()


def test_list_command(capsys):
    assert main(["list", "--kind", "dated"]) == 0
    assert capsys.readouterr().out.split() == list(basics.INCREMENTAL_ENTITIES)
