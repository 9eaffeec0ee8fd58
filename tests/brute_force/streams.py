"""Expected output of each streaming job after all input has been processed."""

from datetime import timedelta
from itertools import groupby

from tests.brute_force import basics as b
from tests.brute_force.audits import grant_date, grant_hash, grant_key
from tests.brute_force.reports import grant
from tests.brute_force.syncs import listed_key


def sort_by_fetch_time(rows):
    return sorted(set(rows), key=lambda row: (row.fetched_at, row[0]))


def stream_grant_versions(tables):
    valid_rows = [
        row
        for row in sort_by_fetch_time(tables.grant_records)
        if grant_key(row) and grant_date(row)
    ]
    for key, rows in b.group_by(valid_rows, grant_key).items():
        versions = [list(version_rows) for _, version_rows in groupby(rows, grant_hash)]
        for version_rows, next_version_rows in zip(
            versions, [*versions[1:], None], strict=True
        ):
            validity_interval = (
                version_rows[0].fetched_at,
                next_version_rows and next_version_rows[0].fetched_at,
            )
            yield (
                key,
                version_rows[0].record_id,
                grant_hash(version_rows[0]),
                *validity_interval,
                not next_version_rows,
                version_rows[-1].fetched_at,
                grant_date(version_rows[0]),
            )


def stream_distinct_records(tables):
    return {
        (grant_key(r), grant_hash(r), grant_date(r), grant(r).amount)
        for r in tables.grant_records
        if grant_key(r)
    }


def stream_fetch_volume(tables):
    def get_window_key(row):
        return row.extract_id, row.fetched_at.replace(
            minute=row.fetched_at.minute // 5 * 5, second=0, microsecond=0
        )

    for key, rows in b.group_by(set(tables.grant_records), get_window_key).items():
        payload_bytes = sum(len(row.payload.encode()) for row in rows)
        malformed_count = sum(not grant_hash(row) for row in rows)
        yield *key, len(rows), payload_bytes, malformed_count, max(
            row.date_from for row in rows
        )


def stream_call_totals(tables):
    latest = {
        grant_key(row): row
        for row in sort_by_fetch_time(tables.grant_records)
        if grant_key(row)
    }
    for code, rows in b.group_by(latest.values(), lambda row: row.call_code).items():
        yield code, len(rows), b.sum_amounts(grant(row).amount for row in rows)


def stream_quarantine_details(tables):
    entities = {extract.extract_id: extract.entity for extract in tables.extracts}
    for response in tables.detail_responses:
        if response.body is not None:
            row_hash = b.hash_record(b.parse_json(response.body))
            outcome = (
                ("accepted", row_hash, None)
                if row_hash
                else ("quarantined", None, response.body[:200])
            )
            yield response.response_id, entities.get(
                response.extract_id
            ), response.request_key, *outcome


def stream_listing_detail_join(tables):
    for extract in tables.runs(b.CALLS):
        valid_responses = [
            r
            for r in sort_by_fetch_time(tables.of("detail_responses", extract))
            if b.parse_json(r.body) is not None
        ]
        responses_by_key = b.group_by(
            valid_responses, lambda response: response.request_key
        )
        for row in tables.of("listing_records", extract):
            code = listed_key(b.CALLS, row.payload)
            matches = [
                (
                    r.response_id,
                    r.fetched_at,
                    b.as_money(b.parse_json(r.body).get("presupuestoTotal")),
                )
                for r in responses_by_key[code]
                if row.fetched_at <= r.fetched_at <= row.fetched_at + timedelta(hours=6)
            ]
            if code is not None:
                yield row.record_id, row.extract_id, code, row.fetched_at, *[
                    *matches,
                    (None, None, None),
                ][0]


def stream_run_monitor(tables):
    max_event_time = max(
        (event.occurred_at for event in tables.sync_runs), default=None
    )
    for run_key, events in b.group_by(
        tables.sync_runs, lambda event: (event.table_name, event.run_id)
    ).items():
        started, success, failed = map(
            {event.event: event for event in events}.get,
            ("started", "success", "failed"),
        )
        deadline = started and started.occurred_at + timedelta(hours=6)
        if failed:
            yield *run_key, "failed", started and started.occurred_at, failed.occurred_at, failed.error
        elif (
            started
            and max_event_time > deadline
            and not (success and success.occurred_at <= deadline)
        ):
            yield *run_key, "timed_out", started.occurred_at, deadline, None
