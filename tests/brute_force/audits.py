"""Reference implementations of the extract, history and run log audits."""

import statistics
from collections import Counter
from datetime import date, timedelta

from tests.brute_force import basics as b
from tests.brute_force.syncs import get_latest_pages, listed_key

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "float",
}


def grant_key(row):
    return b.build_natural_key(b.parse_json(row.payload), "id")


def grant_hash(row):
    return b.hash_record(b.parse_json(row.payload))


def grant_date(row):
    return b.as_date(b.parse_json_fields(row.payload).get("fechaAlta"))


def histories(t):
    return {b.GRANTS: t.grant_history, b.CALLS: t.call_history}.items()


def canonical_fingerprints(t):
    for table in ("listing_records", "catalog_records", "detail_responses"):
        for row in getattr(t, table):
            value = b.parse_json(row[-1])
            yield table, row[0], (
                None if value is None else b.canonical(value)
            ), b.hash_record(value)


def stage_and_validate(t):
    def get_error(row):
        checks = {
            "not_object": grant_hash,
            "missing_key": grant_key,
            "bad_date": grant_date,
        }
        return next(
            (name for name, parse in checks.items() if parse(row) is None), None
        )

    failed_ids = {row.extract_id for row in t.grant_records if get_error(row)}
    for r in set(t.grant_records):
        yield r.record_id, r.extract_id, grant_key(r), grant_hash(r), grant_date(
            r
        ), get_error(r), r.extract_id in failed_ids


def dedupe_batch(t):
    for key, rows in b.group_by(
        filter(grant_key, t.grant_records), lambda r: (r.extract_id, grant_key(r))
    ).items():
        n_variants = len(set(map(grant_hash, rows)))
        latest = max(rows, key=lambda row: row.record_id)
        yield *key, len(rows), n_variants, n_variants > 1, latest.record_id, grant_hash(
            latest
        )


def scan_all_pages(t):
    for p in get_latest_pages(t.aid_pages):
        for position, value in enumerate(b.parse_json(p.body, list) or []):
            fields = (
                b.build_natural_key(value, "idConcesion"),
                b.hash_record(value),
                b.as_date(b.as_object(value).get("fechaAlta")),
            )
            yield p.page_id, position, p.extract_id, p.request_id, p.page_no, *fields


def page_completeness(t):
    for request, attempts in b.group_by(
        t.aid_pages, lambda page: (page.extract_id, page.request_id)
    ).items():
        pages = get_latest_pages(attempts)
        n_expected = max(
            (page.total_pages for page in pages if page.total_pages is not None),
            default=0,
        )
        n_missing = len(set(range(n_expected)) - {page.page_no for page in pages})
        bodies = [b.parse_json(page.body, list) for page in pages]
        n_malformed = bodies.count(None)
        n_records = sum(len(body or []) for body in bodies)
        yield *request, len(
            attempts
        ), n_expected, n_missing, n_malformed, n_records, not n_missing and not n_malformed


def boundary_audit(t):
    for extract_id, rows in b.group_by(
        t.grant_records, lambda row: row.extract_id
    ).items():
        requests = sorted(
            b.group_by(rows, lambda row: (row.date_from, row.date_to)).items()
        )
        for ((start, end), records), next_request in zip(
            requests, [*requests[1:], None], strict=True
        ):
            keys = set(map(grant_key, records)) - {None}
            out_of_range = keys & {
                grant_key(row)
                for row in records
                if grant_date(row) and not start <= grant_date(row) < end
            }
            overlap = next_request and len(keys & set(map(grant_key, next_request[1])))
            yield extract_id, start, end, len(keys), len(
                out_of_range
            ), overlap, next_request and (next_request[0][0] - end).days


def detail_coverage(t):
    for extract in t.runs(b.CALLS, *b.PLANS):
        listed = {
            listed_key(extract.entity, row.payload)
            for row in t.of("listing_records", extract)
        } - {None}
        responses = b.group_by(
            t.of("detail_responses", extract), lambda response: response.request_key
        )
        for key in listed | set(responses):
            bodies = [response.body for response in responses[key]]
            outcomes = {
                "unlisted": key not in listed,
                "unanswered": not bodies,
                "ok": any(b.parse_json(body) is not None for body in bodies),
                "malformed": any(body is not None for body in bodies),
                "not_found": True,
            }
            yield extract.extract_id, key, extract.entity, len(bodies), next(
                filter(outcomes.get, outcomes)
            )


def listing_detail_mismatch(t):
    for extract in t.runs(b.CALLS):
        listings = {
            listed_key(b.CALLS, row.payload): b.parse_json(row.payload)
            for row in t.of("listing_records", extract)
        }
        responses = [
            (row.request_key, b.parse_json(row.body))
            for row in t.of("detail_responses", extract)
        ]
        details = {code: value for code, value in responses if value is not None}
        for code in listings.keys() & details.keys():
            for name in (
                "id",
                "mrr",
                "descripcion",
                "fechaRecepcion",
                "nivel1",
                "nivel2",
                "nivel3",
            ):
                detail = (
                    b.as_object(details[code].get("organo"))
                    if name.startswith("nivel")
                    else details[code]
                )
                values = [
                    None if obj.get(name) is None else b.canonical(obj[name])
                    for obj in (listings[code], detail)
                ]
                if values[0] != values[1]:
                    yield extract.extract_id, code, name, *values


def schema_drift(t):
    extracts = {extract.extract_id: extract for extract in t.extracts}
    for table in (
        "grant_records",
        "listing_records",
        "catalog_records",
        "detail_responses",
    ):
        records = [
            (extracts.get(row.extract_id), b.parse_json(row[-1]))
            for row in getattr(t, table)
        ]
        records = [
            (extract, value)
            for extract, value in records
            if extract and value is not None
        ]
        totals = Counter(extract.entity for extract, _ in records)
        occurrences = [
            (e.entity, k, JSON_TYPES.get(type(v), "null"), e.run_ts)
            for e, value in records
            for k, v in value.items()
        ]
        for field, group in b.group_by(
            occurrences, lambda occurrence: occurrence[:3]
        ).items():
            yield table, *field, len(group), len(group) / totals[field[0]], min(group)[
                3
            ], max(group)[3]


def classify_extract_changes(t, extract):
    stored = {row.natural_key: row for row in b.current(t.grant_history)}
    batch = {
        grant_key(row): grant_hash(row)
        for row in t.of("grant_records", extract)
        if grant_key(row)
    }
    scope = {
        key
        for key, row in stored.items()
        if b.within(row.reg_date, extract.window_start, extract.window_end)
    }
    changes = [
        (key, "soft_deleted", stored[key].row_hash, None)
        for key in scope - batch.keys()
    ]
    for key, new_hash in batch.items():
        old_hash = stored[key].row_hash if key in stored else None
        changes.append(
            (
                key,
                {None: "inserted", new_hash: "touched"}.get(old_hash, "updated"),
                old_hash,
                new_hash,
            )
        )
    return changes, len(scope)


def classify_batch_changes(t):
    return [
        change
        for extract in t.latest_whole(b.GRANTS)
        for change in classify_extract_changes(t, extract)[0]
    ]


def dry_run_diff_stats(t):
    for extract in t.runs(b.GRANTS):
        changes, n_in_scope = classify_extract_changes(t, extract)
        n = Counter(change_type for _, change_type, *_ in changes) + Counter(
            bool(grant_key(r)) for r in t.of("grant_records", extract)
        )
        counts = (
            n[True],
            n[False],
            n["inserted"],
            n["updated"],
            n["touched"],
            n_in_scope,
            n["soft_deleted"],
        )
        yield extract.extract_id, *counts, (
            n["soft_deleted"] / n_in_scope if n_in_scope else None
        )


def reconcile_counts(t):
    for e in t.runs(b.GRANTS):
        if e.fetch_error is not None or None in (e.window_start, e.window_end):
            continue
        source = [
            (grant_key(row), grant_date(row))
            for row in t.of("grant_records", e)
            if grant_key(row)
        ]
        target = [
            (row.natural_key, row.reg_date) for row in t.grant_history if row.is_current
        ]
        for offset in range(0, (e.window_end - e.window_start).days + 1, 28):
            start = e.window_start + timedelta(offset)
            end = min(start + timedelta(27), e.window_end)
            n_source, n_target = (
                len({k for k, day in rows if b.within(day, start, end)})
                for rows in (source, target)
            )
            yield e.extract_id, start, end, n_source, n_target, n_source - n_target


def find_duplicate_current(t):
    for entity, history in histories(t):
        for key, rows in b.group_by(
            (row for row in history if row.is_current), lambda row: row.natural_key
        ).items():
            if len(rows) > 1:
                yield entity, key, len(rows), len(set(rows)), len(
                    {row.row_hash for row in rows}
                ), len(set(rows)) == 1


def history_audit(t):
    for entity, history in histories(t):
        key_field, date_field = (
            ("id", "fechaAlta")
            if entity == b.GRANTS
            else ("codigoConvocatoria", "fechaRecepcion")
        )
        for versions in b.group_versions_by_key(history):
            for i, row in enumerate(versions):
                checks = {
                    "overlap": any(
                        prev.valid_to is None or prev.valid_to > row.valid_from
                        for prev in versions[:i]
                    ),
                    "empty_span": row.valid_to is not None
                    and row.valid_to <= row.valid_from,
                    "wrong_flag": row.is_current != (row.valid_to is None),
                    "stale_hash": row.row_hash
                    != b.hash_record(b.parse_json(row.payload)),
                    "wrong_key": row.natural_key
                    != b.build_natural_key(b.parse_json(row.payload), key_field),
                    "wrong_reg_date": row.reg_date
                    != b.as_date(b.parse_json_fields(row.payload).get(date_field)),
                }
                yield from (
                    (entity, row.natural_key, i + 1, c, row.valid_from)
                    for c in filter(checks.get, checks)
                )


def freshness_and_retention(t):
    for month, rows in b.group_by(
        b.current(t.grant_history), lambda r: r.reg_date and r.reg_date.replace(day=1)
    ).items():
        award_dates = [
            b.as_date(b.parse_json_fields(row.payload).get("fechaConcesion"))
            for row in rows
        ]
        yield (
            month,
            len(rows),
            min(row.synced_at for row in rows),
            sum(row.synced_at < b.utc_midnight(2025, 3, 30) for row in rows),
            sum(b.within(row.reg_date, date.min, date(2024, 4, 28)) for row in rows),
            sum(b.within(day, date.min, date(2020, 12, 31)) for day in award_dates),
        )


def events(history):
    for versions in b.group_versions_by_key(history):
        for i, row in enumerate(versions):
            prev_end = versions[i - 1].valid_to
            change_type = (
                "insert"
                if not i
                else "reinsert" if prev_end and prev_end < row.valid_from else "update"
            )
            yield row, i + 1, change_type, row.valid_from
            if row.valid_to and (
                row is versions[-1] or versions[i + 1].valid_from > row.valid_to
            ):
                yield row, i + 1, "delete", row.valid_to


def change_lag_profile(t):
    initial_load_date = min(
        (row.valid_from.date() for row in t.grant_history), default=None
    )
    lags = []
    for row, _, change_type, ts in events(t.grant_history):
        if change_type != "insert" or ts.date() != initial_load_date:
            lag = row.reg_date and (ts.date() - row.reg_date).days
            windows = (
                ["unknown"]
                if lag is None
                else [name for name, days in b.WINDOW_DAYS.items() if lag <= days]
            )
            lags.append((change_type, [*windows, "backfill"][0], lag))
    for (change_type, window), group in b.group_by(
        lags, lambda event: event[:2]
    ).items():
        mean_lag = (
            None if window == "unknown" else statistics.fmean(lag for *_, lag in group)
        )
        yield change_type, window, len(group), mean_lag, len(group) / sum(
            event[0] == change_type for event in lags
        )


def version_lineage(t):
    for table, history in histories(t):
        log = {event for event in t.sync_runs if event.table_name == table}
        starts = [
            (event.occurred_at, event.run_id)
            for event in log
            if event.event == "started"
        ]
        opened, closed = (
            Counter(
                max((s for s in starts if s[0] <= ts), default=(None, None))[1]
                for ts in timestamps
                if ts
            )
            for timestamps in (
                [row.valid_from for row in set(history)],
                [row.valid_to for row in set(history)],
            )
        )
        succeeded = {event.run_id for event in log if event.event == "success"}
        runs = [
            (event.run_id, event.run_type) for event in log if event.event == "started"
        ]
        for run_id, run_type in runs + [(None, None)] * bool(
            opened[None] + closed[None]
        ):
            yield table, run_id, run_type, run_id in succeeded, opened[run_id], closed[
                run_id
            ]


def run_status(t):
    event_types = ["started", "failed", "success"]
    runs = b.group_by(
        (e for e in t.sync_runs if e.event in event_types),
        lambda e: (e.table_name, e.run_id),
    )
    latest = {
        run: max(log, key=lambda e: (e.occurred_at, event_types.index(e.event)))
        for run, log in runs.items()
    }
    successes = b.group_by(
        (e for e in latest.values() if e.event == "success"),
        lambda e: (e.table_name, e.run_type),
    )
    for run, e in latest.items():
        start = next(
            (event.occurred_at for event in runs[run] if event.event == "started"), None
        )
        end = None if e.event == "started" else e.occurred_at
        is_done = any(
            success.run_id >= e.run_id
            for success in successes[e.table_name, e.run_type]
        )
        seconds = start and end and (end - start).total_seconds()
        yield *run, e.run_type, (
            e.event if end else "unfinished"
        ), start, end, seconds, e.error, not is_done


def last_success_state(t):
    for table, log in b.group_by(
        (e for e in t.sync_runs if e.event == "success"), lambda e: e.table_name
    ).items():
        yield table, *max((event.occurred_at, event.run_id) for event in log)


def last_run_event(t):
    for table, log in b.group_by(t.sync_runs, lambda event: event.table_name).items():
        run_id, _, *rest = max(
            log, key=lambda e: (e.run_id, e.occurred_at, e.event != "started", e.event)
        )
        yield table, run_id, *rest


def recent_errors(t):
    run_types = {
        (e.table_name, e.run_id): e.run_type
        for e in t.sync_runs
        if e.event == "started"
    }
    for table, errors in b.group_by(
        t.sync_errors, lambda error: error.table_name
    ).items():
        for rank, e in enumerate(sorted(errors, reverse=True), 1):
            same_context = [other for other in errors if other.context == e.context]
            stats = len({other.run_id for other in same_context}), min(
                other.occurred_at for other in same_context
            )
            yield e.error_id, table, rank, e.run_id, run_types.get(
                (table, e.run_id)
            ), e.context, e.content, *stats


def missed_scheduled_runs(t):
    covered_by = {
        "full": ["full"],
        "annual": ["annual"],
        "monthly": ["monthly", "annual"],
    }
    covered_by["weekly"] = ["weekly", "monthly", "annual"]
    days = [event.occurred_at.toordinal() for event in t.sync_runs]
    for table, log in b.group_by(t.sync_runs, lambda event: event.table_name).items():
        for day in map(date.fromordinal, range(min(days) + 1, max(days) + 1)):
            run_type = (
                b.get_scheduled_window(day)
                if table in b.INCREMENTAL_ENTITIES
                else "full"
            )
            success_times = [
                e.occurred_at
                for e in log
                if e.event == "success" and e.run_type in covered_by[run_type]
            ]
            next_success = min(
                (ts for ts in success_times if ts.date() >= day), default=None
            )
            if not next_success or next_success.date() != day:
                yield table, day, run_type, next_success


def detect_abnormal_runs(t):
    successes = {
        event
        for event in t.sync_runs
        if event.event == "success" and event.rows_fetched is not None
    }
    for series in b.group_by(
        sorted(successes), lambda event: (event.table_name, event.run_type)
    ).values():
        for i, e in list(enumerate(series))[3:]:
            baseline = float(
                statistics.median(event.rows_fetched for event in series[:i][-14:])
            )
            if not baseline / 2 <= e.rows_fetched <= baseline * 2:
                direction = "low" if e.rows_fetched < baseline / 2 else "high"
                yield e.table_name, e.run_id, e.run_type, e.rows_fetched, e.rows_soft_deleted, baseline, direction
