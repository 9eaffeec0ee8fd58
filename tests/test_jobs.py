"""Compare jobs that produce exact results with their brute-force and SQL reference implementations."""

import inspect

import duckdb
import pytest

from annals.audits import extracts, histories
from annals.reports import hierarchies
from annals.schemas import SCHEMAS
from annals.streaming import details
from tests.brute_force import basics, syncs
from tests.helpers import assert_same_rows, rows_of, write_tables

PAYLOAD_NORMALIZERS = {
    "payload": lambda text: basics.canonical(basics.parse_json(text))
}
NORMALIZERS_BY_JOB = {
    "sync_state_aid_pages": PAYLOAD_NORMALIZERS,
    "sync_swept_catalogs": PAYLOAD_NORMALIZERS,
    "sync_plan_details": PAYLOAD_NORMALIZERS,
    "sync_grants_redacted": PAYLOAD_NORMALIZERS,
    "sync_minimis_typed": {"row_hash": bool},
    "write_run_log": {"occurred_at": lambda _: None, "error": bool},
}


def test_flattens_tree_deeper_than_recursion_limit(spark, tmp_path):
    depth, ts = 1100, basics.utc_midnight(2025, 1, 1)
    tree = "".join(f'{{"id":{n},"children":[' for n in range(depth)) + "]}" * depth
    extract = (1, "regiones", "full", ts, None, None, None)
    data_dir = write_tables(
        tmp_path, extracts=[extract], catalog_records=[(1, 1, ts, tree)]
    )
    nodes_df = hierarchies.flatten_catalog_trees(spark, data_dir).select(
        "node_id", "tree_depth", "descendants"
    )
    assert_same_rows(nodes_df, [(n, n, depth - 1 - n) for n in range(depth)])


def test_extract_validation_predicts_run_outcomes(spark, tables):
    results = {
        row.extract_id: row
        for row in extracts.validate_extracts(spark, tables.folder).collect()
    }
    for extract in tables.runs(
        *basics.FULL_LOAD_ENTITIES, *basics.INCREMENTAL_ENTITIES
    ):
        result = results.pop(extract.extract_id)
        counters = syncs.SyncSimulator(tables).run(extract)
        assert result.run_fails == (counters is None)
        assert result.run_fails or (result.usable, result.rejected) == (
            counters[0],
            counters[-1],
        )
    assert not results


def test_typed_row_hashes_match_iff_content_is_equal(spark, tables):
    contents = {row.record_id: row[3:] for row in tables.minimis_rows}
    rows = rows_of(extracts.typed_fingerprints(spark, tables.folder))
    pairs = {(contents[record_id], row_hash) for record_id, _, _, row_hash in rows}
    assert len(rows) == len(contents)
    assert (
        len(pairs)
        == len(set(contents.values()))
        == len({row_hash for _, row_hash in pairs})
    )
    assert all(
        key == basics.canonical([contents[record_id][0]]) for record_id, key, *_ in rows
    )
