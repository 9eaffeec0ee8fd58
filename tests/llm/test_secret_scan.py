"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
from dataclasses import replace

import pytest

from annals.llm import jobs
from annals.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    ScanLedger,
    Rule,
    scan_secrets,
)
from tests.helpers import assert_same_rows, rows_of, task_metrics
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_table_rows

# Maps each base rule kind to (pattern, capture group, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


@pytest.fixture
def ledger(spark, tmp_path):
    return ScanLedger(spark, str(tmp_path))


def reference_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def as_tuples(spans):
    return tuple(
        tuple(span.values()) if isinstance(span, dict) else span for span in spans
    )


def test_sample_documents_match_reference(spark, corpus_dir):
    expected = []
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.document_secrets(spark, corpus_dir), expected)


def test_edge_case_rows_match_reference(spark, ledger):
    rng = random.Random(1)
    parts = [
        "TOKEN",
        "api_key",
        "to\u212aen",
        "secret",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀é",
    ]
    parts += ["AKIA", "MADEUP12", "0f" * 8, "x"]
    rows = [(n, "".join(rng.choices(parts, k=60))) for n in range(100, 300)] + list(
        enumerate(EDGE_CASE_TEXTS)
    )
    rows += [
        (None, "token=secret = swallowed-by-the-match-before"),
        *[(20, "a" * 32)] * 3,
        (20, "a" * 31),
    ]
    rows.append((21, "😀 passwd=made-up-1 " * 5000))
    result_df = scan_secrets(
        documents(spark, rows, ["blob", "rules", "spans", "path"]), ledger, BASE_RULES
    )
    assert_same_rows(
        result_df.drop("blob"),
        [(doc_id, reference_spans(text)) for doc_id, text in rows],
        spans=as_tuples,
    )


def test_default_rules_detect_additional_secret_kinds(spark, ledger):
    texts = {
        "private_key": "-----BEGIN MADE UP PRIVATE KEY-----",
        "web_token": f"eyJ{'m' * 9}.eyJ{'u' * 9}.{'p' * 20}",
        "url_password": "://nobody:made-up@",
    }
    result_df = scan_secrets(
        documents(spark, enumerate(texts.values())), ledger, DEFAULT_RULES
    )
    expected = [
        (n, ((kind, 0, len(text)),)) for n, (kind, text) in enumerate(texts.items())
    ]
    assert_same_rows(result_df.drop("blob"), expected, spans=as_tuples)


def test_scans_only_new_blob_and_rule_version_pairs(spark, ledger):
    def scan(file_versions, rules):
        df = documents(
            spark, file_versions, schema="commit int, file string, text string"
        )
        findings = rows_of(
            scan_secrets(df, ledger, rules, path=["commit", "file"]).selectExpr(
                "file", "spans.kind"
            )
        )
        return (
            sorted(findings),
            ledger.entries().selectExpr("sum(size(rules))").first()[0],
        )

    pin_rule = Rule("pin", "[0-9]{4}")
    word_rule = Rule("word", "sesame")
    first_batch = [
        (1, "a", "pin 1234"),
        (1, "b", "sesame 123"),
        (2, "moved", "pin 1234"),
    ]
    expected = [("a", ["pin"]), ("b", []), ("moved", ["pin"])]
    assert (
        scan(first_batch, [pin_rule]) == scan(first_batch, [pin_rule]) == (expected, 2)
    )
    assert scan([(3, "copy", "pin 1234"), (3, "new", "0000")], [pin_rule]) == (
        [("copy", ["pin"]), ("new", ["pin"])],
        3,
    )
    assert scan(first_batch[1:2], [pin_rule, word_rule]) == ([("b", ["word"])], 4)
    assert scan(first_batch[1:2], [replace(pin_rule, pattern="[0-9]{3}")]) == (
        [("b", ["pin"])],
        5,
    )


def test_small_batch_does_not_shuffle_ledger(spark, ledger, tmp_path):
    def make_batch(first_id, last_id):
        return spark.range(first_id, last_id + 1).selectExpr(
            "id AS doc_id", "concat('token=made-up-', id) AS text"
        )

    scan_secrets(make_batch(1000, 4999), ledger)
    with task_metrics(spark, tmp_path / "log") as metrics:
        findings = rows_of(
            scan_secrets(make_batch(4998, 5001), ledger).selectExpr(
                "doc_id", "spans.end"
            )
        )
    assert sorted(findings) == [(doc_id, [18]) for doc_id in range(4998, 5002)]
    assert (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in metrics
        )
        < 100
    )


def test_empty_table(spark, ledger):
    assert scan_secrets(documents(spark, []), ledger).isEmpty()
