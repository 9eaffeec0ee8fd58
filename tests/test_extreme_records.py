"""Tests for valid JSON records that exceed standard parser limits, and malformed variants. All data is synthetic."""

import hashlib
import json
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from annals.functions import extreme_json, fields
from annals.functions.canonical import to_canonical_json, to_compact_json, decode
from annals.functions.dates import utc_midnight
from annals.functions.fingerprints import (
    RecordRules,
    fingerprint,
    natural_key_from_value,
)
from annals.operators.versions import union_with_label
from annals.plans.frames import sync_frame
from annals.runs import Run
from annals.schemas import SCHEMAS
from annals.session import create_small_df
from annals.sinks.history import HistoryTable
from annals.sinks.table import Table
from tests.brute_force import basics
from tests.helpers import assert_same_rows, get_physical_plan, rows_of

# Each value is already canonical JSON.
EXTREME_JSON_TEXTS = [
    "[" * 1001 + "]" * 1001,
    "[0," * 30_000 + "1" + "]" * 30_000,
    '{"a":' * 30_000 + "null" + "}" * 30_000,
    "7" * 1001,
    "-" + "7" * 5000,
    '{"' + "n" * 50_001 + '":1}',
]

JSON_TOKENS = [*"[]{},: ", '"a"', '"a":', '"b\\n":', '"\\x"', '"\n"']
JSON_TOKENS += ["1", "-0", "01", "1.50", "1e3", "1.", "null", "true", "NaN"]

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
)


@given(JSON_VALUES, st.sampled_from([None, 1]))
def test_fallback_parse_and_serialize_match_stdlib(value, indent):
    parsed = extreme_json.parse(json.dumps(value, indent=indent))
    assert extreme_json.serialize(parsed, sort_arrays=True) == basics.canonical(value)
    assert extreme_json.serialize(
        parsed, sort_arrays=False
    ).encode() == to_compact_json(value)


@given(
    st.lists(st.sampled_from(JSON_TOKENS), max_size=7),
    st.sampled_from(["[{}]", "{{{}}}", "[{}"]),
)
def test_fallback_parser_is_as_strict_as_stdlib(tokens, template):
    text = template.format("".join(tokens))
    if (expected := basics.parse_json(text, list | dict)) is None:
        with pytest.raises(ValueError):
            extreme_json.parse(text)
    else:
        assert extreme_json.parse(text) == expected


def test_overflowing_numbers_have_valid_canonical_form():
    text = to_canonical_json(decode('{"x": [1e999, -2E400, 0]}'))
    assert (
        text == b'{"x":[-1e+999,0,1e+999]}' == to_canonical_json(decode(text.decode()))
    )


def test_fingerprint_computes_key_and_hash_for_extreme_records(spark):
    df = spark.createDataFrame(
        [(f'{{"x": {member}, "id": 1}}',) for member in EXTREME_JSON_TEXTS],
        "payload string",
    )
    result_df = df.select(
        fingerprint("payload", RecordRules(("id",))).alias("f")
    ).select("f.natural_key", "f.row_hash")
    assert_same_rows(
        result_df,
        [
            ("[1]", hashlib.sha256(f'{{"id":1,"x":{m}}}'.encode()).hexdigest())
            for m in EXTREME_JSON_TEXTS
        ],
    )


def test_extreme_value_does_not_affect_other_fields(spark):
    other_fields = '"id": 7, "sum": 1.005, "o": {"n": "é"}, "l": [{"d": "x"}]'
    valid_records = [
        f'{{"{name}": {member}, {other_fields}}}'
        for member in EXTREME_JSON_TEXTS
        for name in ("unwanted", "wanted")
    ]
    df = spark.createDataFrame(
        [(text,) for record in valid_records for text in (record, record[:-1])],
        "payload string",
    )
    field_specs = {
        "usable": fields.is_object(),
        "id": fields.identifier("id"),
        "sum": fields.money("sum"),
    }
    field_specs |= {
        "n": fields.text("o.n"),
        "texts": fields.text_array("l", "d"),
        "extreme": fields.money("wanted"),
    }
    actual = rows_of(fields.with_fields(df, "payload", **field_specs).drop("payload"))
    assert actual == [
        (True, 7, Decimal("1.01"), "é", ["x"], None),
        (False, *[None] * 5),
    ] * len(valid_records)


def test_history_isolates_extreme_records_and_parses_their_fields(spark, target):
    def sync_and_read_ids(day, members):
        rows = [(f'{{"x": {member}, "id": {n}}}',) for n, member in enumerate(members)]
        df = spark.createDataFrame(rows, "payload string")
        sync_frame(
            target,
            Run(day, "things", "full", utc_midnight(2025, 1, day)),
            df,
            RecordRules(("id",)),
        )
        return (
            target.history("things")
            .latest(id=fields.identifier("id"), x=fields.text("x"))
            .select("id")
        )

    long_plain_json = json.dumps("word " * 1000)
    ids_df = sync_and_read_ids(1, [long_plain_json, *EXTREME_JSON_TEXTS])
    assert "Python" in get_physical_plan(ids_df) and sorted(rows_of(ids_df)) == [
        (n,) for n in range(len(EXTREME_JSON_TEXTS) + 1)
    ]
    ids_df = sync_and_read_ids(2, [long_plain_json])
    assert "Python" not in get_physical_plan(ids_df) and rows_of(ids_df) == [(0,)]

    plain_df = target.history("things").current()
    history_df = target.history("things").read()
    union_df = fields.with_fields(
        union_with_label({"plain": plain_df, "whole": history_df}),
        "payload",
        id=fields.identifier("id"),
    )
    assert union_df.where("id IS NOT NULL").count() == len(EXTREME_JSON_TEXTS) + 2
    with pytest.raises(Exception, match="marked as plain"):
        fields.with_fields(
            plain_df.union(history_df), "payload", id=fields.identifier("id")
        ).collect()


def test_unchecked_partitions_use_fallback_parser_until_compacted(spark, tmp_path):
    def make_version_df(key, member, valid_to=None):
        ts = utc_midnight(2025, 1, 1)
        row = (
            f"[{key}]",
            "h",
            ts,
            valid_to,
            valid_to is None,
            ts,
            None,
            f'{{"x": {member}, "id": {key}}}',
        )
        return create_small_df(spark, [row], SCHEMAS["grant_history"])

    def get_ids_and_udf_usage(df):
        ids_df = fields.with_fields(df, "payload", id=fields.identifier("id")).select(
            "id"
        )
        return sorted(key for (key,) in rows_of(ids_df)), "Python" in get_physical_plan(
            ids_df
        )

    unchecked_table = Table(
        spark, str(tmp_path), part="if(is_current, 'current-undated', 'closed')"
    )
    unchecked_table.append(
        make_version_df(
            1, EXTREME_JSON_TEXTS[0], valid_to=utc_midnight(2025, 1, 2)
        ).union(make_version_df(2, "0"))
    )
    history = HistoryTable(spark, str(tmp_path))
    assert get_ids_and_udf_usage(history.read()) == ([1, 2], True)
    history.append(make_version_df(3, "0"))
    assert get_ids_and_udf_usage(history.read()) == ([1, 2, 3], True)
    history.tidy()
    assert get_ids_and_udf_usage(history.read()) == (
        [1, 2, 3],
        True,
    ) and get_ids_and_udf_usage(history.current()) == ([2, 3], False)


def test_array_length_supports_extreme_records(spark):
    df = spark.createDataFrame(
        [(f"[{member}, 1{end}",) for member in EXTREME_JSON_TEXTS for end in "]}"],
        "body string",
    )
    assert rows_of(fields.with_array_length(df, "body", "length").drop("body")) == [
        (2,),
        (None,),
    ] * len(EXTREME_JSON_TEXTS)


def test_natural_key_from_value_is_canonical(spark):
    codes = ["".join(map(chr, range(0x300))), "\\u001F", "\\\x1f", "😀 /", "", None]
    df = spark.createDataFrame([(code,) for code in codes], "code string")
    assert rows_of(df.select(natural_key_from_value("code"))) == [
        (basics.canonical([code]),) for code in codes
    ]
