"""Extract typed columns from schemaless JSON in the JVM.

The upstream schema drifts: fields are added, removed and retyped. Missing, null or mistyped values are read as
null without affecting the row or its other fields. Values are only trimmed or coerced as documented here.

The JVM parser rejects valid records if any part is too long or too deeply nested. Only rejected records fall
back to the exact Python parser, which returns the requested fields in a form that the JVM can read. History
tables separate these records on write. A table with none marks its column, so the plan needs no Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.functions.batched import batched_udf
from annals.functions.canonical import to_compact_json, decode
from annals.functions.columns import with_columns_evaluated_once, with_struct_fields
from annals.functions.extreme_json import LongInteger
from annals.session import configure_session

_STRICT_JSON = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'trouble')"""

# JSON strings up to this many characters cannot hit any of the JVM parser's limits.
_MAX_SAFE_LENGTH = 1000

# Column metadata indicating that ``needs_python_parser`` is false for every value.
PLAIN_TEXTS = {"plain_texts": True}


@dataclass(frozen=True)
class Field:
    """A field's path in a record, and a function that builds the SQL to read it from a variant.

    ``path`` is a top-level key, or a dot-separated path to a nested field.
    """

    path: str
    read: Callable[[str], str]

    @property
    def member(self) -> str:
        return self.path.partition(".")[0]

    def sql(self, record: str) -> str:
        if not self.path:
            return self.read(record)
        top_level_key, _, nested_path = self.path.partition(".")
        value = f"{record}.`{top_level_key}`"
        return self.read(
            f"try_variant_get({value}, '$.{nested_path}')" if nested_path else value
        )


def _as_text(value: str) -> str:
    return f"if(schema_of_variant({value}) = 'STRING', CAST({value} AS string), NULL)"


def cast_if_matches(string_expr: str, pattern: str, data_type: str) -> str:
    """Build a SQL expression that casts a string if it fully matches a regex, and is null otherwise."""
    return rf"try_cast(nullif(regexp_extract({string_expr}, r'^{pattern}\z', 0), '') AS {data_type})"


def is_object() -> Field:
    """Check whether the input is a single strict JSON object."""
    return Field("", lambda record: f"{record} IS NOT NULL")


def text(path: str) -> Field:
    """Read a JSON string."""
    return Field(path, _as_text)


def flag(path: str) -> Field:
    """Read a JSON boolean."""
    return Field(
        path,
        lambda value: f"if(schema_of_variant({value}) = 'BOOLEAN', boolean({value}), NULL)",
    )


def integer(path: str) -> Field:
    """Read a JSON number that has no fraction or exponent and fits in 64 bits."""
    return Field(
        path,
        lambda value: f"if(schema_of_variant({value}) = 'BIGINT', bigint({value}), NULL)",
    )


def identifier(path: str) -> Field:
    """Read an integer or a string of digits as a 64-bit integer."""
    return Field(
        path,
        lambda value: f"""
            CASE schema_of_variant({value})
                WHEN 'BIGINT' THEN bigint({value})
                WHEN 'STRING' THEN {cast_if_matches(f"string({value})", "[0-9]+", "bigint")}
            END""",
    )


def money(path: str) -> Field:
    """Read a number or a plain decimal string as ``decimal(18,2)``, rounding half away from zero."""
    return Field(
        path,
        lambda value: f"""
            CASE
                WHEN substring_index(schema_of_variant({value}), '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')
                    THEN try_cast({value} AS decimal(18,2))
                ELSE {cast_if_matches(_as_text(value), "-?[0-9]+([.][0-9]+)?", "decimal(18,2)")}
            END""",
    )


def day(path: str) -> Field:
    """Read a valid year-month-day string as a date. Month and day may be unpadded."""
    return Field(
        path,
        lambda value: cast_if_matches(
            _as_text(value), "(?!0000)[0-9]{4}(-[0-9]{1,2}){2}", "date"
        ),
    )


def text_array(path: str, field_name: str) -> Field:
    """Read a string field from each object in an array, skipping elements that lack it."""
    element_sql = _as_text(f"try_variant_get(element, '$.{field_name}')")
    return Field(
        path,
        lambda value: f"array_compact(transform(try_cast({value} AS array<variant>), element -> {element_sql}))",
    )


def _record_type(field_names: Iterable[str]) -> str:
    return f"struct<{', '.join(['_guard: string', *(f'`{name}`: variant' for name in field_names)])}>"


def _parse(
    source: str, data_type: str, sentinel_template: str, hash_accessor: str
) -> str:
    """Build a SQL expression that parses JSON as ``data_type``, or is null unless the entire input parses cleanly.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the input is parsed
    between two sentinels of the same type. They contain the input's own hash, so the input cannot forge them.

    Args:
        sentinel_template: JSON for a sentinel, with ``#`` as a placeholder for the hash.
        hash_accessor: SQL that reads the hash back, with ``{}`` as a placeholder for the parsed sentinel.
    """
    sentinel_sql = "'{}', xxhash64({source}), '{}'".format(
        *sentinel_template.split("#"), source=source
    )
    wrapped_sql = f"""concat('{{"all":[', {sentinel_sql}, ',', {source}, ',', {sentinel_sql}, ']}}')"""
    parsed_sql = f"from_json({wrapped_sql}, 'all array<{data_type}>, trouble string', {_STRICT_JSON})"
    sentinels_match = " AND ".join(
        f"{hash_accessor.format(f'get(parsed.all, {n})')} = string(xxhash64({source}))"
        for n in (0, 2)
    )
    return f"transform(array({parsed_sql}), parsed -> if(parsed.trouble IS NULL AND {sentinels_match}, parsed.all[1], NULL))[0]"


def needs_python_parser(source: str) -> str:
    """Build a SQL predicate that is true if reading a record's fields may require the Python fallback parser."""
    parsed_sql = _parse(
        source, "map<string,variant>", '{"_guard":"#"}', "string({}['_guard'])"
    )
    return f"CASE WHEN octet_length({source}) > {_MAX_SAFE_LENGTH} THEN {parsed_sql} IS NULL ELSE false END"


def _apply_python_fallback(
    func: Callable[[str], bytes | None], rejected_col: str
) -> Column:
    """Apply a Python function to the non-null values of a mostly null string column."""

    def skip_nulls(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        return np.flatnonzero(texts.is_null()), pa.nulls(texts.null_count, pa.string())

    return batched_udf(func, "string", skip_nulls)(rejected_col)


def _prune_to_limits(value: Any, max_depth: int) -> Any:
    """Prune content that no field can read: nesting beyond ``max_depth``, very long keys and oversized integers."""
    if type(value) is dict:
        readable_keys = (
            key for key in value if max_depth and len(key) <= _MAX_SAFE_LENGTH
        )
        return {
            key: _prune_to_limits(value[key], max_depth - 1) for key in readable_keys
        }
    if type(value) is list:
        return [
            _prune_to_limits(element, max_depth - 1) for element in value if max_depth
        ]
    return (
        None
        if type(value) is LongInteger or type(value) is int and value.bit_length() > 128
        else value
    )


def with_fields(rows: DataFrame, source: str, /, **field_specs: Field) -> DataFrame:
    """Add a column for each requested field of the JSON string in column ``source``.

    Each record is parsed once regardless of downstream filters, and only the requested fields are kept.
    """

    def extract_fields(text: str) -> bytes | None:
        record = decode(text)
        return (
            None
            if record is None
            else to_compact_json(
                {
                    key: _prune_to_limits(record.get(key), max_depth)
                    for key in top_level_keys
                }
            )
        )

    if not field_specs:
        return rows
    configure_session(rows.sparkSession)
    top_level_keys = sorted(
        {field.member for field in field_specs.values() if field.path}
    )
    max_depth = 2 + max(field.path.count(".") for field in field_specs.values())
    parsed_df = with_columns_evaluated_once(
        rows,
        _read=_parse(
            source, _record_type(top_level_keys), '{"_guard":"#"}', "{}._guard"
        ),
    )
    needs_fallback = f"_read IS NULL AND octet_length({source}) > {_MAX_SAFE_LENGTH}"
    if rows.schema[source].metadata == PLAIN_TEXTS:
        # A union inherits the metadata of its first input, which may not hold for the other inputs.
        record_sql = f"if({needs_fallback}, raise_error('an extreme record is among texts that are marked as plain'), _read)"
    else:
        # Null out unneeded payloads first so they are not buffered while Python processes the batch.
        fallback_df = with_columns_evaluated_once(
            parsed_df, _rejected=f"if({needs_fallback}, {source}, NULL)"
        )
        parsed_df = fallback_df.withColumn(
            "_rescued", _apply_python_fallback(extract_fields, "_rejected")
        )
        record_sql = (
            f"coalesce(_read, from_json(_rescued, '{_record_type(top_level_keys)}'))"
        )
    columns = {name: field.sql("_record") for name, field in field_specs.items()}
    records_df = parsed_df.selectExpr("*", f"{record_sql} AS _record")
    return with_columns_evaluated_once(records_df, **columns).drop(
        "_read", "_rejected", "_rescued", "_record"
    )


def with_array_length(rows: DataFrame, source: str, output_col: str) -> DataFrame:
    """Add the length of the JSON array in column ``source``, or null if it is not a single strict JSON array."""

    def get_array_length(text: str) -> bytes | None:
        elements = decode(text, list)
        return None if elements is None else b"%d" % len(elements)

    length_sql = f"array_size({_parse(source, 'array<string>', '["#"]', 'get({}, 0)')})"
    fallback_df = with_columns_evaluated_once(
        with_columns_evaluated_once(rows, _read=length_sql),
        _rejected=f"if(_read IS NULL, {source}, NULL)",
    )
    array_length = F.coalesce(
        "_read", _apply_python_fallback(get_array_length, "_rejected").cast("int")
    )
    return with_struct_fields(
        fallback_df, F.struct(array_length.alias(output_col))
    ).drop("_read", "_rejected")


def tax_id(source: str) -> str:
    """Build a SQL expression for the tax ID in a "TAXID NAME" string; null if it is empty or masked with ``*``."""
    first_word = rf"regexp_extract({source}, r'^ *+([^ *]++)(?: |\z)', 1)"
    return f"nullif(translate({first_word}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')"
