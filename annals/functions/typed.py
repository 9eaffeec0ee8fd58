"""Natural key and content hash expressions for typed rows, built from the schema and evaluated entirely in the JVM.

As with raw JSON, hashes ignore the order of columns, fields and array elements. Numbers use Spark's formatting, so
the hashes differ from those of the same records as JSON: switching formats requires migrating the history table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, MapType, StructType

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return F.col(quoted(name))


def _to_json(value: Column) -> Column:
    """Serialize any value to JSON. ``to_json`` rejects scalars, so wrap it in an array and strip the brackets."""
    return F.regexp_extract(
        F.to_json(F.array(value), _JSON_OPTIONS), r"(?s)^\[(.*)\]\z", 1
    )


def normalize_value(value: Column, data_type: DataType) -> Column:
    """Recursively sort struct fields by name, map entries by key and array elements by their JSON representation."""
    match data_type:
        case StructType():
            field_names = sorted(data_type.names)
            normalized = [
                normalize_value(value[name], data_type[name].dataType).alias(name)
                for name in field_names
            ]
            return F.when(value.isNotNull(), F.struct(*normalized))
        case ArrayType():
            elements = F.transform(
                value, lambda element: normalize_value(element, data_type.elementType)
            )
            entries = F.transform(
                elements, lambda x: F.struct(_to_json(x).alias("key"), x.alias("value"))
            )
            return _sort_by_key(entries)["value"]
        case MapType():
            normalized = F.transform_values(
                value, lambda _, v: normalize_value(v, data_type.valueType)
            )
            return F.map_from_entries(_sort_by_key(F.map_entries(normalized)))
        case _:
            return value


def _sort_by_key(entries: Column) -> Column:
    """Sort key-value structs by key only, since the value type may not be orderable."""
    return F.array_sort(
        entries,
        lambda a, b: F.when(a["key"] < b["key"], -1)
        .when(a["key"] > b["key"], 1)
        .otherwise(0),
    )


def canonical_row(schema: StructType, columns: Iterable[str]) -> Column:
    """Serialize the given columns to a canonical JSON object, preserving nulls."""
    fields = [
        normalize_value(column(name), schema[name].dataType).alias(name)
        for name in sorted(columns)
    ]
    return F.to_json(F.struct(*fields), _JSON_OPTIONS)


def row_hash(schema: StructType, columns: Iterable[str]) -> Column:
    """Return the lowercase hex SHA-256 of the given columns' canonical JSON."""
    return F.sha2(canonical_row(schema, columns), 256)


def natural_key(schema: StructType, columns: Sequence[str]) -> Column:
    """Serialize the key columns to a JSON array, preserving their order and types."""
    parts = [
        _to_json(normalize_value(column(name), schema[name].dataType))
        for name in columns
    ]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))


def field_name(column_name: str) -> str:
    """Convert a column name to its camelCase source field name, e.g. ``fecha_registro`` to ``fechaRegistro``."""
    first, *rest = column_name.split("_")
    return first + "".join(map(str.capitalize, rest))


def to_record_json(schema: StructType, columns: Iterable[str]) -> Column:
    """Serialize the given columns in the source's JSON format, preserving nulls and dropping trailing zeros."""
    decimal_cols = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    values = {
        field_name(name): (
            column(name).cast("variant") if name in decimal_cols else column(name)
        )
        for name in columns
    }
    return F.to_json(
        F.struct(*(value.alias(name) for name, value in values.items())), _JSON_OPTIONS
    )
