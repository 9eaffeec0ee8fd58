"""Read and write records as JSON Lines files, partitioned by extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from annals.functions.fields import Field, is_object, with_fields
from annals.sinks.files import Folder


def write_lines(records: DataFrame, folder: str) -> None:
    """Append each record's ``payload`` as a single line, partitioned by ``extract_id``.

    Line breaks are replaced with spaces. In valid JSON they occur only between tokens, so the data is unchanged.
    """
    # Readers strip a byte order mark (BOM) at the start of a file, so put a blank line before any line starting with one.
    bom_guard = r"if(startswith(payload, '\uFEFF'), '\n', '')"
    lines = records.selectExpr(
        "extract_id",
        rf"{bom_guard} || replace(replace(payload, '\r', ' '), '\n', ' ') AS value",
    )
    lines.write.mode("append").partitionBy("extract_id").text(folder)


def read_lines(spark: SparkSession, folder: str, **schema: Field) -> DataFrame:
    """Return the ``extract_id``, ``raw_line`` and declared fields of every non-blank line.

    ``is_corrupt`` flags lines that are not JSON objects. A field that cannot be parsed is just set to null.
    """
    lines = spark.read.text(folder, lineSep="\n")
    extract_id = (
        "bigint(extract_id)" if "extract_id" in lines.columns else "bigint(NULL)"
    )
    non_blank = lines.where(r"value RLIKE r'[^ \t]'").selectExpr(
        f"{extract_id} AS extract_id", "value AS raw_line"
    )
    parsed = with_fields(non_blank, "raw_line", _is_object=is_object(), **schema)
    return parsed.selectExpr(
        "extract_id", "raw_line", "NOT _is_object AS is_corrupt", *schema
    )


def load_lines(
    spark: SparkSession, folder: str, quarantine_dir: str, **schema: Field
) -> DataFrame:
    """Like ``read_lines``, but also copy corrupt lines to ``quarantine_dir`` (same layout) unless already there."""
    lines = read_lines(spark, folder, **schema)
    corrupt = lines.where("is_corrupt").select("extract_id", "raw_line")
    if Folder(spark, quarantine_dir).exists(""):
        corrupt = corrupt.exceptAll(
            read_lines(spark, quarantine_dir).select(corrupt.columns)
        )
    write_lines(corrupt.toDF("extract_id", "payload"), quarantine_dir)
    return lines
