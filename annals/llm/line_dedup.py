"""Incremental line-level deduplication across documents, using levelled sorted runs of line hashes.

A run is a bucketed Parquet table, sorted by hash, that stores the cumulative document count of each line.
Each new batch is merge-joined with the existing runs, without shuffling or re-sorting them, and is written as a
new run. When a level is full, its runs are compacted into a single run at the next level, so the number of runs
stays logarithmic in the number of batches. All processing happens in the JVM.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.llm.frames import stored
from annals.llm.text import WHITE_SPACE, ascii_lower, or_empty
from annals.operators.groups import aggregate_by_keys
from annals.operators.joins import lookup_join
from annals.session import (
    overridden,
    configure_session,
    new_scoped_folder,
    create_small_df,
    tidying_up,
)
from annals.sinks.files import Folder

_RUN_SCHEMA = "line_hash binary, documents bigint"
_MANIFEST = "state/runs.json"

# With this setting, Spark checks that each bucket is a single file and then uses its existing sort order.
_BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class LineHashStore:
    """Document counts per line hash, persisted at ``location`` across sessions. Supports one writer at a time.

    Args:
        min_documents: Number of documents a line must appear in to be considered common.
        fanout: Number of runs in a level that triggers compaction into the next level.
        buckets: Number of files per run. Defaults to the session's shuffle partition count. Fixed by the first batch.

    Raises:
        ValueError: The store at ``location`` was created with a lower ``min_documents`` and stopped counting there.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        min_documents: int = 10,
        fanout: int = 4,
        buckets: int | None = None,
    ) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = configure_session(spark)
        self._folder = Folder(spark, location)
        self._fanout = fanout
        self._state = self._folder.read(_MANIFEST) or {
            "min_documents": min_documents,
            "buckets": buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
            "batches": [],
            "levels": [[]],
        }
        if min_documents > self._state["min_documents"]:
            raise ValueError(
                f"these runs count no further than {self._state['min_documents']} documents"
            )
        self._min_documents = min_documents

    @property
    def levels(self) -> list[int]:
        """The number of runs in each level, from the newest level to the oldest."""
        return [len(level) for level in self._state["levels"]]

    def add(self, lines: DataFrame, batch: str) -> DataFrame:
        """Add the ``hash_lines`` output for new documents and return each ``line_hash`` in it that is now common.

        The result is derived from the batch's own run, without rescanning older runs. If the ``batch`` name was already
        added, the batch is skipped and all ``common_hashes`` are returned.
        """
        if batch in self._state["batches"]:
            return self.common_hashes()
        runs = self._runs()
        # Materialize so Catalyst cannot push the anti-joins below the aggregation, where hot keys would cause skew.
        batch_counts = stored(
            aggregate_by_keys(
                lines, ["line_hash"], documents="count(DISTINCT document)"
            ),
            "line-counts",
        )
        counts = batch_counts.repartition(self._state["buckets"], "line_hash")
        for run in runs:
            # A line that is already common needs no further counting.
            already_common = run.where(run.documents >= self._state["min_documents"])
            counts = counts.join(already_common.hint("merge"), "line_hash", "left_anti")
        counts = counts.withColumn("before", F.lit(0))
        for run in runs:
            counts = counts.join(
                run.toDF("line_hash", "seen").hint("merge"), "line_hash", "left"
            )
            counts = counts.selectExpr(
                "line_hash", "documents", "greatest(before, seen) AS before"
            )

        levels = [list(level) for level in self._state["levels"]]
        with overridden(self._spark, _BUCKET_ORDERING_CONF):
            levels[0].append(
                self._write(
                    counts.selectExpr("line_hash", "documents + before AS documents")
                )
            )
        state = self._state | {
            "levels": self._compacted(levels),
            "batches": [*self._state["batches"], batch],
        }
        self._folder.put(_MANIFEST, state)
        self._state = state
        below_threshold = self._read(levels[0][-1]).where(
            F.col("documents") < self._min_documents
        )
        return batch_counts.select("line_hash").join(
            below_threshold.hint("merge"), "line_hash", "left_anti"
        )

    def common_hashes(self) -> DataFrame:
        """Return the ``line_hash`` of every common line across all runs."""
        counts = reduce(
            DataFrame.union, self._runs(), create_small_df(self._spark, [], _RUN_SCHEMA)
        )
        return counts.where(counts.documents >= self._min_documents).select("line_hash")

    def _compacted(self, levels: list[list[str]]) -> list[list[str]]:
        current_level, *older_levels = levels
        if len(current_level) < self._fanout:
            return levels
        # Read as plain Parquet: Spark treats a union of bucketed tables as clustered, although their buckets stay separate.
        runs_df = self._spark.read.schema(_RUN_SCHEMA).parquet(
            *map(self._location, current_level)
        )
        partitioned = runs_df.repartition(self._state["buckets"], "line_hash")
        # Counts only increase, so the maximum is the latest value.
        merged_run = self._write(
            aggregate_by_keys(partitioned, ["line_hash"], documents="max(documents)")
        )
        next_level, *remaining_levels = older_levels or [[]]
        return [[], *self._compacted([[*next_level, merged_run], *remaining_levels])]

    def _runs(self) -> list[DataFrame]:
        return [
            self._read(run_id) for level in self._state["levels"] for run_id in level
        ]

    def _location(self, run_id: str) -> str:
        return self._folder.path(f"runs/{run_id}")

    @contextmanager
    def _in_catalog(self, run_id: str) -> Iterator[str]:
        """Temporarily register a run as an external table, since Spark only reads bucketing metadata from the catalog."""
        table_name = f"line_run_{uuid.uuid4().hex}"
        bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._state['buckets']} BUCKETS"
        location = self._location(run_id).replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def _read(self, run_id: str) -> DataFrame:
        with self._in_catalog(run_id) as table_name:
            return self._spark.table(table_name)

    def _write(self, df: DataFrame) -> str:
        run_id = uuid.uuid4().hex
        with self._in_catalog(run_id) as table_name:
            df.write.insertInto(table_name)
        return run_id


def _split_lines(text_column: str) -> Column:
    return F.split(or_empty(text_column), "\n")


def _document_key() -> Column:
    """Build a composite key that distinguishes documents even when their ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64(or_empty("text")).alias("text_hash")).alias(
        "document"
    )


def hash_lines(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``document``, ``line_no`` and a 128-bit ``line_hash`` per normalized line of at least ``min_length`` code points.

    Lines are normalized by trimming whitespace and lowercasing ASCII letters.
    """
    # Emit the text hash from a generator so it is computed once per document instead of once per line.
    keyed = documents.select(
        F.inline(
            F.array(F.struct(_document_key(), _split_lines("text").alias("lines")))
        )
    )
    lines = keyed.select("document", F.posexplode("lines").alias("line_no", "line"))
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    eligible_lines = lines.where(F.length(trimmed) >= min_length)
    return eligible_lines.select(
        "document", "line_no", F.unhex(F.md5(ascii_lower(trimmed))).alias("line_hash")
    )


def _filter_by_hashes(lines: DataFrame, hashes: DataFrame) -> DataFrame:
    # Reading the hashes as unbucketed files shuffles both sides, which lets Spark split skewed partitions.
    return lines.join(stored(hashes, "common-lines"), "line_hash", "left_semi")


def remove_lines(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Remove the given ``hash_lines`` rows from each ``text``, and set ``n_lines`` (before removal) and ``n_dropped``."""
    lines_to_drop = aggregate_by_keys(
        lines, ["document"], dropped="collect_set(line_no)"
    )
    base_df = documents.drop("n_lines", "n_dropped")
    joined = lookup_join(
        base_df.select(_document_key(), F.struct("*").alias("row")),
        lines_to_drop,
        ["document"],
    )
    split_df = joined.select(
        "row",
        _split_lines("row.text").alias("lines"),
        F.coalesce("dropped", F.array()).alias("dropped"),
    )
    cleaned_text = F.expr(
        r"array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n]), '\n')"
    )
    count_columns = F.size("lines").cast("bigint").alias("n_lines"), F.size(
        "dropped"
    ).cast("bigint").alias("n_dropped")
    cleaned = split_df.select(
        F.col("row").withField("text", cleaned_text).alias("row"), *count_columns
    )
    return cleaned.select("row.*", "n_lines", "n_dropped")


@tidying_up
def clean_batch(
    documents: DataFrame, runs: LineHashStore, batch: str, min_length: int = 1
) -> DataFrame:
    """Add a batch of new documents to the store and return it with all currently common lines removed."""
    lines = stored(hash_lines(documents, min_length), "line-hashes")
    return remove_lines(documents, _filter_by_hashes(lines, runs.add(lines, batch)))


@tidying_up
def drop_common_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    batches: int = 2,
    fanout: int = 2,
    copies_count: bool = True,
) -> DataFrame:
    """Remove every line that appears in at least ``min_documents`` documents.

    The corpus is added to a new store in ``batches`` batches and cleaned only after all are added, so the result
    does not depend on the batch count. Returns every row, with the same schema as ``remove_lines``.

    Null or empty text is treated as one empty line, and removing all lines leaves an empty string. A line counts once
    per document. Rows with the same ``doc_id`` (including null) and text count as one document. Other columns are
    preserved, and empty input returns no rows.

    Args:
        copies_count: If true, identical texts with different ids count separately, so a text with enough duplicates
            loses all its lines. Otherwise they count as one document.
    """
    spark = documents.sparkSession
    store = LineHashStore(
        spark, new_scoped_folder(spark, "line-runs"), min_documents, fanout
    )
    lines = stored(hash_lines(documents, min_length), "line-hashes")
    for batch in range(batches):
        batch_df = lines.where(F.pmod("document.text_hash", F.lit(batches)) == batch)
        store.add(
            (
                batch_df
                if copies_count
                else batch_df.withColumn("document", batch_df.document.text_hash)
            ),
            str(batch),
        )
    return remove_lines(documents, _filter_by_hashes(lines, store.common_hashes()))
