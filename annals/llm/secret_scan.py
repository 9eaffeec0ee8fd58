"""Incremental secret scanning across all file versions, deduplicated by content hash.

Each blob is identified by its SHA-256. A ledger records the rule versions each blob has been scanned with,
along with their findings. A scan processes only the (blob, rule version) pairs missing from the ledger, then
joins the findings back to every path that references the blob. The ledger stores offsets, never secret values.
Everything runs in the JVM.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.llm.frames import fits_broadcast, stored
from annals.llm.text import or_empty
from annals.operators.groups import first_per_group, aggregate_by_keys
from annals.operators.joins import lookup_join
from annals.session import create_small_df, tidying_up
from annals.sinks.table import Table

_LEDGER_SCHEMA = "blob binary, rules array<bigint>, findings array<struct<rule: bigint, start: bigint, end: bigint>>"

# Upper bound on the size of one blob hash in a broadcast hash table.
_BLOB_BYTES = 256


@dataclass(frozen=True)
class Rule:
    """A regex rule that detects one kind of secret.

    Matches of ``pattern`` are found left to right, do not overlap, and must not be empty. Matches whose
    capture ``group`` has fewer than ``min_length`` characters are then dropped. A finding spans the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """Hash of the rule's fields. Any edit changes it, so every blob is rescanned with the rule."""
        return int.from_bytes(
            hashlib.sha256(json.dumps(astuple(self)).encode()).digest()[:8], signed=True
        )


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)

# The base rules plus PEM private key headers, signed JSON web tokens, and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("url_password", r"://[^\s/:@]++:([^\s/@]++)@", 1, 6),
)


def _version(rule: Rule) -> Column:
    return F.lit(rule.version).cast("bigint")


def _find_matches(rule: Rule) -> Column:
    """Return each match in ``text`` with its ``length``, preceding ``gap``, and ``counts`` (meets ``min_length``).

    Spark has no function that returns all match offsets, so they are derived from these lengths.
    """

    def group_lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all("text", F.lit(rule.pattern), group), F.length
        )

    gaps = F.transform(F.split("text", rule.pattern), F.length)
    parts = F.arrays_zip(
        gaps.alias("gap"),
        group_lengths(0).alias("length"),
        group_lengths(rule.group).alias("secret"),
    )
    matches = F.transform(
        F.filter(parts, lambda part: part["length"].isNotNull()),
        lambda part: F.struct(
            _version(rule).alias("rule"),
            part["gap"].alias("gap"),
            part["length"].alias("length"),
            (part["secret"] >= rule.min_length).alias("counts"),
        ),
    )
    is_pending = F.array_contains("rules", _version(rule))
    return F.when(is_pending & F.col("text").rlike(rule.pattern), matches).otherwise(
        F.array()
    )


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each ``text`` with the rule versions in its ``rules`` column and return one ledger row per ``blob``."""
    matches = F.concat(*map(_find_matches, rules))
    exploded = blobs.select(
        "blob", "rules", F.posexplode_outer(matches).alias("n", "match")
    )
    window = "PARTITION BY blob, match.rule ORDER BY n ROWS UNBOUNDED PRECEDING"
    with_offsets = exploded.selectExpr(
        "blob",
        "rules",
        "match.*",
        f"sum(match.gap + match.length) OVER ({window}) AS end",
    )
    findings_expr = "collect_list(struct(rule, `end` - length AS start, `end`)) FILTER (WHERE counts)"
    return aggregate_by_keys(with_offsets, ["blob", "rules"], findings=findings_expr)


class ScanLedger:
    """Scan history and findings, persisted at ``location`` across sessions. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._table = Table(spark, location)

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the versions of the ``rules`` that ran and their ``findings``."""
        head = self._table.head()
        return (
            self._table.read(head)
            if head.number
            else create_small_df(self._table.spark, [], _LEDGER_SCHEMA)
        )

    def _entries_about(self, blobs: DataFrame) -> DataFrame:
        """Return the entries, filtered to the materialized ``blobs`` before any shuffle if those fit in a broadcast."""
        if not fits_broadcast(blobs.count(), _BLOB_BYTES):
            return self.entries()
        return self.entries().join(
            F.broadcast(blobs.select("blob")), "blob", "left_semi"
        )

    def due(self, blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return each distinct ``blob`` that still needs scanning, with its pending rule versions in ``rules``."""
        scanned = aggregate_by_keys(
            self._entries_about(blobs), ["blob"], seen="flatten(collect_list(rules))"
        )
        missing_rules = F.array_except(
            F.array(*map(_version, rules)), F.coalesce("seen", F.array())
        )
        pending = (
            blobs.select("blob")
            .distinct()
            .join(scanned, "blob", "left")
            .select("blob", missing_rules.alias("rules"))
        )
        return pending.where("size(rules) > 0")

    def record(self, scan_results: DataFrame) -> None:
        """Append entries atomically, so an interrupted scan leaves its blobs pending for the next run."""
        self._table.append(scan_results)

    def with_spans(self, blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Add the ``spans`` that ``rules`` found in each row's ``blob``, sorted by start offset and then rule order."""
        findings = self._entries_about(blobs).selectExpr("blob", "inline(findings)")
        rank = F.array_position(F.array(*map(_version, rules)), findings.rule)
        ranked = findings.withColumn("rank", rank).where("rank > 0")
        kinds = F.array(*(F.lit(rule.kind) for rule in rules))
        blob_spans = aggregate_by_keys(
            ranked,
            ["blob"],
            spans="sort_array(collect_list(struct(start, rank, `end`)))",
        )

        def label_span(span: Column) -> Column:
            kind = F.element_at(kinds, span["rank"].cast("int"))
            return F.struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        return lookup_join(blobs, blob_spans, ["blob"]).withColumn(
            "spans", F.coalesce(F.transform("spans", label_span), F.array())
        )


@tidying_up
def scan_secrets(
    versions: DataFrame,
    ledger: ScanLedger,
    rules: Sequence[Rule] = DEFAULT_RULES,
    path: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Incrementally scan the ``text`` column of ``versions``, update the ledger, and return each row's findings.

    Null text is treated as empty. Each input row produces one output row, even if its path is null or duplicated.
    Other columns are ignored, and empty input returns no rows.

    Args:
        path: Columns that identify the source of a text, such as repository, commit and file name.

    Returns:
        The ``path`` columns, ``blob`` and ``spans``, an array of ``kind``, ``start`` and ``end`` structs. Offsets
        are zero-based and measured in code points, and ``end`` is exclusive.
    """
    blob_hash = F.unhex(F.sha2(or_empty("text"), 256)).alias("blob")
    blob_paths = stored(
        versions.select(F.struct(*path).alias("path"), blob_hash), "blob-paths"
    )
    pending = stored(ledger.due(blob_paths, rules), "due-blobs")
    if pending_count := pending.count():
        contents = versions.select(blob_hash, or_empty("text").alias("text"))
        if fits_broadcast(pending_count, row_bytes=_BLOB_BYTES + 8 * len(rules)):
            # Most scans have few new blobs. Broadcast them to avoid shuffling text that was already scanned.
            to_scan = first_per_group(
                contents.join(F.broadcast(pending), "blob"), ["blob"], "blob"
            )
        else:
            to_scan = first_per_group(contents, ["blob"], "blob").join(pending, "blob")
        ledger.record(_scan(to_scan, rules))
    return ledger.with_spans(blob_paths, rules).select("path.*", "blob", "spans")
