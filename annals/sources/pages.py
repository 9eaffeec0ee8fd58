"""Sources that land whole result pages, each a JSON array of records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.functions.fields import with_array_length
from annals.functions.fingerprints import FINGERPRINT, RecordRules, page_fingerprints
from annals.operators.groups import first_per_group, aggregate_by_keys
from annals.operators.joins import lookup_join
from annals.sources.base import LandingReader, append_faults

_REQUEST_KEYS = ("extract_id", "request_id")
_PAGE_KEYS = (*_REQUEST_KEYS, "page_no")


@dataclass(frozen=True)
class PaginatedSource:
    """A paginated scan. A missing or unreadable page fails the run, because it would look like a mass deletion."""

    table: str

    def stage(self, read_landing: LandingReader, rules: RecordRules) -> DataFrame:
        pages = read_landing(self.table)
        unreadable_marker = F.expr(
            f"array(CAST(struct(NULL, NULL, NULL, 'unreadable_page', NULL) AS {FINGERPRINT}))"
        )
        elements = F.posexplode(
            F.coalesce(
                page_fingerprints("body", rules, keep_text=True), unreadable_marker
            )
        )
        records = (
            get_latest_attempts(pages)
            .select("extract_id", "page_id", elements.alias("element_no", "record"))
            .selectExpr(
                "extract_id", "struct(page_id, element_no) AS arrival", "record.*"
            )
            .selectExpr(
                "* EXCEPT (rewritten)", "struct(rewritten AS payload) AS content"
            )
        )
        return append_faults(
            records,
            check_request_completeness(pages).where("missing_pages > 0"),
            "missing_pages",
        )


def get_latest_attempts(pages: DataFrame) -> DataFrame:
    """Deduplicate retried pages, keeping the latest attempt for each."""
    return first_per_group(pages, _PAGE_KEYS, "page_id DESC")


def explode_pages(pages: DataFrame, rules: RecordRules) -> DataFrame:
    """Explode each page's latest attempt into one row per element, with its position and fingerprint."""
    elements = F.posexplode(page_fingerprints("body", rules, keep_text=False)).alias(
        "element_no", "record"
    )
    return (
        get_latest_attempts(pages)
        .select("page_id", *_PAGE_KEYS, elements)
        .selectExpr(
            "page_id",
            "element_no",
            *_PAGE_KEYS,
            "record.natural_key",
            "record.row_hash",
            "record.reg_date",
        )
    )


def check_request_completeness(pages: DataFrame) -> DataFrame:
    """Return one row per paginated request, indicating whether all expected pages were read.

    Array lengths are computed in the scan stage, so only a few numbers per page are shuffled.
    """
    with_lengths = with_array_length(pages, "body", "elements")
    page_stats = aggregate_by_keys(
        with_lengths,
        _PAGE_KEYS,
        attempts="count(*)",
        total_pages="max_by(total_pages, page_id)",
        elements="max_by(elements, page_id)",
    )
    expected_counts = aggregate_by_keys(
        page_stats, _REQUEST_KEYS, expected_pages="coalesce(max(total_pages), 0)"
    )
    request_stats = aggregate_by_keys(
        lookup_join(page_stats, expected_counts, _REQUEST_KEYS),
        _REQUEST_KEYS,
        attempts="sum(attempts)",
        expected_pages="max(expected_pages)",
        missing_pages="greatest(max(expected_pages), 0) - count_if(page_no >= 0 AND page_no < expected_pages)",
        unreadable_pages="count_if(elements IS NULL)",
        records="coalesce(sum(elements), 0)",
    )
    return request_stats.selectExpr(
        "*", "missing_pages = 0 AND unreadable_pages = 0 AS is_complete"
    )
