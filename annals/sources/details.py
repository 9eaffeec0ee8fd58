"""Sources that list keys and then fetch a detail record for each key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.functions.fields import Field, with_fields
from annals.functions.fingerprints import (
    NOT_OBJECT,
    RecordRules,
    fingerprint,
    natural_key_from_value,
    tagged_fingerprint,
)
from annals.operators.joins import lookup_join
from annals.sources.base import REJECTED, LandingReader, stage_records, append_faults

# Maximum number of characters of a rejected response stored in the error log.
REJECT_EXCERPT_LENGTH = 200


@dataclass(frozen=True)
class DetailSource:
    """Detail records, looked up by the keys in the same extract's listing.

    The upstream occasionally returns an error page for a single lookup. That response is rejected and
    logged, and the run continues without it.

    Attributes:
        listing: The endpoint that lists the keys.
        listed_key: The listing field that holds the lookup key.
        parameter: The request parameter used to send the key.
        tag_answers: Add the key to each response under ``parameter``, for responses that omit their own id.
        protect_rejects: Leave the stored rows of a rejected key unchanged. Otherwise the key is treated as
            missing and closed as if it had been deleted.
    """

    listing: str
    listed_key: Field
    parameter: str
    tag_answers: bool = False
    protect_rejects: bool = False
    table: str = "listing_records"

    def listed(self, listing: DataFrame) -> DataFrame:
        """Add the lookup key to listing records as ``request_key``, which is null if it cannot be parsed."""
        keyed = with_fields(listing, "payload", _listed=self.listed_key)
        return keyed.selectExpr("* EXCEPT (_listed)", "string(_listed) AS request_key")

    def stage(self, read_landing: LandingReader, rules: RecordRules) -> DataFrame:
        join_keys = ["extract_id", "request_key"]
        listed_keys = self.listed(read_landing(self.table)).selectExpr(*join_keys)
        responses = (
            read_landing("detail_responses")
            .where("body IS NOT NULL")
            .withColumnRenamed("body", "payload")
        )
        matched_responses = lookup_join(
            responses, listed_keys.distinct(), join_keys, "left_semi"
        )

        request_key = F.expr(
            "try_cast(request_key AS bigint)" if self.tag_answers else "request_key"
        )
        if self.tag_answers:
            fingerprints = tagged_fingerprint(
                "payload", rules, self.parameter, request_key
            )
        else:
            fingerprints = fingerprint("payload", rules)

        is_reject = f"problem = '{NOT_OBJECT}'"
        excerpt = "''" if rules.redaction else f"left(payload, {REJECT_EXCERPT_LENGTH})"
        reject = f"if({is_reject}, struct('{self.parameter}=' || request_key AS context, {excerpt} AS content), NULL)"
        batch = stage_records(
            matched_responses,
            fingerprints,
            "response_id",
            "request_key",
            f"{reject} AS reject",
        )
        if self.protect_rejects:
            batch = batch.withColumn(
                "natural_key",
                F.nvl2("reject", natural_key_from_value(request_key), "natural_key"),
            )
        batch = batch.withColumn(
            "problem", F.expr(f"if({is_reject}, '{REJECTED}', problem)")
        ).drop("request_key")
        return append_faults(
            batch, listed_keys.where("request_key IS NULL"), "bad_listing"
        )
