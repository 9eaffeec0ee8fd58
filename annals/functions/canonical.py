"""Canonical JSON serialization.

The source reorders object keys and array elements between fetches even when the data is unchanged, so
records are compared in a form that ignores order and whitespace. This step runs in Python because Spark
expressions cannot recurse to an arbitrary depth, and the variant type rewrites ``1.0`` as ``1``.
"""

from __future__ import annotations

import hashlib
import json
from contextlib import suppress
from typing import Any

from annals.functions import extreme_json


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse(text: str) -> Any:
    try:
        # Passing parse_constant makes json build a new decoder per call, so only pass it when needed.
        if "NaN" in text or "Infinity" in text:
            return json.loads(text, parse_constant=_reject_constant)
        return json.loads(text)
    except json.JSONDecodeError:
        raise
    except (ValueError, RecursionError):
        return extreme_json.parse(text)


def decode(text: str | None, expected_type: type = dict) -> Any:
    """Parse strict JSON, returning ``None`` unless the input is exactly one value of the expected type."""
    if text is None:
        return None
    try:
        value = _parse(text)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


_encode_compact = json.JSONEncoder(
    ensure_ascii=False,
    check_circular=False,
    allow_nan=False,
    sort_keys=True,
    separators=(",", ":"),
).encode

# Raised by the encoder for a LongInteger, an overflowed float and excessive nesting, respectively.
_FALLBACK_ERRORS = (TypeError, ValueError, RecursionError)

# Sorting re-serializes a nested array per enclosing level. Above this many containers, a single pass is cheaper.
_CONTAINER_THRESHOLD = 2000


def to_utf8(text: str) -> bytes:
    """Encode a string as UTF-8, writing lone surrogates as JSON escape sequences."""
    return text.encode("utf-8", "backslashreplace")


def to_compact_json(value: Any) -> bytes:
    """Serialize a value as compact JSON, preserving array order."""
    try:
        return b"%d" % value if type(value) is int else to_utf8(_encode_compact(value))
    except _FALLBACK_ERRORS:
        return to_utf8(extreme_json.serialize(value, sort_arrays=False))


def to_canonical_json(value: Any) -> bytes:
    """Serialize a value as compact JSON, sorting objects by key and arrays by their serialized elements.

    Arrays in ``value`` may be sorted in place.
    """
    containers = extreme_json.collect_containers(value)
    if len(containers) <= _CONTAINER_THRESHOLD:
        with suppress(*_FALLBACK_ERRORS):
            for container in reversed(containers):
                if type(container) is list and len(container) > 1:
                    container.sort(key=_encode_compact)
            return to_compact_json(value)
    return to_utf8(extreme_json.serialize(value, sort_arrays=True))


def digest(canonical: bytes) -> str:
    """Return the lowercase SHA-256 hex digest of canonical JSON."""
    return hashlib.sha256(canonical).hexdigest()
