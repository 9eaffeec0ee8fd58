"""Redact personal data from records before they are fingerprinted or stored."""

from __future__ import annotations

import hashlib
import hmac
from dataclasses import dataclass, field
from functools import cached_property

from annals.functions.canonical import to_utf8

# Makes brute-forcing the secret from its hash this many times more expensive than from a known pseudonym.
_MARKER_HASH_ITERATIONS = 600_000


@dataclass(frozen=True)
class Redaction:
    """The top-level fields to drop, set to null, or replace with an HMAC-SHA-256 pseudonym.

    Consumers can still group by a pseudonymized field. The secret is sent to executors in the
    fingerprint UDF's closure, so it never appears in a query plan.
    """

    drop: tuple[str, ...] = ()
    blank: tuple[str, ...] = ()
    pseudonymize: tuple[str, ...] = ()
    secret: str = field(default="", repr=False)

    def __post_init__(self) -> None:
        if self.pseudonymize and not self.secret:
            raise ValueError("pseudonyms need a secret")

    @property
    def fields(self) -> set[str]:
        return {*self.drop, *self.blank, *self.pseudonymize}

    def treatments(self) -> dict[str, str]:
        """Map each field to its redaction action. On conflict, precedence is drop, blank, then pseudonymize."""
        fields_by_action = {
            "pseudonymize": self.pseudonymize,
            "blank": self.blank,
            "drop": self.drop,
        }
        return {
            name: action for action, names in fields_by_action.items() for name in names
        }

    @cached_property
    def secret_mark(self) -> str | None:
        """A one-way hash that lets a history table verify the pseudonymization secret without storing it."""
        if "pseudonymize" not in self.treatments().values():
            return None
        return hashlib.pbkdf2_hmac(
            "sha256",
            self.secret.encode(),
            b"annals secret mark",
            _MARKER_HASH_ITERATIONS,
            16,
        ).hex()

    def apply(self, record: dict) -> None:
        """Redact a record in place. Only strings can be pseudonymized; other values are set to null."""
        for name in self.fields & record.keys():
            if name in self.drop:
                del record[name]
            elif name in self.blank or not isinstance(record[name], str):
                record[name] = None
            else:
                record[name] = hmac.digest(
                    self.secret.encode(), to_utf8(record[name]), "sha256"
                ).hex()
