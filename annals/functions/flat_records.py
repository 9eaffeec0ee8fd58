"""Vectorized canonicalization of flat JSON records in an Arrow batch, without parsing them.

About 90% of records have no nesting, no escape sequences and only numbers already in their shortest form.
Canonicalizing them only requires reordering their fields, which Arrow's string kernels do several
times faster than parsing and re-serializing.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Strings must not start with a colon or end with a comma, which could be mistaken for a separator.
_ESCAPED = r'"\\\x00-\x1f'
_STRING = rf'"([^{_ESCAPED}:, ]([^{_ESCAPED}]*[^{_ESCAPED}, ])?)? *"'
# A decimal with at most 15 digits and no redundant zeros is the shortest representation of its double.
_NUMBER = r"0|-?[1-9][0-9]{0,18}|-?(0|[1-9][0-9]{0,10})\.(0|[0-9]{0,3}[1-9])"
_MEMBER = rf'"\w+": ?({_STRING}|{_NUMBER}|true|false|null)'
_PLAIN_RECORD = rf"^\{{{_MEMBER}(, ?{_MEMBER})*\}}$"


class FlatRecords:
    """The flat records in a batch of JSON strings, split into fields. ``rows`` holds their indices in the batch."""

    def __init__(self, texts: pa.Array) -> None:
        is_flat = pc.match_substring_regex(texts, _PLAIN_RECORD).fill_null(False)
        compact_json = texts.filter(is_flat).cast(pa.large_binary())
        for spaced_sep, compact_sep in ((', "', ',"'), ('": ', '":')):
            if pc.any(pc.match_substring_regex(compact_json, spaced_sep)).as_py():
                compact_json = pc.replace_substring(
                    compact_json, spaced_sep, compact_sep
                )
        records = pc.split_pattern(pc.binary_slice(compact_json, 2, -1), ',"')
        members = records.flatten()
        parent_indices = records.value_parent_indices().to_numpy()

        names = pc.list_element(
            pc.split_pattern(members, '"', max_splits=1), 0
        ).dictionary_encode()
        name_codes = names.indices.to_numpy()
        sort_keys = (
            parent_indices * len(names.dictionary)
            + pc.rank(names.dictionary).to_numpy().astype(np.int64)[name_codes]
        )
        sort_indices = np.argsort(sort_keys, kind="stable")
        # Records with duplicate keys fall back to the parser.
        has_unique_keys = np.ones(len(records), bool)
        has_unique_keys[parent_indices[1:][np.diff(sort_keys[sort_indices]) == 0]] = (
            False
        )
        sort_indices = sort_indices[has_unique_keys[parent_indices]]

        self.rows = np.flatnonzero(is_flat.to_numpy(zero_copy_only=False))[
            has_unique_keys
        ]
        self._members = members.take(sort_indices)
        self._owners = (np.cumsum(has_unique_keys) - 1)[parent_indices[sort_indices]]
        self._codes = name_codes[sort_indices]
        self._names = names.dictionary

    def _is_named(self, names: Collection[str]) -> np.ndarray:
        name_mask = pc.is_in(self._names, pa.array(list(names), self._names.type))
        return name_mask.to_numpy(zero_copy_only=False)[self._codes]

    def value(self, name: str) -> pa.Array:
        """Return the canonical JSON value of a field for each record, or null where it is missing."""
        matched_indices = np.flatnonzero(self._is_named([name]))
        member_indices = np.full(len(self.rows), -1)
        member_indices[self._owners[matched_indices]] = matched_indices
        members = self._members.take(pa.array(member_indices, mask=member_indices < 0))
        return pc.binary_replace_slice(members, 0, len(f'{name}":'), "").cast(
            pa.string()
        )

    def canonical(self, ignored_fields: Collection[str] = ()) -> list[bytes]:
        """Return the canonical JSON of each record, excluding ``ignored_fields``."""
        members = self._members
        parent_indices = self._owners
        if ignored_fields:
            is_included = ~self._is_named(ignored_fields)
            members = members.filter(is_included)
            parent_indices = parent_indices[is_included]
        records = pa.LargeListArray.from_arrays(
            np.searchsorted(parent_indices, np.arange(len(self.rows) + 1)), members
        )
        joined = pc.binary_join(records, pa.scalar(b',"', members.type)).to_numpy(
            zero_copy_only=False
        )
        return [b'{"%b}' % body if body else b"{}" for body in joined]
