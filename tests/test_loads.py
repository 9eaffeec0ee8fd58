"""Tests for the load jobs that cover all 23 entities."""

from datetime import date

import pytest

from annals.entities import entity_names
from annals.sinks import history
from tests.brute_force import basics


def test_registry():
    assert sorted(entity_names("full")) == sorted(basics.FULL_LOAD_ENTITIES)
    assert sorted(entity_names("dated")) == sorted(basics.INCREMENTAL_ENTITIES)
    with pytest.raises(ValueError):
        entity_names("search")
