"""Align a sync with the stored history, so rule or format changes are not mistaken for data changes."""

from __future__ import annotations

from annals.entities import ENTITIES, Entity
from annals.functions import typed
from annals.functions.fingerprints import fingerprint
from annals.operators.reconcile import METADATA_COLUMNS
from annals.sinks.history import is_typed
from annals.sinks.target import Target


class PolicyConflictError(ValueError):
    """The history's key, hash or redaction rules differ from those of the sync."""


def check_policy(entity: Entity, stored_policy: dict | None) -> None:
    """Raise ``PolicyConflictError`` unless the entity's rules match every setting in the stored policy."""
    entity_policy = entity.rules.policy()
    if conflicts := [
        name
        for name, value in (stored_policy or {}).items()
        if entity_policy.get(name) != value
    ]:
        details = "; ".join(
            f"{name} is {stored_policy[name]}, not {entity_policy.get(name)}"
            for name in conflicts
        )
        raise PolicyConflictError(
            f"{entity.name} is stored under another policy: {details}"
        )


def apply_stored_policy(entity: Entity, stored_policy: dict | None) -> Entity:
    """Inherit the stored policy's ignored fields if the entity defines none, then validate the entity against the policy."""
    if stored_policy and not entity.rules.ignored_fields:
        entity = entity.with_rules(
            ignored_fields=tuple(stored_policy["ignored_fields"])
        )
    check_policy(entity, stored_policy)
    return entity


def resolve_entity(target: Target, entity: Entity) -> Entity:
    """Adapt an entity to the target's stored policy and format. Conflicts are raised before anything is staged or logged.

    Full JSON records are lossless, so that format takes precedence: typed rows are converted if the history already
    stores records, and a typed history is migrated when its entity first arrives as records.
    """
    history = target.history(entity.name)
    head = history.head()
    if (
        is_typed(head)
        and entity.name in ENTITIES
        and entity.source == ENTITIES[entity.name].as_fetched().source
    ):
        migrate_to_records(target, ENTITIES[entity.name])
        head = history.head()
    return apply_stored_policy(
        entity.in_records() if head.schema and not is_typed(head) else entity,
        head.note.get("policy"),
    )


def migrate_to_records(target: Target, entity: Entity) -> bool:
    """Migrate a history from typed columns to full JSON records in one commit, and return whether migration was needed.

    Every version, including closed ones, gets a JSON ``payload`` and its hash, and keeps its key and timestamps.
    Records that are unchanged at the source therefore create no new version. The migration is idempotent.
    """
    history = target.history(entity.name)
    base_commit = history.head()
    if not is_typed(base_commit):
        return False
    rules = (
        apply_stored_policy(entity, base_commit.note.get("policy")).in_records().rules
    )
    stored_df = history.read(base_commit)
    content_columns = [
        name for name in stored_df.columns if name not in METADATA_COLUMNS
    ]
    records_df = stored_df.select(
        *METADATA_COLUMNS,
        typed.to_record_json(stored_df.schema, content_columns).alias("payload"),
    )
    staged_write = history.write(
        records_df.withColumn("row_hash", fingerprint("payload", rules)["row_hash"])
    )
    history.publish(
        staged_write,
        base_commit,
        base_commit.parts,
        base_commit.note.get("rows_per_key"),
        policy=rules.policy(),
    )
    return True
