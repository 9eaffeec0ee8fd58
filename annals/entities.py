"""The registry's 23 entities, with the source, natural key and registration date field of each."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from annals.functions.fields import identifier, text
from annals.functions.fingerprints import RecordRules
from annals.functions.typed import field_name
from annals.operators.reconcile import Scope, SyncRun
from annals.runs import Run
from annals.sources.base import Source
from annals.sources.details import DetailSource
from annals.sources.pages import PaginatedSource
from annals.sources.records import (
    CatalogSweepSource,
    Records,
    RowToJsonSource,
    ParameterSweepSource,
    TypedRowSource,
)


@dataclass(frozen=True)
class Entity:
    """A record type with its own history table.

    Attributes:
        first_year: Earliest year to request from the source. Set only for *dated* entities, which are
            too large for a full load and are fetched by registration date window instead.
        inclusive_end: Whether the source treats the end date of this entity's requests as inclusive.
            Other dated entities must request the following day as their end date.
    """

    name: str
    source: Source
    rules: RecordRules = RecordRules(("id",))
    first_year: int | None = None
    inclusive_end: bool = False

    @property
    def is_dated(self) -> bool:
        return self.first_year is not None

    def sighting(self, run: Run) -> SyncRun:
        """Return the run's timestamp and the scope in which records missing from its batch count as deleted."""
        if not self.is_dated:
            return SyncRun(run.run_ts, Scope(everything=True))
        if self.rules.date_field is None:
            return SyncRun(run.run_ts)
        return SyncRun(
            run.run_ts, Scope(first_day=run.window_start, last_day=run.window_end)
        )

    def with_rules(self, **overrides) -> Entity:
        """Return a copy of the entity with the given ``RecordRules`` fields overridden."""
        return replace(self, rules=replace(self.rules, **overrides))

    def in_records(self) -> Entity:
        """Return the entity configured to store full JSON records, even if it lands as typed columns."""
        if not isinstance(self.source, TypedRowSource):
            return self
        return replace(self, source=RowToJsonSource(self.source.table)).with_rules(
            key_fields=tuple(map(field_name, self.rules.key_fields)),
            date_field=self.rules.date_field and field_name(self.rules.date_field),
            ignored_fields=tuple(map(field_name, self.rules.ignored_fields)),
        )

    def as_fetched(self) -> Entity:
        """Return the entity configured to read individual records as fetched, preserving unknown fields."""
        if not isinstance(self.source, PaginatedSource | TypedRowSource):
            return self
        return replace(self.in_records(), source=Records(self.source.table))


# Source codes for administration types and regulation scopes.
_BY_ADMINISTRATION = ParameterSweepSource("idAdmon", ("C", "A", "L", "O"))
_BY_SCOPE = ParameterSweepSource("ambito", ("C", "A", "M", "S", "P", "G"))

_CATALOG = Records("catalog_records")
_LISTING = Records("listing_records")
_PLAN_DETAILS = DetailSource(
    "planesestrategicos_busqueda", identifier("id"), "idPES", tag_answers=True
)

REGIONS = Entity("regiones", _CATALOG)
AGENCIES = Entity("organos", _BY_ADMINISTRATION, RecordRules(("idAdmon", "id")))

PLAIN_CATALOGS = (
    Entity("sectores", _CATALOG),
    Entity("actividades", _CATALOG),
    Entity("finalidades", _CATALOG),
    Entity("beneficiarios", _CATALOG),
    Entity("instrumentos", _CATALOG),
    Entity("objetivos", _CATALOG),
    Entity("convocatorias_ultimas", _CATALOG),
    REGIONS,
    Entity("grandesbeneficiarios_anios", _CATALOG),
    Entity("planesestrategicos_busqueda", _LISTING),
)
SWEPT_CATALOGS = (
    AGENCIES,
    Entity("organos_agrupacion", _BY_ADMINISTRATION, RecordRules(("idAdmon", "id"))),
    Entity("reglamentos", _BY_SCOPE, RecordRules(("ambito", "id"))),
)
PLAN_DETAILS = (
    Entity("planesestrategicos", _PLAN_DETAILS, RecordRules(("idPES",))),
    Entity("planesestrategicos_vigencia", _PLAN_DETAILS, RecordRules(("idPES",))),
)
SANCTIONS = Entity(
    "sanciones_busqueda",
    _LISTING,
    RecordRules(("numeroConvocatoria", "sancionado", "fechaSancion")),
)
LARGE_BENEFICIARIES = Entity(
    "grandesbeneficiarios_busqueda",
    CatalogSweepSource(
        "ejercicio", catalog="grandesbeneficiarios_anios", parameter="anios"
    ),
    RecordRules(("idPersona", "ejercicio")),
)

GRANTS = Entity(
    "concesiones_busqueda",
    Records("grant_records"),
    RecordRules(("id",), "fechaAlta"),
    first_year=2020,
)
STATE_AID = Entity(
    "ayudasestado_busqueda",
    PaginatedSource("aid_pages"),
    RecordRules(("idConcesion",), "fechaAlta"),
    first_year=2015,
)
SMALL_AID = Entity(
    "minimis_busqueda",
    TypedRowSource("minimis_rows"),
    RecordRules(("id_concesion",), "fecha_registro"),
    first_year=2015,
)
# These records have no registration date, so windowed runs cannot detect deletions.
PARTY_GRANTS = Entity("partidospoliticos_busqueda", _LISTING, first_year=2020)
CALL_LISTING = Entity(
    "convocatorias_busqueda",
    _LISTING,
    RecordRules(("numeroConvocatoria",), "fechaRecepcion"),
    first_year=2013,
    inclusive_end=True,
)
CALLS = Entity(
    "convocatorias",
    DetailSource(CALL_LISTING.name, text("numeroConvocatoria"), "numConv"),
    RecordRules(("codigoConvocatoria",), "fechaRecepcion"),
    first_year=2013,
    inclusive_end=True,
)

FULL_ENTITIES = (
    *PLAIN_CATALOGS,
    *SWEPT_CATALOGS,
    SANCTIONS,
    LARGE_BENEFICIARIES,
    *PLAN_DETAILS,
)
DATED_ENTITIES = (GRANTS, STATE_AID, SMALL_AID, PARTY_GRANTS, CALL_LISTING, CALLS)
DETAIL_ENTITIES = (CALLS, *PLAN_DETAILS)

ENTITIES = {entity.name: entity for entity in (*FULL_ENTITIES, *DATED_ENTITIES)}


def entity_names(kind: str) -> list[str]:
    """Return the names of all entities of the given kind, either ``full`` or ``dated``."""
    entities_by_kind = {"full": FULL_ENTITIES, "dated": DATED_ENTITIES}
    if kind not in entities_by_kind:
        raise ValueError(f"kind must be one of {', '.join(entities_by_kind)}")
    return [entity.name for entity in entities_by_kind[kind]]


def in_entities_sql(column: str, entities: Iterable[Entity]) -> str:
    """Build a SQL predicate that matches a column against the names of the given entities."""
    return f"{column} IN ({', '.join(repr(entity.name) for entity in entities)})"
