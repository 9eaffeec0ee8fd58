"""Reference implementation of fetching that replays the recorded source one request at a time."""

from collections import Counter, defaultdict
from datetime import timedelta

from tests.brute_force import basics as b
from tests.brute_force import syncs
from tests.brute_force.syncs import InvalidExtractError, require

LARGE_BENEFICIARIES = "grandesbeneficiarios_busqueda"

ENTITY_KEY_CONFIG = {
    **{entity: key_config for entity, (_, *key_config) in syncs.KEYED_BY.items()},
    **{entity: ((param, "id"), None) for entity, (param, _) in b.SWEEP_PARAMS.items()},
    **dict.fromkeys(b.PLANS, (("idPES",), None)),
    "ayudasestado_busqueda": (("idConcesion",), "fechaAlta"),
    "minimis_busqueda": (("idConcesion",), "fechaRegistro"),
    b.CALLS: (("codigoConvocatoria",), "fechaRecepcion"),
    LARGE_BENEFICIARIES: (("idPersona", "ejercicio"), None),
}


def get_valid_commands(t):
    valid = [
        command
        for command in sorted(t.source_commands)
        if syncs.resolve_command(command)[0] == "ok"
    ]
    return sorted(
        {command.run_ts: command for command in valid}.values(),
        key=lambda command: command.run_ts,
    )


def build_date_queries(command):
    _, _, chunk_start, window_end = syncs.resolve_command(command)
    while chunk_start <= window_end:
        chunk_end = min(chunk_start + timedelta(6), window_end)
        if command.entity.startswith(b.CALLS):
            yield f"fechaDesde={chunk_start}&fechaHasta={chunk_end}"
        else:
            yield f"fechaRegInicio={chunk_start}&fechaRegFin={chunk_end + timedelta(1)}"
        chunk_start = chunk_end + timedelta(1)


class FetchSimulator:
    def __init__(self, t):
        self.replies = {reply[1:6]: reply for reply in sorted(t.source_replies)}
        self.hosts = {reply.host_id for reply in t.source_replies}
        self.histories = defaultdict(list)

    def ask(self, request_type, host, endpoint, query, page_no):
        reply = self.replies.get((host, self.day, endpoint, query, page_no))
        if reply.failures >= 8 if reply else page_no:
            raise InvalidExtractError
        self.counts.update(
            {request_type: 1, "retries": max(reply.failures, 0) if reply else 0}
        )
        return reply

    def scan(self, endpoint, queries):
        """Paginate each query on every host, yielding ``(reply_id, position, host, value)`` per element."""
        for host in self.hosts:
            for query in queries:
                if first := self.ask("pages", host, endpoint, query, 0):
                    rest = [
                        self.ask("pages", host, endpoint, query, n)
                        for n in range(1, first.total_pages or 0)
                    ]
                    for page in [first, *rest]:
                        yield from (
                            (page.reply_id, n, host, v)
                            for n, v in enumerate(
                                require(b.parse_json(page.body, list))
                            )
                        )

    def details(self, command):
        if command.entity == b.CALLS:
            endpoint, key_field, parse, param = (
                "convocatorias_busqueda",
                "numeroConvocatoria",
                b.as_text,
                "numConv",
            )
        else:
            endpoint, key_field, parse, param = (
                "planesestrategicos_busqueda",
                "id",
                b.as_id,
                "idPES",
            )
        listings = self.scan(
            endpoint,
            list(build_date_queries(command)) if command.entity == b.CALLS else [""],
        )
        for host, key in {
            (host, require(parse(b.as_object(value).get(key_field))))
            for *_, host, value in listings
        }:
            reply = self.ask("lookups", host, command.entity, f"{param}={key}", 0)
            if reply and (value := b.parse_json(reply.body)) is not None:
                yield reply.reply_id, 0, host, (
                    value if command.entity == b.CALLS else value | {param: key}
                )
            elif reply and reply.body is not None:
                self.counts["rejected"] += 1

    def fetch(self, command):
        """Return a command's records ordered by reply id and position, so that later duplicates take precedence."""
        self.day, self.counts, entity = command.as_of, Counter(), command.entity
        if entity in (b.CALLS, *b.PLANS):
            elements = self.details(command)
        elif entity in b.SWEEP_PARAMS:
            param, codes = b.SWEEP_PARAMS[entity]
            elements = (
                (*metadata, value | {param: code} if isinstance(value, dict) else value)
                for code in codes
                for *metadata, value in self.scan(entity, [f"{param}={code}"])
            )
        elif entity == LARGE_BENEFICIARIES:
            self.years = [
                b.as_object(value).get("id")
                for *_, value in self.scan("grandesbeneficiarios_anios", [""])
            ]
            elements = self.scan(
                entity,
                [
                    "anios="
                    + ",".join(
                        map(str, sorted({require(b.as_id(y)) for y in self.years}))
                    )
                ],
            )
        else:
            elements = self.scan(
                entity,
                (
                    list(build_date_queries(command))
                    if entity in b.INCREMENTAL_ENTITIES
                    else [""]
                ),
            )
        return [
            value for *_, value in sorted(elements, key=lambda element: element[:2])
        ]

    def run(self, command):
        """Fetch and merge a command's records, and return the run's status and logged counters."""
        try:
            records = [
                syncs.record(v, b.canonical(v), *ENTITY_KEY_CONFIG[command.entity])
                for v in self.fetch(command)
            ]
        except InvalidExtractError:
            return "failed", None, None, None, None
        if command.entity == LARGE_BENEFICIARIES:
            valid_years = set(map(b.canonical, self.years))
            records = [
                r
                for r in records
                if b.canonical(b.parse_json(r.payload)["ejercicio"]) in valid_years
            ]
        _, run_type, window_start, window_end = syncs.resolve_command(command)
        inserted, updated, _, deleted = syncs.apply_scd2_merge(
            self.histories[command.entity],
            records,
            command.run_ts,
            lambda row: run_type == "full"
            or b.within(row.reg_date, window_start, window_end),
        )
        return (
            "success",
            len(records),
            inserted + updated,
            deleted,
            self.counts["rejected"],
        )


def fetch_report(t):
    simulator = FetchSimulator(t)
    for command in get_valid_commands(t):
        try:
            n_records, counts = len(simulator.fetch(command)), simulator.counts
            outcome = (
                None,
                counts["pages"],
                counts["lookups"],
                counts["retries"],
                n_records,
                counts["rejected"],
            )
        except InvalidExtractError:
            outcome = "failed", None, None, None, None, None
        yield command.command_id, command.entity, *outcome
