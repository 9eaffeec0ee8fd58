"""Fake remote API that serves one record per day for each date-filtered entity, with a page size of two."""

import json
from datetime import date, timedelta

from annals.sources.remote import Response


def _make_dated_records(first, end_exclusive):
    days = (first + timedelta(n) for n in range((end_exclusive - first).days))
    return [
        dict.fromkeys(["id", "idConcesion"], day.toordinal())
        | dict.fromkeys(
            ["fechaAlta", "fechaRegistro", "fechaRecepcion", "numeroConvocatoria"],
            day.isoformat(),
        )
        | {"ayudaEquivalente": 1.0}
        for day in days
    ]


def _make_listing(endpoint, params):
    if "fechaRegInicio" in params:
        return _make_dated_records(
            date.fromisoformat(params["fechaRegInicio"]),
            date.fromisoformat(params["fechaRegFin"]),
        )
    if "fechaDesde" in params:
        return _make_dated_records(
            date.fromisoformat(params["fechaDesde"]),
            date.fromisoformat(params["fechaHasta"]) + timedelta(1),
        )
    if endpoint == "grandesbeneficiarios_busqueda":
        return [
            {"idPersona": 1, "ejercicio": int(year)}
            for year in params["anios"].split(",")
        ]
    return [
        {
            "id": n,
            "numeroConvocatoria": str(n),
            "sancionado": None,
            "fechaSancion": None,
        }
        for n in (1, 2, 3)
    ]


def fetch(endpoint, params, page_no):
    if page_no is not None:
        records = _make_listing(endpoint, params)
        return Response(json.dumps(records[2 * page_no :][:2]), (len(records) + 1) // 2)
    if "numConv" in params:
        return Response(
            json.dumps(
                dict.fromkeys(
                    ["codigoConvocatoria", "fechaRecepcion"], params["numConv"]
                )
            )
        )
    return Response({"1": '{"plan":true}', "2": "<html>", "3": None}[params["idPES"]])
