"""Schemas for the landing, history and control tables."""

_LANDING_COLUMNS = "extract_id bigint, fetched_at timestamp"

_HISTORY_SCHEMA = """
    natural_key string, row_hash string, valid_from timestamp, valid_to timestamp, is_current boolean,
    synced_at timestamp, reg_date date, payload string"""

# The first column of a landing table is its ingestion sequence number: higher values arrived later.
SCHEMAS = {
    "extracts": """
        extract_id bigint, entity string, run_type string, run_ts timestamp, window_start date,
        window_end date, fetch_error string""",
    "grant_records": f"""
        record_id bigint, {_LANDING_COLUMNS}, date_from date, date_to date, call_code string, payload string""",
    "aid_pages": f"page_id bigint, {_LANDING_COLUMNS}, request_id bigint, page_no int, total_pages int, body string",
    "minimis_rows": f"""
        record_id bigint, {_LANDING_COLUMNS}, id_concesion bigint, numero_convocatoria string, id_convocatoria bigint,
        id_persona bigint, codigo_concesion string, convocante string, reglamento string,
        sector_producto string, instrumento string, fecha_concesion date, fecha_registro date,
        beneficiario string, sector_actividad string, ayuda_equivalente decimal(18,2)""",
    "listing_records": f"record_id bigint, {_LANDING_COLUMNS}, sweep_value string, payload string",
    "catalog_records": f"record_id bigint, {_LANDING_COLUMNS}, payload string",
    "detail_responses": f"response_id bigint, {_LANDING_COLUMNS}, request_key string, body string",
    "grant_history": _HISTORY_SCHEMA,
    "call_history": _HISTORY_SCHEMA,
    "sync_runs": """
        run_id bigint, table_name string, run_type string, event string, occurred_at timestamp,
        rows_fetched bigint, rows_inserted bigint, rows_soft_deleted bigint, rows_skipped bigint,
        error string""",
    "sync_errors": """
        error_id bigint, run_id bigint, table_name string, context string, content string,
        occurred_at timestamp""",
    "sync_commands": """
        command_id bigint, entity string, as_of date, window_name string, since_text string,
        until_text string""",
    "source_commands": """
        command_id bigint, entity string, as_of date, window_name string, since_text string,
        until_text string, run_ts timestamp""",
    "source_replies": """
        reply_id bigint, host_id bigint, as_of date, endpoint string, params string, page_no int, failures int,
        total_pages int, body string""",
}
