"""Reference SQL (DuckDB) for the bronze ingest of extract lines and the field dictionary.

The statements read the landed tables ``extract_lines``, ``dictionary_lines``
and ``source_specs`` and state what the ingest jobs return.
"""

from __future__ import annotations

from tidewater import schemas
from tidewater.functions import reference_text as t


def _decoded(prefix: str) -> str:
    return f"""decoded AS (
    SELECT file_name, line_no, {t.decode_cp1252('line')} AS text
    FROM extract_lines
    WHERE starts_with(file_name, '{prefix}') AND line_no >= 2
)"""


def _ingest(prefix: str, columns: list[str]) -> str:
    select = ",\n       ".join(f"nullif(f[{i + 1}], '') AS {c}" for i, c in enumerate(columns))
    return f"""WITH {_decoded(prefix)},
fields AS (SELECT string_split(text, ',') AS f FROM decoded)
SELECT {select}
FROM fields
WHERE len(f) = {len(columns)}"""


INGEST_ORDERS_CSV_SQL = _ingest("orders_", schemas.ORDER_COLUMNS)
INGEST_ACCESS_LOG_CSV_SQL = _ingest("access_", schemas.ACCESS_LOG_COLUMNS)


def _rejects(prefix: str, expected: int) -> str:
    return f"""SELECT file_name, CAST(line_no AS BIGINT) AS line_no, CAST(len(string_split(text, ',')) AS INTEGER) AS field_count,
       {expected} AS expected_fields, text AS line
FROM ({_decoded(prefix).split(' AS (', 1)[1].rsplit(')', 1)[0]})
WHERE len(string_split(text, ',')) <> {expected}"""


INGEST_REJECTS_SQL = (
    _rejects("orders_", len(schemas.ORDER_COLUMNS)) + "\nUNION ALL\n" + _rejects("access_", len(schemas.ACCESS_LOG_COLUMNS))
)

_DICTIONARY = f"""dictionary AS (
    SELECT regexp_replace({t.decode_cp1252('line')}, '\\r$', '') AS text
    FROM dictionary_lines WHERE line_no >= 2
),
entries AS (
    SELECT substr(text, 1, strpos(text, ',') - 1) AS field_name, substr(text, strpos(text, ',') + 1) AS field_description
    FROM dictionary WHERE strpos(text, ',') > 0
)"""

INGEST_FIELD_DICTIONARY_SQL = f"WITH {_DICTIONARY}\nSELECT field_name, field_description FROM entries"

_HEADERS = ", ".join("('" + h.replace("'", "''") + "')" for h in schemas.ORDER_FILE_HEADERS)

DICTIONARY_COVERAGE_SQL = f"""WITH {_DICTIONARY},
headers AS (SELECT column_name FROM (VALUES {_HEADERS}) AS h(column_name)),
names AS (SELECT DISTINCT {t.trim('field_name')} AS entry FROM entries)
SELECT column_name, EXISTS (SELECT 1 FROM names WHERE lower(entry) = lower(column_name)) AS described FROM headers
UNION ALL
SELECT entry, CAST(NULL AS BOOLEAN) FROM names WHERE lower(entry) NOT IN (SELECT lower(column_name) FROM headers)"""

LOAD_BRONZE_SQL = f"""WITH lines AS (
    SELECT file_name, len(string_split({t.decode_cp1252('line')}, ',')) AS n
    FROM extract_lines WHERE line_no >= 2
),
{_DICTIONARY}
SELECT 'bronze.supply_chain_data' AS destination,
       CAST(count(*) FILTER (WHERE n = 53) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE n <> 53) AS BIGINT) AS rows_rejected
FROM lines WHERE starts_with(file_name, 'orders_')
UNION ALL
SELECT 'bronze.tokenized_access_logs', count(*) FILTER (WHERE n = 8), count(*) FILTER (WHERE n <> 8)
FROM lines WHERE starts_with(file_name, 'access_')
UNION ALL
SELECT 'etl.field_dictionary', (SELECT count(*) FROM entries), (SELECT count(*) FROM dictionary) - (SELECT count(*) FROM entries)
UNION ALL
SELECT 'etl.source_metadata', (SELECT count(*) FROM source_specs), 0"""
