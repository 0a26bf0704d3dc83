"""Reference SQL (DuckDB dialect) for the feed and loan-payload readers.

Each constant computes one query over the raw tables registered as views
(``txn_feed_lines``, ``loan_payloads``).  DuckDB's JSON functions report the
kind of every value (``json_type``), which states the reading rules
independently of the VARIANT expressions used on Spark.
"""

from __future__ import annotations

from cardwise.sources.tables import FEED_TXN_SCHEMA, LOAN_SCHEMA
from pyspark.sql.types import DoubleType, LongType

_NUMERIC_LOAN_FIELDS = {"Credit_History", "Income", "Loan_Amount", "Loan_Term"}


def _field(src: str, key: str, kind: str) -> str:
    path = f"'$.\"{key}\"'"
    t = f"json_type({src}, {path})"
    text = f"json_extract_string({src}, {path})"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN {text} END AS {key}"
    if kind == "integer":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS BIGINT) END AS {key}"
    if kind == "number":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({text} AS DOUBLE) END AS {key}"
    if kind == "integer_or_digits":
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS BIGINT) "
                f"WHEN {t} = 'VARCHAR' AND regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) "
                f"END AS {key}")
    raise ValueError(kind)


def _fields(src: str, schema, digit_fields=frozenset()) -> str:
    out = []
    for f in schema.fields:
        if isinstance(f.dataType, LongType):
            kind = "integer_or_digits" if f.name in digit_fields else "integer"
        elif isinstance(f.dataType, DoubleType):
            kind = "number"
        else:
            kind = "string"
        out.append(_field(src, f.name, kind))
    return ",\n       ".join(out)


SCAN_JSON = f"""WITH lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM txn_feed_lines),
objects AS (SELECT file_name, line_no, line FROM lines
            WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
SELECT file_name, line_no,
       {_fields('line', FEED_TXN_SCHEMA)}
FROM objects"""

PAYLOAD_RECORDS_CTE = """arrays AS (
    SELECT url, fetched_at, status_code, body FROM loan_payloads
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END),
elements AS (
    SELECT url, fetched_at, status_code, i + 1 AS pos, json_extract(body, '$[' || i || ']') AS e
    FROM arrays, range(CAST(json_array_length(body) AS BIGINT)) t(i)),
records AS (
    SELECT url, timezone('UTC', fetched_at) AS fetched_at, status_code, CAST(pos AS BIGINT) AS pos,
           """ + _fields("e", LOAN_SCHEMA, _NUMERIC_LOAN_FIELDS).replace("\n       ", "\n           ") + """
    FROM elements WHERE json_type(e) = 'OBJECT')"""

_LOAN_COLS = ", ".join(f.name for f in LOAN_SCHEMA.fields)

PARSE_JSON_RECORDS = f"WITH {PAYLOAD_RECORDS_CTE}\nSELECT url, fetched_at, pos, {_LOAN_COLS} FROM records"

INGEST_LOANS = f"""WITH {PAYLOAD_RECORDS_CTE}
SELECT {_LOAN_COLS} FROM records
WHERE status_code BETWEEN 200 AND 299 AND Application_ID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Application_ID ORDER BY fetched_at DESC, url DESC, pos DESC) = 1"""

PAYLOAD_ERRORS = """SELECT url, timezone('UTC', fetched_at) AS fetched_at, status_code,
       CASE WHEN status_code IS NULL THEN 'no_response'
            WHEN status_code NOT BETWEEN 200 AND 299 THEN 'http_error'
            ELSE 'bad_body' END AS problem
FROM loan_payloads
WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299
   OR NOT CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
   OR body IS NULL"""

INGEST_STATUS = "SELECT status_code, CAST(count(*) AS BIGINT) AS calls FROM loan_payloads GROUP BY status_code"

FEED_FILE_AUDIT = """WITH lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM txn_feed_lines),
p AS (SELECT file_name, line_no, line,
             CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok FROM lines),
t AS (SELECT file_name, line_no, ok,
             CASE WHEN ok THEN (CASE WHEN json_type(line, '$."TRANSACTION_ID"') IN ('BIGINT', 'UBIGINT')
                                     THEN TRY_CAST(json_extract_string(line, '$."TRANSACTION_ID"') AS BIGINT) END)
             END AS tid
      FROM p),
last AS (SELECT file_name, line_no FROM t WHERE tid IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY tid ORDER BY file_name DESC, line_no DESC) = 1)
SELECT t.file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS parsed,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS quarantined,
       CAST(count(*) FILTER (WHERE ok AND tid IS NULL) AS BIGINT) AS without_id,
       CAST(count(*) FILTER (WHERE l.line_no IS NOT NULL) AS BIGINT) AS applied,
       CAST(count(*) FILTER (WHERE tid IS NOT NULL AND l.line_no IS NULL) AS BIGINT) AS superseded
FROM t LEFT JOIN last l ON l.file_name = t.file_name AND l.line_no = t.line_no
GROUP BY t.file_name"""

# Query name -> SQL, for the readers of this package.
REFERENCE_SQL = {
    "scan_json": SCAN_JSON,
    "parse_json_records": PARSE_JSON_RECORDS,
    "ingest_loans": INGEST_LOANS,
    "payload_errors": PAYLOAD_ERRORS,
    "ingest_status": INGEST_STATUS,
    "feed_file_audit": FEED_FILE_AUDIT,
}
