"""Reference SQL (DuckDB dialect) for the warehouse jobs, by query name.

The warehouse jobs store the outputs of the cleaning and merge steps; their
SQL states the stored contents (or the reported counts) over the raw
extracts registered as views under their table names.
"""

from __future__ import annotations

from cardwise.operators.reference_sql import APPLY_CUSTOMER_CHANGES, CREDIT_CTE, CUSTOMERS_CTE, MONTHLY_STATEMENTS
from cardwise.sources.reference_sql import INGEST_LOANS, SCAN_JSON, PAYLOAD_RECORDS_CTE

LOAD_WAREHOUSE = f"""WITH {CUSTOMERS_CTE}, {CREDIT_CTE}, {PAYLOAD_RECORDS_CTE},
loan AS (SELECT Application_ID FROM records WHERE status_code BETWEEN 200 AND 299 AND Application_ID IS NOT NULL
         GROUP BY Application_ID)
SELECT 'customer' AS table_name, CAST((SELECT count(*) FROM customers) AS BIGINT) AS row_count
UNION ALL SELECT 'branch', CAST((SELECT count(*) FROM bank_branches) AS BIGINT)
UNION ALL SELECT 'credit', CAST((SELECT count(*) FROM credit) AS BIGINT)
UNION ALL SELECT 'loan', CAST((SELECT count(*) FROM loan) AS BIGINT)"""

WRITE_FACT_BY_MONTH = f"""WITH {CREDIT_CTE}
SELECT CAST(year(TIMEID) AS INTEGER) AS year, CAST(month(TIMEID) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS row_count
FROM credit GROUP BY 1, 2"""

_FEED_ROWS_CTE = f"feed_rows AS ({SCAN_JSON})"

MERGE_TXN_DELTA = f"""WITH {CREDIT_CTE}, {_FEED_ROWS_CTE},
last_line AS (SELECT * FROM feed_rows WHERE TRANSACTION_ID IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY file_name DESC, line_no DESC) = 1),
incoming AS (
    SELECT TRANSACTION_ID, CUST_SSN, CREDIT_CARD_NO, BRANCH_CODE, TRANSACTION_TYPE,
           CAST(TRANSACTION_VALUE AS DECIMAL(18,2)) AS TRANSACTION_VALUE,
           CAST(try_strptime(CAST(YEAR AS VARCHAR) || '-' || CAST(MONTH AS VARCHAR) || '-' || CAST(DAY AS VARCHAR),
                             '%Y-%m-%d') AS DATE) AS TIMEID
    FROM last_line)
SELECT * FROM credit WHERE TRANSACTION_ID NOT IN (SELECT TRANSACTION_ID FROM incoming)
UNION ALL
SELECT * FROM incoming"""

CUSTOMER_HISTORY = """WITH versions AS (
    SELECT *, TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) AS ts FROM card_customers
    QUALIFY row_number() OVER (PARTITION BY SSN, TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) ORDER BY LAST_UPDATED DESC) = 1)
SELECT SSN, FIRST_NAME, MIDDLE_NAME, LAST_NAME, CREDIT_CARD_NO, APT_NO, STREET_NAME, CUST_CITY, CUST_STATE,
       CUST_COUNTRY, CUST_ZIP, CUST_PHONE, CUST_EMAIL, LAST_UPDATED,
       timezone('UTC', ts) AS valid_from,
       timezone('UTC', lead(ts) OVER (PARTITION BY SSN ORDER BY ts)) AS valid_to,
       lead(ts) OVER (PARTITION BY SSN ORDER BY ts) IS NULL AS is_current
FROM versions"""

LOAN_TABLE_REFRESH = f"""WITH ingested AS ({INGEST_LOANS}),
received AS (SELECT DISTINCT * FROM loan_apps)
SELECT * FROM received WHERE Application_ID NOT IN (SELECT Application_ID FROM ingested)
UNION ALL
SELECT * FROM ingested"""

SHARED_CARD_HOUSEHOLDS = f"""WITH RECURSIVE {CUSTOMERS_CTE}, {CREDIT_CTE},
edges AS (
    SELECT SSN, CREDIT_CARD_NO AS card FROM customers WHERE CREDIT_CARD_NO IS NOT NULL
    UNION
    SELECT CUST_SSN, CREDIT_CARD_NO FROM credit
    WHERE CREDIT_CARD_NO IS NOT NULL AND CUST_SSN IN (SELECT SSN FROM customers)),
links AS (SELECT DISTINCT a.SSN AS s, b.SSN AS t FROM edges a JOIN edges b ON a.card = b.card),
reach(s, t) AS (SELECT s, t FROM links UNION SELECT r.s, l.t FROM reach r JOIN links l ON r.t = l.s),
groups AS (SELECT s AS SSN, min(t) AS household_id, count(DISTINCT t) AS household_size FROM reach GROUP BY s)
SELECT SSN, household_id, CAST(household_size AS BIGINT) AS household_size FROM groups WHERE household_size >= 2"""

BILL_RESTATEMENTS = f"""WITH old AS ({MONTHLY_STATEMENTS}), merged AS ({MERGE_TXN_DELTA}),
new AS (SELECT CREDIT_CARD_NO, year(TIMEID) AS year, month(TIMEID) AS month, count(*) AS n, sum(TRANSACTION_VALUE) AS v
        FROM merged WHERE CREDIT_CARD_NO IS NOT NULL AND TIMEID IS NOT NULL GROUP BY 1, 2, 3)
SELECT CREDIT_CARD_NO, year, month, txn_count AS old_count, CAST(coalesce(n, 0) AS BIGINT) AS new_count,
       total_value AS old_total, CAST(v AS DECIMAL(18,2)) AS new_total,
       CAST(coalesce(v, 0) - coalesce(total_value, 0) AS DECIMAL(18,2)) AS adjustment
FROM old LEFT JOIN new USING (CREDIT_CARD_NO, year, month)
WHERE txn_count <> coalesce(n, 0) OR total_value IS DISTINCT FROM v"""

# Query name -> SQL, for the warehouse jobs of this package.
REFERENCE_SQL = {
    "load_warehouse": LOAD_WAREHOUSE,
    "write_fact_by_month": WRITE_FACT_BY_MONTH,
    "merge_txn_delta": MERGE_TXN_DELTA,
    "customer_history": CUSTOMER_HISTORY,
    "loan_table_refresh": LOAN_TABLE_REFRESH,
    "apply_customer_changes": APPLY_CUSTOMER_CHANGES,
    "bill_restatements": BILL_RESTATEMENTS,
    "shared_card_households": SHARED_CARD_HOUSEHOLDS,
}
