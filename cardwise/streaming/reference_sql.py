"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

After every record has arrived, a stream's result equals a batch query over
the whole table; these constants state it over the raw extracts registered
as views under their table names.
"""

from __future__ import annotations

from cardwise.operators.reference_sql import APPLY_CUSTOMER_CHANGES, CLEAN_TRANSACTIONS
from cardwise.sources.reference_sql import SCAN_JSON

_FIRST_DELIVERIES_CTE = """first AS (
    SELECT * FROM card_txns
    QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT) = 1),
counted AS (
    SELECT TRANSACTION_ID, BRANCH_CODE, CREDIT_CARD_NO, CAST(TRANSACTION_VALUE AS DECIMAL(18,2)) AS TRANSACTION_VALUE,
           CAST(try_strptime(CAST(YEAR AS VARCHAR) || '-' || CAST(MONTH AS VARCHAR) || '-' || CAST(DAY AS VARCHAR),
                             '%Y-%m-%d') AS DATE) AS TIMEID, LOADED_AT
    FROM first),
on_time AS (SELECT * FROM counted WHERE TIMEID IS NOT NULL
            AND CAST(timezone('UTC', LOADED_AT) AS DATE) - TIMEID <= 3)"""

STREAM_BRANCH_DAILY_TOTALS = f"""WITH {_FIRST_DELIVERIES_CTE}
SELECT BRANCH_CODE, TIMEID, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(TRANSACTION_VALUE) AS DECIMAL(18,2)) AS total_value
FROM on_time GROUP BY 1, 2"""

STREAM_CARD_DAILY_ALERTS = f"""WITH {_FIRST_DELIVERIES_CTE},
per_day AS (SELECT CREDIT_CARD_NO, TIMEID, CAST(sum(TRANSACTION_VALUE) AS DECIMAL(18,2)) AS day_total,
                   CAST(count(*) AS BIGINT) AS txn_count
            FROM on_time WHERE CREDIT_CARD_NO IS NOT NULL GROUP BY 1, 2)
SELECT * FROM per_day WHERE day_total > 2000.00"""

# Query name -> SQL, for the streaming jobs of this package.
REFERENCE_SQL = {
    "stream_txn_feed": SCAN_JSON,
    "stream_txn_upsert": CLEAN_TRANSACTIONS,
    "stream_branch_daily_totals": STREAM_BRANCH_DAILY_TOTALS,
    "stream_card_daily_alerts": STREAM_CARD_DAILY_ALERTS,
    "stream_customer_changes": APPLY_CUSTOMER_CHANGES,
}
