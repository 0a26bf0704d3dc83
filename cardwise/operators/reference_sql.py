"""Reference SQL (DuckDB dialect) stating what the reports return.

Each constant computes one report over the raw extracts registered as views
under their table names (``bank_branches``, ``card_customers``,
``card_txns``, ``loan_apps``, ``cust_edits``), with the default parameters
of ``cardwise.plans.jobs``.  The tests run the Spark report and the SQL on
the same tables and compare the rows.  The SQL is deliberately written the
plain way (windows with ``row_number``, correlated subqueries, spines) so it
checks the Spark plans rather than repeating them.
"""

from __future__ import annotations

from cardwise.functions.columns import TRANSACTION_TYPES
from cardwise.operators.cleanse import CUSTOMER_COLUMNS


def mask_sql(expr: str) -> str:
    """SQL text masking a phone as ``(ddd)ddd-dddd``; NULL stays NULL (``||`` propagates it)."""
    return f"('(' || substr({expr}, 1, 3) || ')' || substr({expr}, 4, 3) || '-' || substr({expr}, 7, 4))"


def title_case_sql(expr: str) -> str:
    """SQL text upper-casing the first letter of every space-separated word, the rest lower case."""
    return (f"array_to_string(list_transform(string_split(lower({expr}), ' '), "
            f"lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')")


_SYNTHETIC = ("substr(CAST(c.CUST_PHONE AS VARCHAR), 1, 2) || substr(h.HOME_BRANCH_PHONE, 3, 3) || "
              "substr(CAST(c.CUST_PHONE AS VARCHAR), 3, 7)")

# Common table expressions shared by the queries below.
LATEST_TXNS_CTE = """latest_txns AS (
    SELECT * FROM card_txns
    QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
)"""

CREDIT_CTE = LATEST_TXNS_CTE + """,
credit AS (
    SELECT TRANSACTION_ID, CUST_SSN, CREDIT_CARD_NO, BRANCH_CODE, TRANSACTION_TYPE,
           CAST(TRANSACTION_VALUE AS DECIMAL(18,2)) AS TRANSACTION_VALUE,
           CAST(try_strptime(CAST(YEAR AS VARCHAR) || '-' || CAST(MONTH AS VARCHAR) || '-' || CAST(DAY AS VARCHAR),
                             '%Y-%m-%d') AS DATE) AS TIMEID
    FROM latest_txns
)"""

LATEST_CUSTOMERS_CTE = """latest_customers AS (
    SELECT * FROM card_customers
    QUALIFY row_number() OVER (PARTITION BY SSN
                               ORDER BY TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) DESC NULLS LAST, LAST_UPDATED DESC) = 1
)"""

HOME_CTE = """home AS (
    SELECT BRANCH_STATE, BRANCH_CODE AS HOME_BRANCH_CODE, BRANCH_PHONE AS HOME_BRANCH_PHONE FROM bank_branches
    QUALIFY row_number() OVER (PARTITION BY BRANCH_STATE ORDER BY BRANCH_CODE) = 1
)"""

CUSTOMERS_CTE = LATEST_CUSTOMERS_CTE + ",\n" + HOME_CTE + f""",
customers AS (
    SELECT c.SSN, {title_case_sql('c.FIRST_NAME')} AS FIRST_NAME, lower(c.MIDDLE_NAME) AS MIDDLE_NAME,
           {title_case_sql('c.LAST_NAME')} AS LAST_NAME, c.CREDIT_CARD_NO,
           concat_ws(',', c.APT_NO, c.STREET_NAME) AS FULL_STREET_ADDRESS,
           c.CUST_CITY, c.CUST_STATE, c.CUST_COUNTRY, c.CUST_ZIP,
           {mask_sql(_SYNTHETIC)} AS CUST_PHONE, c.CUST_EMAIL, c.LAST_UPDATED
    FROM latest_customers c LEFT JOIN home h ON c.CUST_STATE = h.BRANCH_STATE
)"""

CLEAN_BRANCHES_CTE = f"""clean_branches AS (
    SELECT BRANCH_CODE, BRANCH_NAME, BRANCH_STREET, BRANCH_CITY, BRANCH_STATE,
           CASE WHEN BRANCH_ZIP IS NULL THEN '99999'
                WHEN length(CAST(BRANCH_ZIP AS VARCHAR)) < 5 THEN lpad(CAST(BRANCH_ZIP AS VARCHAR), 5, '0')
                ELSE CAST(BRANCH_ZIP AS VARCHAR) END AS BRANCH_ZIP,
           {mask_sql('BRANCH_PHONE')} AS BRANCH_PHONE, LAST_UPDATED
    FROM bank_branches
)"""

TYPE_SPINE_CTE = "type_spine(TRANSACTION_TYPE, ord) AS (VALUES " + ", ".join(
    f"('{t}', {i})" for i, t in enumerate(TRANSACTION_TYPES + ["ALL"])) + ")"

LISTED_TYPES = ", ".join(f"'{t}'" for t in TRANSACTION_TYPES)

CREDIT_COLS = "TRANSACTION_ID, CUST_SSN, CREDIT_CARD_NO, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE, TIMEID"


def _half_up_pct(part: str, whole: str) -> str:
    """100 * part / whole rounded half up to two decimals, exact integer arithmetic."""
    return f"CAST(((20000 * ({part}) + ({whole})) // nullif(2 * ({whole}), 0)) / 100.0 AS DECIMAL(5,2))"


# ------------------------------------------------------------- cleaning

CLEAN_BRANCHES = f"WITH {CLEAN_BRANCHES_CTE} SELECT * FROM clean_branches"

CLEAN_TRANSACTIONS = f"WITH {CREDIT_CTE} SELECT * FROM credit"

CLEAN_CUSTOMERS = f"WITH {CUSTOMERS_CTE} SELECT * FROM customers"

DEDUP_BY_KEY = f"WITH {LATEST_CUSTOMERS_CTE} SELECT * FROM latest_customers"

ENRICH_CUSTOMER_PHONE = f"""WITH {LATEST_CUSTOMERS_CTE}, {HOME_CTE}
SELECT c.SSN, c.CUST_STATE, h.HOME_BRANCH_CODE, {mask_sql(_SYNTHETIC)} AS CUST_PHONE
FROM latest_customers c LEFT JOIN home h ON c.CUST_STATE = h.BRANCH_STATE"""

# ---------------------------------------------------------- menu reports

TXNS_BY_ZIP_MONTH = f"""WITH {CUSTOMERS_CTE}, {CREDIT_CTE}
SELECT c.FIRST_NAME, c.MIDDLE_NAME, c.LAST_NAME, c.CREDIT_CARD_NO, c.FULL_STREET_ADDRESS, c.CUST_CITY, c.CUST_STATE,
       c.CUST_COUNTRY, c.CUST_ZIP, c.CUST_PHONE, c.CUST_EMAIL, c.LAST_UPDATED,
       t.TRANSACTION_ID, t.CUST_SSN, t.BRANCH_CODE, t.TRANSACTION_TYPE, t.TRANSACTION_VALUE, t.TIMEID
FROM customers c JOIN credit t ON c.SSN = t.CUST_SSN
WHERE c.CUST_ZIP = '39252' AND year(t.TIMEID) = 2021 AND month(t.TIMEID) = 6
ORDER BY t.TIMEID DESC, t.TRANSACTION_ID"""

TYPE_TOTALS = f"""WITH {CREDIT_CTE}
SELECT CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(TRANSACTION_VALUE) AS DECIMAL(18,2)) AS total_value
FROM credit WHERE TRANSACTION_TYPE = 'Gas'"""

TXNS_BY_TYPE = f"""WITH {CREDIT_CTE}
SELECT {CREDIT_COLS} FROM credit WHERE TRANSACTION_TYPE = 'Gas' ORDER BY TRANSACTION_ID LIMIT 20"""

STATE_TYPE_TOTALS = f"""WITH {CREDIT_CTE}, {TYPE_SPINE_CTE},
t AS (SELECT * FROM credit WHERE BRANCH_CODE IN (SELECT BRANCH_CODE FROM bank_branches WHERE BRANCH_STATE = 'WA'))
SELECT s.TRANSACTION_TYPE,
       (SELECT CAST(count(*) AS BIGINT) FROM t WHERE s.TRANSACTION_TYPE = 'ALL' OR t.TRANSACTION_TYPE = s.TRANSACTION_TYPE) AS txn_count,
       (SELECT CAST(sum(TRANSACTION_VALUE) AS DECIMAL(18,2)) FROM t
         WHERE s.TRANSACTION_TYPE = 'ALL' OR t.TRANSACTION_TYPE = s.TRANSACTION_TYPE) AS total_value
FROM type_spine s ORDER BY s.ord"""

STATE_TYPE_TOTALS_ALL = f"""WITH {CREDIT_CTE}, {TYPE_SPINE_CTE},
t AS (SELECT c.*, b.BRANCH_STATE FROM credit c JOIN bank_branches b ON c.BRANCH_CODE = b.BRANCH_CODE),
states AS (SELECT DISTINCT BRANCH_STATE FROM bank_branches)
SELECT st.BRANCH_STATE, s.TRANSACTION_TYPE,
       (SELECT CAST(count(*) AS BIGINT) FROM t WHERE t.BRANCH_STATE = st.BRANCH_STATE
           AND (s.TRANSACTION_TYPE = 'ALL' OR t.TRANSACTION_TYPE = s.TRANSACTION_TYPE)) AS txn_count,
       (SELECT CAST(sum(TRANSACTION_VALUE) AS DECIMAL(18,2)) FROM t WHERE t.BRANCH_STATE = st.BRANCH_STATE
           AND (s.TRANSACTION_TYPE = 'ALL' OR t.TRANSACTION_TYPE = s.TRANSACTION_TYPE)) AS total_value
FROM states st, type_spine s ORDER BY st.BRANCH_STATE, s.ord"""

TXNS_BY_BRANCH_STATE = f"""WITH {CLEAN_BRANCHES_CTE}, {CREDIT_CTE}
SELECT b.BRANCH_CODE, b.BRANCH_NAME, b.BRANCH_STREET, b.BRANCH_CITY, b.BRANCH_STATE, b.BRANCH_ZIP, b.BRANCH_PHONE,
       b.LAST_UPDATED, t.TRANSACTION_ID, t.CUST_SSN, t.CREDIT_CARD_NO, t.TRANSACTION_TYPE, t.TRANSACTION_VALUE, t.TIMEID
FROM clean_branches b LEFT JOIN credit t ON b.BRANCH_CODE = t.BRANCH_CODE
WHERE b.BRANCH_STATE = 'WA'"""

CUSTOMER_LOOKUP = f"WITH {CUSTOMERS_CTE} SELECT * FROM customers WHERE SSN = 100000001"

MONTHLY_BILL_LINES = f"""WITH {CREDIT_CTE}
SELECT {CREDIT_COLS} FROM credit
WHERE CREDIT_CARD_NO = '4000000000000017' AND TIMEID BETWEEN DATE '2021-06-01' AND DATE '2021-06-30'
ORDER BY TIMEID DESC, TRANSACTION_ID"""

MONTHLY_BILL_TOTAL = f"""WITH {CREDIT_CTE}
SELECT CAST(sum(TRANSACTION_VALUE) AS DECIMAL(18,2)) AS total_value FROM credit
WHERE CREDIT_CARD_NO = '4000000000000017' AND TIMEID BETWEEN DATE '2021-06-01' AND DATE '2021-06-30'"""

CUSTOMER_TXNS_BETWEEN = f"""WITH {CREDIT_CTE}
SELECT {CREDIT_COLS} FROM credit
WHERE CUST_SSN = 100000001 AND TIMEID BETWEEN DATE '2019-01-01' AND DATE '2022-12-31'
ORDER BY TIMEID DESC, TRANSACTION_ID"""

TYPE_RANKING = f"""WITH {CREDIT_CTE},
agg AS (SELECT TRANSACTION_TYPE, CAST(count(*) AS BIGINT) AS txn_count,
               CAST(coalesce(sum(TRANSACTION_VALUE), 0) AS DECIMAL(18,2)) AS total_value
        FROM credit WHERE TRANSACTION_TYPE IS NOT NULL GROUP BY TRANSACTION_TYPE)
SELECT TRANSACTION_TYPE, txn_count, total_value,
       TRANSACTION_TYPE = (SELECT TRANSACTION_TYPE FROM agg ORDER BY txn_count DESC, TRANSACTION_TYPE LIMIT 1) AS is_top_by_count,
       TRANSACTION_TYPE = (SELECT TRANSACTION_TYPE FROM agg ORDER BY total_value DESC, TRANSACTION_TYPE LIMIT 1) AS is_top_by_value
FROM agg"""

CUSTOMERS_BY_STATE = f"""WITH {CUSTOMERS_CTE}
SELECT CUST_STATE, CAST(count(*) AS BIGINT) AS customer_count FROM customers WHERE CUST_STATE IS NOT NULL
GROUP BY CUST_STATE ORDER BY customer_count DESC, CUST_STATE"""

TOP_CUSTOMERS = f"""WITH {CREDIT_CTE},
agg AS (SELECT CUST_SSN, CAST(coalesce(sum(TRANSACTION_VALUE), 0) AS DECIMAL(18,2)) AS total_value
        FROM credit GROUP BY CUST_SSN)
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, CUST_SSN) AS BIGINT) AS rank, CUST_SSN, total_value
FROM agg ORDER BY rank LIMIT 10"""

TOP_MONTHS = f"""WITH {CREDIT_CTE},
agg AS (SELECT CAST(month(TIMEID) AS BIGINT) AS month, CAST(count(*) AS BIGINT) AS txn_count
        FROM credit WHERE TIMEID IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY txn_count DESC, month) AS BIGINT) AS rank, month, txn_count
FROM agg ORDER BY rank LIMIT 3"""

HEALTHCARE_BY_BRANCH = f"""WITH {CREDIT_CTE}
SELECT BRANCH_CODE, CAST(coalesce(sum(TRANSACTION_VALUE), 0) AS DECIMAL(18,2)) AS total_value
FROM credit WHERE TRANSACTION_TYPE = 'Healthcare' GROUP BY BRANCH_CODE ORDER BY BRANCH_CODE"""

TOP_HEALTHCARE_BRANCHES = f"""WITH {CREDIT_CTE},
agg AS (SELECT BRANCH_CODE, CAST(coalesce(sum(TRANSACTION_VALUE), 0) AS DECIMAL(18,2)) AS total_value
        FROM credit WHERE TRANSACTION_TYPE = 'Healthcare' GROUP BY BRANCH_CODE),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY total_value DESC, BRANCH_CODE) AS BIGINT) AS rank, BRANCH_CODE, total_value
           FROM agg)
SELECT * FROM ranked WHERE rank <= 10 ORDER BY BRANCH_CODE"""

# ----------------------------------------------------------------- loans

_APPS_CTE = "apps AS (SELECT DISTINCT * FROM loan_apps)"


def _cohort_sql(cohort: str, hit: str, hit_label: str, miss_label: str) -> str:
    return f"""WITH {_APPS_CTE},
c AS (SELECT count(*) FILTER (WHERE {cohort}) AS n, count(*) FILTER (WHERE {cohort} AND {hit}) AS h FROM apps)
SELECT '{hit_label}' AS outcome, CAST(h AS BIGINT) AS applications, {_half_up_pct('h', 'n')} AS pct FROM c
UNION ALL
SELECT '{miss_label}', CAST(n - h AS BIGINT), {_half_up_pct('n - h', 'n')} FROM c"""


SELF_EMPLOYED_APPROVAL = _cohort_sql("Self_Employed = 'Yes'", "Application_Status = 'Y'", "approved", "not_approved")

MARRIED_MALE_REJECTION = _cohort_sql("Married = 'Yes' AND Gender = 'Male'", "Application_Status = 'N'",
                                     "rejected", "not_rejected")

APPROVED_SELF_EMPLOYED = "SELECT DISTINCT * FROM loan_apps WHERE Self_Employed = 'Yes' AND Application_Status = 'Y'"

_SEGMENTS = ["Gender", "Married", "Dependents", "Education", "Self_Employed", "Credit_History", "Property_Area"]

LOAN_APPROVAL_BY_SEGMENT = f"WITH {_APPS_CTE},\nsegments AS (\n" + "\nUNION ALL\n".join(
    [f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, Application_Status FROM apps" for d in _SEGMENTS]
    + ["SELECT 'ALL', CAST(NULL AS VARCHAR), Application_Status FROM apps"]) + f"""
)
SELECT dimension, value, CAST(count(*) AS BIGINT) AS applications,
       CAST(count(*) FILTER (WHERE Application_Status = 'Y') AS BIGINT) AS approved,
       CAST(count(*) FILTER (WHERE Application_Status = 'N') AS BIGINT) AS rejected,
       {_half_up_pct("count(*) FILTER (WHERE Application_Status = 'Y')", 'count(*)')} AS approval_pct
FROM segments GROUP BY dimension, value"""

# ------------------------------------------------------------- analytics

CUSTOMER_STATE_TYPE_TOTALS = f"""WITH {CUSTOMERS_CTE}, {CREDIT_CTE}, {TYPE_SPINE_CTE},
t AS (SELECT c.CUST_STATE, x.* FROM customers c JOIN credit x ON c.SSN = x.CUST_SSN),
states AS (SELECT DISTINCT CUST_STATE FROM customers WHERE CUST_STATE IS NOT NULL)
SELECT st.CUST_STATE, s.TRANSACTION_TYPE,
       (SELECT CAST(count(*) AS BIGINT) FROM t WHERE t.CUST_STATE = st.CUST_STATE
           AND (s.TRANSACTION_TYPE = 'ALL' OR t.TRANSACTION_TYPE = s.TRANSACTION_TYPE)) AS txn_count,
       (SELECT CAST(sum(TRANSACTION_VALUE) AS DECIMAL(18,2)) FROM t WHERE t.CUST_STATE = st.CUST_STATE
           AND (s.TRANSACTION_TYPE = 'ALL' OR t.TRANSACTION_TYPE = s.TRANSACTION_TYPE)) AS total_value
FROM states st, type_spine s ORDER BY st.CUST_STATE, s.ord"""

TYPE_MONTH_GROWTH = f"""WITH {CREDIT_CTE},
listed AS (SELECT * FROM credit WHERE TIMEID IS NOT NULL AND TRANSACTION_TYPE IN ({LISTED_TYPES})),
months AS (SELECT CAST(unnest(generate_series(min(date_trunc('month', TIMEID)), max(date_trunc('month', TIMEID)),
                                              INTERVAL 1 MONTH)) AS DATE) AS m FROM listed),
types AS (SELECT unnest([{LISTED_TYPES}]) AS TRANSACTION_TYPE),
agg AS (SELECT TRANSACTION_TYPE, CAST(date_trunc('month', TIMEID) AS DATE) AS m, sum(TRANSACTION_VALUE) AS v
        FROM listed GROUP BY 1, 2),
filled AS (SELECT t.TRANSACTION_TYPE, mo.m, CAST(coalesce(a.v, 0) AS DECIMAL(18,2)) AS total_value
           FROM types t CROSS JOIN months mo LEFT JOIN agg a ON a.TRANSACTION_TYPE = t.TRANSACTION_TYPE AND a.m = mo.m),
lagged AS (SELECT *, lag(total_value) OVER (PARTITION BY TRANSACTION_TYPE ORDER BY m) AS prev_value FROM filled)
SELECT TRANSACTION_TYPE, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, total_value,
       CAST(prev_value AS DECIMAL(18,2)) AS prev_value,
       CASE WHEN prev_value <> 0 THEN 100.0 * (CAST(total_value AS DOUBLE) - CAST(prev_value AS DOUBLE))
                                      / CAST(prev_value AS DOUBLE) END AS change_pct
FROM lagged"""

BILL_RUNNING_BALANCE = f"""WITH {CREDIT_CTE},
lines AS (SELECT * FROM credit WHERE CREDIT_CARD_NO IS NOT NULL AND TIMEID IS NOT NULL)
SELECT TRANSACTION_ID, CREDIT_CARD_NO, TIMEID, TRANSACTION_VALUE,
       CAST(row_number() OVER w AS BIGINT) AS line_no,
       CASE WHEN count(TRANSACTION_VALUE) OVER w > 0 THEN CAST(sum(TRANSACTION_VALUE) OVER w AS DECIMAL(18,2)) END
           AS running_total
FROM lines
WINDOW w AS (PARTITION BY CREDIT_CARD_NO, year(TIMEID), month(TIMEID) ORDER BY TIMEID, TRANSACTION_ID
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

BRANCH_SHARE_OF_STATE = f"""WITH {CREDIT_CTE},
b AS (SELECT br.BRANCH_CODE, br.BRANCH_STATE,
             CAST(coalesce((SELECT sum(TRANSACTION_VALUE) FROM credit c WHERE c.BRANCH_CODE = br.BRANCH_CODE), 0)
                  AS DECIMAL(18,2)) AS branch_value
      FROM bank_branches br),
s AS (SELECT *, CAST(sum(branch_value) OVER (PARTITION BY BRANCH_STATE) AS DECIMAL(18,2)) AS state_value FROM b)
SELECT BRANCH_CODE, BRANCH_STATE, branch_value, state_value,
       CASE WHEN state_value <> 0 THEN 100.0 * CAST(branch_value AS DOUBLE) / CAST(state_value AS DOUBLE) END
           AS share_pct
FROM s"""

DORMANT_CUSTOMERS = f"""WITH {CUSTOMERS_CTE}, {CREDIT_CTE},
ref AS (SELECT CAST(max(TIMEID) - INTERVAL 12 MONTH AS DATE) AS cutoff FROM credit),
last AS (SELECT CUST_SSN, max(TIMEID) AS last_date FROM credit GROUP BY CUST_SSN)
SELECT c.SSN, l.last_date FROM customers c LEFT JOIN last l ON l.CUST_SSN = c.SSN
WHERE NOT EXISTS (SELECT 1 FROM credit t WHERE t.CUST_SSN = c.SSN AND t.TIMEID > (SELECT cutoff FROM ref))"""

TOP_CUSTOMERS_BY_STATE = f"""WITH {CUSTOMERS_CTE}, {CREDIT_CTE},
tot AS (SELECT c.CUST_STATE, c.SSN, CAST(coalesce(sum(t.TRANSACTION_VALUE), 0) AS DECIMAL(18,2)) AS total_value
        FROM customers c JOIN credit t ON c.SSN = t.CUST_SSN WHERE c.CUST_STATE IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT CUST_STATE, CAST(row_number() OVER (PARTITION BY CUST_STATE ORDER BY total_value DESC, SSN) AS BIGINT)
                  AS rank, SSN, total_value FROM tot)
SELECT * FROM ranked WHERE rank <= 3"""

CUSTOMER_SPEND_PROFILE = f"""WITH {CUSTOMERS_CTE}, {CREDIT_CTE},
per_type AS (SELECT CUST_SSN, TRANSACTION_TYPE, count(*) AS n FROM credit WHERE TRANSACTION_TYPE IS NOT NULL
             GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY CUST_SSN ORDER BY n DESC, TRANSACTION_TYPE) = 1)
SELECT c.SSN,
       CAST((SELECT count(*) FROM credit t WHERE t.CUST_SSN = c.SSN) AS BIGINT) AS txn_count,
       CAST(coalesce((SELECT sum(TRANSACTION_VALUE) FROM credit t WHERE t.CUST_SSN = c.SSN), 0) AS DECIMAL(18,2))
           AS total_value,
       (SELECT min(TIMEID) FROM credit t WHERE t.CUST_SSN = c.SSN) AS first_date,
       (SELECT max(TIMEID) FROM credit t WHERE t.CUST_SSN = c.SSN) AS last_date,
       p.TRANSACTION_TYPE AS top_type
FROM customers c LEFT JOIN per_type p ON p.CUST_SSN = c.SSN"""

TXN_OUTLIERS = f"""WITH {CREDIT_CTE},
v AS (SELECT * FROM credit WHERE TRANSACTION_VALUE IS NOT NULL),
sums AS (SELECT CUST_SSN, count(*) AS n, sum(TRANSACTION_VALUE) AS sx,
                sum(TRANSACTION_VALUE * TRANSACTION_VALUE) AS sxx
         FROM v GROUP BY CUST_SSN HAVING count(*) >= 5),
s AS (SELECT CUST_SSN, CAST(sx AS DOUBLE) / CAST(n AS DOUBLE) AS customer_mean,
             sqrt(CAST(n * sxx - sx * sx AS DOUBLE) / (CAST(n AS DOUBLE) * CAST(n AS DOUBLE))) AS customer_sd
      FROM sums)
SELECT v.TRANSACTION_ID, v.CUST_SSN, v.TRANSACTION_VALUE, s.customer_mean, s.customer_sd
FROM v JOIN s ON v.CUST_SSN = s.CUST_SSN
WHERE CAST(v.TRANSACTION_VALUE AS DOUBLE) > s.customer_mean + 3 * s.customer_sd"""

ZIP_MONTH_ACTIVITY = f"""WITH {CUSTOMERS_CTE}, {CREDIT_CTE}
SELECT c.CUST_ZIP, CAST(year(t.TIMEID) AS INTEGER) AS year, CAST(month(t.TIMEID) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS txn_count, CAST(count(DISTINCT c.SSN) AS BIGINT) AS customer_count,
       CAST(sum(t.TRANSACTION_VALUE) AS DECIMAL(18,2)) AS total_value
FROM customers c JOIN credit t ON c.SSN = t.CUST_SSN
WHERE c.CUST_ZIP IS NOT NULL AND t.TIMEID IS NOT NULL GROUP BY 1, 2, 3"""

MONTHLY_STATEMENTS = f"""WITH {CREDIT_CTE}
SELECT CREDIT_CARD_NO, CAST(year(TIMEID) AS INTEGER) AS year, CAST(month(TIMEID) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(TRANSACTION_VALUE) AS DECIMAL(18,2)) AS total_value
FROM credit WHERE CREDIT_CARD_NO IS NOT NULL AND TIMEID IS NOT NULL GROUP BY 1, 2, 3"""

BRANCH_MONTH_TYPE_TOTALS = f"""WITH {CREDIT_CTE}
SELECT BRANCH_CODE, CAST(year(TIMEID) AS INTEGER) AS year, CAST(month(TIMEID) AS INTEGER) AS month, TRANSACTION_TYPE,
       CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(TRANSACTION_VALUE) AS DECIMAL(18,2)) AS total_value
FROM credit WHERE TIMEID IS NOT NULL GROUP BY 1, 2, 3, 4"""

TYPE_MONTH_PIVOT = f"""WITH {CREDIT_CTE}
SELECT CAST(year(TIMEID) AS INTEGER) AS year, CAST(month(TIMEID) AS INTEGER) AS month,
""" + ",\n".join(f"       CAST(sum(TRANSACTION_VALUE) FILTER (WHERE TRANSACTION_TYPE = '{t}') AS DECIMAL(18,2)) AS {t}"
                 for t in TRANSACTION_TYPES) + """,
       CAST(sum(TRANSACTION_VALUE) AS DECIMAL(18,2)) AS all_types
FROM credit WHERE TIMEID IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

LATE_ARRIVALS = """WITH rows AS (SELECT DISTINCT * FROM card_txns),
dated AS (SELECT BRANCH_CODE, LOADED_AT,
                 CAST(try_strptime(CAST(YEAR AS VARCHAR) || '-' || CAST(MONTH AS VARCHAR) || '-' || CAST(DAY AS VARCHAR),
                                   '%Y-%m-%d') AS DATE) AS d
          FROM rows),
delays AS (SELECT BRANCH_CODE, CAST(timezone('UTC', LOADED_AT) AS DATE) - d AS delay FROM dated WHERE d IS NOT NULL)
SELECT BRANCH_CODE, CAST(count(*) AS BIGINT) AS delivered_rows,
       CAST(count(*) FILTER (WHERE delay > 3) AS BIGINT) AS late_rows, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM delays GROUP BY BRANCH_CODE"""

# --------------------------------------------------------------- quality


def _rules(checks: list[tuple[str, str]]) -> str:
    conds = {
        "zip": "coalesce(regexp_full_match({c}, '[0-9]{{5}}'), false)",
        "ssn": "coalesce(regexp_full_match(CAST({c} AS VARCHAR), '[0-9]{{9}}'), false)",
        "state": "coalesce(regexp_full_match({c}, '[A-Za-z]{{2}}'), false)",
        "card": "coalesce(regexp_full_match({c}, '[0-9]{{16}}'), false)",
        "type": "coalesce(lower({c}) IN (" + ", ".join(f"'{t.lower()}'" for t in TRANSACTION_TYPES) + "), false)",
        "date": "coalesce(year({c}) BETWEEN 1900 AND 2099, false)",
    }
    items = ", ".join(f"CASE WHEN NOT {conds[r].format(c=c)} THEN '{r}' END" for r, c in checks)
    return f"list_sort(list_distinct(list_filter([{items}], lambda x: x IS NOT NULL)))"


VALIDATE_FORMATS = f"""WITH {CUSTOMERS_CTE}, {CLEAN_BRANCHES_CTE}, {CREDIT_CTE},
tagged AS (
    SELECT 'customer' AS table_name, CAST(SSN AS BIGINT) AS row_key,
           {_rules([("ssn", "SSN"), ("zip", "CUST_ZIP"), ("state", "CUST_STATE"), ("card", "CREDIT_CARD_NO")])} AS failed_rules
    FROM customers
    UNION ALL
    SELECT 'branch', CAST(BRANCH_CODE AS BIGINT), {_rules([("zip", "BRANCH_ZIP"), ("state", "BRANCH_STATE")])}
    FROM clean_branches
    UNION ALL
    SELECT 'credit', CAST(TRANSACTION_ID AS BIGINT),
           {_rules([("ssn", "CUST_SSN"), ("card", "CREDIT_CARD_NO"), ("type", "TRANSACTION_TYPE"), ("date", "TIMEID")])}
    FROM credit)
SELECT * FROM tagged WHERE len(failed_rules) > 0"""

STAGE_COUNTS = f"""WITH {CUSTOMERS_CTE}, {CLEAN_BRANCHES_CTE}, {CREDIT_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{stage}' AS stage, CAST((SELECT count(*) FROM {src}) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {src})) AS BIGINT) AS distinct_count"
    for stage, src in [("raw_customer", "card_customers"), ("clean_customer", "customers"),
                       ("raw_branch", "bank_branches"), ("clean_branch", "clean_branches"),
                       ("raw_credit", "card_txns"), ("clean_credit", "credit")])

_FLAGGED_CTE = """flagged AS (
    SELECT t.*, t.CUST_SSN NOT IN (SELECT SSN FROM card_customers WHERE SSN IS NOT NULL) AS missing_customer,
           t.BRANCH_CODE NOT IN (SELECT BRANCH_CODE FROM bank_branches) AS missing_branch
    FROM credit t)"""

TXN_QUARANTINE = f"""WITH {CREDIT_CTE}, {_FLAGGED_CTE},
r AS (SELECT TRANSACTION_ID, list_sort(list_filter([
        CASE WHEN TIMEID IS NULL THEN 'bad_date' END,
        CASE WHEN TRANSACTION_TYPE IS NULL OR TRANSACTION_TYPE NOT IN ({LISTED_TYPES}) THEN 'unknown_type' END,
        CASE WHEN TRANSACTION_VALUE IS NULL THEN 'no_value' END,
        CASE WHEN TRANSACTION_VALUE < 0 THEN 'negative_value' END,
        CASE WHEN CREDIT_CARD_NO IS NULL THEN 'no_card' END,
        CASE WHEN missing_customer THEN 'unknown_customer' END,
        CASE WHEN missing_branch THEN 'unknown_branch' END], lambda x: x IS NOT NULL)) AS reasons
      FROM flagged)
SELECT * FROM r WHERE len(reasons) > 0"""

ORPHAN_TRANSACTIONS = f"""WITH {CREDIT_CTE}, {_FLAGGED_CTE}
SELECT TRANSACTION_ID, CUST_SSN, BRANCH_CODE, missing_customer, missing_branch FROM flagged
WHERE missing_customer OR missing_branch"""

_PROFILED = [
    ("card_customers", ["SSN", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "CREDIT_CARD_NO", "APT_NO", "STREET_NAME",
                        "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL", "LAST_UPDATED"]),
    ("card_txns", ["TRANSACTION_ID", "CUST_SSN", "CREDIT_CARD_NO", "BRANCH_CODE", "TRANSACTION_TYPE",
                   "TRANSACTION_VALUE", "DAY", "MONTH", "YEAR", "LOADED_AT"]),
]

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) - count({col}) AS BIGINT) AS null_count, CAST(count(DISTINCT {col}) AS BIGINT) AS distinct_count "
    f"FROM {table}"
    for table, cols in _PROFILED for col in cols)

CARD_OWNER_MISMATCH = f"""WITH {CUSTOMERS_CTE}, {CREDIT_CTE}
SELECT t.TRANSACTION_ID, t.CUST_SSN, t.CREDIT_CARD_NO AS txn_card, c.CREDIT_CARD_NO AS customer_card
FROM credit t JOIN customers c ON c.SSN = t.CUST_SSN
WHERE t.CREDIT_CARD_NO IS NOT NULL AND t.CREDIT_CARD_NO IS DISTINCT FROM c.CREDIT_CARD_NO"""

DUPLICATE_TXN_CONFLICTS = """WITH versions AS (
    SELECT TRANSACTION_ID, count(*) AS versions FROM (
        SELECT DISTINCT TRANSACTION_ID, CUST_SSN, CREDIT_CARD_NO, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE,
                        DAY, MONTH, YEAR FROM card_txns) GROUP BY TRANSACTION_ID),
d AS (SELECT TRANSACTION_ID, count(*) AS deliveries, min(LOADED_AT) AS first_loaded, max(LOADED_AT) AS last_loaded
      FROM card_txns GROUP BY TRANSACTION_ID HAVING count(*) > 1)
SELECT d.TRANSACTION_ID, CAST(d.deliveries AS BIGINT) AS deliveries, CAST(v.versions AS BIGINT) AS versions,
       v.versions > 1 AS has_conflict, timezone('UTC', d.first_loaded) AS first_loaded,
       timezone('UTC', d.last_loaded) AS last_loaded
FROM d JOIN versions v ON v.TRANSACTION_ID = d.TRANSACTION_ID"""

CUSTOMERS_WITHOUT_BRANCH = f"""WITH {CUSTOMERS_CTE}
SELECT CUST_STATE, CAST(count(*) AS BIGINT) AS customer_count FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM bank_branches b WHERE b.BRANCH_STATE = c.CUST_STATE)
GROUP BY CUST_STATE"""

IDLE_BRANCHES = """SELECT BRANCH_CODE, BRANCH_STATE, BRANCH_CITY FROM bank_branches b
WHERE NOT EXISTS (SELECT 1 FROM card_txns t WHERE t.BRANCH_CODE = b.BRANCH_CODE)"""

# --------------------------------------------------------------- updates

_EDITED_COLUMNS = ", ".join(f"'{c}'" for c in CUSTOMER_COLUMNS)

_CLASSIFIED_CTE = f"""req AS (SELECT DISTINCT ON (seq) seq, SSN, column_name, new_value FROM cust_edits ORDER BY seq),
tagged AS (
    SELECT r.*, CASE
        WHEN r.column_name NOT IN ({_EDITED_COLUMNS}) THEN 'unknown_column'
        WHEN r.SSN NOT IN (SELECT SSN FROM customers) THEN 'unknown_customer'
        WHEN r.column_name = 'SSN' AND NOT coalesce(regexp_full_match(r.new_value, '[1-9][0-9]{{8}}'), false)
            THEN 'bad_ssn' END AS reason
    FROM req r),
counted AS (SELECT * FROM tagged WHERE column_name = 'SSN' AND reason IS NULL
            QUALIFY row_number() OVER (PARTITION BY SSN ORDER BY seq DESC) = 1),
collided AS (
    SELECT c.seq FROM counted c
    WHERE EXISTS (SELECT 1 FROM customers k WHERE k.SSN = CAST(c.new_value AS BIGINT) AND k.SSN <> c.SSN)
       OR (SELECT count(*) FROM counted c2 WHERE c2.new_value = c.new_value) > 1),
classified AS (
    SELECT t.seq, t.SSN, t.column_name, t.new_value,
           coalesce(t.reason, CASE WHEN t.seq IN (SELECT seq FROM collided) THEN 'ssn_collision' END) AS reason,
           (t.column_name = 'SSN' AND t.reason IS NULL AND t.seq NOT IN (SELECT seq FROM counted)) AS superseded
    FROM tagged t),
winners AS (SELECT * FROM classified WHERE reason IS NULL AND NOT superseded
            QUALIFY row_number() OVER (PARTITION BY SSN, column_name ORDER BY seq DESC) = 1)"""


def _applied_select(with_previous: bool) -> str:
    picks = []
    for c in CUSTOMER_COLUMNS:
        cast = "CAST(w_{c}.new_value AS BIGINT)" if c == "SSN" else "w_{c}.new_value"
        picks.append(f"CASE WHEN w_{c}.seq IS NOT NULL THEN {cast.format(c=c)} ELSE k.{c} END AS {c}")
    if with_previous:
        picks.insert(1, "k.SSN AS PREVIOUS_SSN")
    joins = "\n".join(f"LEFT JOIN winners w_{c} ON w_{c}.SSN = k.SSN AND w_{c}.column_name = '{c}'"
                      for c in CUSTOMER_COLUMNS)
    return "SELECT " + ",\n       ".join(picks) + "\nFROM customers k\n" + joins


APPLY_CUSTOMER_CHANGES = f"WITH {CUSTOMERS_CTE}, {_CLASSIFIED_CTE}\n" + _applied_select(False)

CHANGED_CUSTOMERS = (f"WITH {CUSTOMERS_CTE}, {_CLASSIFIED_CTE}\n" + _applied_select(True)
                     + "\nWHERE k.SSN IN (SELECT SSN FROM winners)")

EDIT_REJECTS = f"""WITH {CUSTOMERS_CTE}, {_CLASSIFIED_CTE}
SELECT seq, SSN, column_name, reason FROM classified WHERE reason IS NOT NULL"""

# ------------------------------------------------------- customers over time

COHORT_RETENTION = f"""WITH {CREDIT_CTE},
months AS (SELECT DISTINCT CUST_SSN, CAST(date_trunc('month', TIMEID) AS DATE) AS m FROM credit WHERE TIMEID IS NOT NULL),
starts AS (SELECT CUST_SSN, min(m) AS c FROM months GROUP BY 1),
sizes AS (SELECT c, count(*) AS n FROM starts GROUP BY 1)
SELECT c AS cohort_month, CAST(datediff('month', c, m) AS INTEGER) AS months_since, CAST(n AS BIGINT) AS cohort_size,
       CAST(count(*) AS BIGINT) AS active_customers, {_half_up_pct('count(*)', 'n')} AS retention_pct
FROM months JOIN starts USING (CUST_SSN) JOIN sizes USING (c) GROUP BY c, m, n"""

TXN_ADDRESS_AS_OF = f"""WITH {CREDIT_CTE},
versions AS (SELECT *, timezone('UTC', TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ)) AS valid_from FROM card_customers)
SELECT t.TRANSACTION_ID, t.CUST_SSN, t.TIMEID, v.APT_NO, v.STREET_NAME, v.CUST_CITY, v.CUST_STATE, v.CUST_ZIP, v.valid_from
FROM credit t LEFT JOIN versions v ON v.SSN = t.CUST_SSN AND CAST(v.valid_from AS DATE) <= t.TIMEID
QUALIFY row_number() OVER (PARTITION BY t.TRANSACTION_ID ORDER BY v.valid_from DESC NULLS LAST, v.LAST_UPDATED DESC) = 1"""

POSSIBLE_DUPLICATE_CUSTOMERS = f"""WITH {CUSTOMERS_CTE},
named AS (SELECT SSN, lower(CUST_STATE) AS state,
                 trim(regexp_replace(strip_accents(lower(concat_ws(' ', FIRST_NAME, LAST_NAME))),
                                     '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g')) AS name
          FROM customers)
SELECT a.SSN AS ssn_a, b.SSN AS ssn_b, CAST(levenshtein(a.name, b.name) AS INTEGER) AS differences
FROM named a JOIN named b ON a.state = b.state AND a.SSN < b.SSN
WHERE a.name <> '' AND b.name <> '' AND levenshtein(a.name, b.name) <= 1"""

# Query name -> SQL, for the reports of this package.
REFERENCE_SQL = {
    "clean_branches": CLEAN_BRANCHES,
    "clean_transactions": CLEAN_TRANSACTIONS,
    "clean_customers": CLEAN_CUSTOMERS,
    "dedup_by_key": DEDUP_BY_KEY,
    "enrich_customer_phone": ENRICH_CUSTOMER_PHONE,
    "txns_by_zip_month": TXNS_BY_ZIP_MONTH,
    "type_totals": TYPE_TOTALS,
    "txns_by_type": TXNS_BY_TYPE,
    "state_type_totals": STATE_TYPE_TOTALS,
    "state_type_totals_all": STATE_TYPE_TOTALS_ALL,
    "txns_by_branch_state": TXNS_BY_BRANCH_STATE,
    "customer_lookup": CUSTOMER_LOOKUP,
    "monthly_bill_lines": MONTHLY_BILL_LINES,
    "monthly_bill_total": MONTHLY_BILL_TOTAL,
    "customer_txns_between": CUSTOMER_TXNS_BETWEEN,
    "type_ranking": TYPE_RANKING,
    "customers_by_state": CUSTOMERS_BY_STATE,
    "top_customers": TOP_CUSTOMERS,
    "top_months": TOP_MONTHS,
    "healthcare_by_branch": HEALTHCARE_BY_BRANCH,
    "top_healthcare_branches": TOP_HEALTHCARE_BRANCHES,
    "self_employed_approval": SELF_EMPLOYED_APPROVAL,
    "married_male_rejection": MARRIED_MALE_REJECTION,
    "approved_self_employed": APPROVED_SELF_EMPLOYED,
    "loan_approval_by_segment": LOAN_APPROVAL_BY_SEGMENT,
    "customer_state_type_totals": CUSTOMER_STATE_TYPE_TOTALS,
    "type_month_growth": TYPE_MONTH_GROWTH,
    "bill_running_balance": BILL_RUNNING_BALANCE,
    "branch_share_of_state": BRANCH_SHARE_OF_STATE,
    "dormant_customers": DORMANT_CUSTOMERS,
    "top_customers_by_state": TOP_CUSTOMERS_BY_STATE,
    "customer_spend_profile": CUSTOMER_SPEND_PROFILE,
    "txn_outliers": TXN_OUTLIERS,
    "zip_month_activity": ZIP_MONTH_ACTIVITY,
    "monthly_statements": MONTHLY_STATEMENTS,
    "branch_month_type_totals": BRANCH_MONTH_TYPE_TOTALS,
    "type_month_pivot": TYPE_MONTH_PIVOT,
    "late_arrivals": LATE_ARRIVALS,
    "validate_formats": VALIDATE_FORMATS,
    "stage_counts": STAGE_COUNTS,
    "txn_quarantine": TXN_QUARANTINE,
    "orphan_transactions": ORPHAN_TRANSACTIONS,
    "column_profile": COLUMN_PROFILE,
    "card_owner_mismatch": CARD_OWNER_MISMATCH,
    "duplicate_txn_conflicts": DUPLICATE_TXN_CONFLICTS,
    "customers_without_branch": CUSTOMERS_WITHOUT_BRANCH,
    "idle_branches": IDLE_BRANCHES,
    "changed_customers": CHANGED_CUSTOMERS,
    "edit_rejects": EDIT_REJECTS,
    "cohort_retention": COHORT_RETENTION,
    "txn_address_as_of": TXN_ADDRESS_AS_OF,
    "possible_duplicate_customers": POSSIBLE_DUPLICATE_CUSTOMERS,
}
