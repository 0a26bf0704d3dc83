"""Reference SQL (DuckDB dialect) for the column rules applied to whole extracts."""

from __future__ import annotations

from cardwise.operators.reference_sql import mask_sql, title_case_sql

TITLE_CASE = f"""SELECT SSN, LAST_UPDATED, FIRST_NAME, LAST_NAME, {title_case_sql('FIRST_NAME')} AS FIRST_NAME_TITLE,
       {title_case_sql('LAST_NAME')} AS LAST_NAME_TITLE
FROM card_customers"""

LOWER_CASE = "SELECT SSN, LAST_UPDATED, MIDDLE_NAME, lower(MIDDLE_NAME) AS MIDDLE_NAME_LOWER FROM card_customers"

FULL_ADDRESS = """SELECT SSN, LAST_UPDATED, APT_NO, STREET_NAME, concat_ws(',', APT_NO, STREET_NAME) AS FULL_STREET_ADDRESS
FROM card_customers"""

FORMAT_PHONE = f"SELECT BRANCH_CODE, BRANCH_PHONE, {mask_sql('BRANCH_PHONE')} AS BRANCH_PHONE_MASKED FROM bank_branches"

DEFAULT_ZIP = """SELECT BRANCH_CODE, BRANCH_ZIP,
       CASE WHEN BRANCH_ZIP IS NULL THEN '99999'
            WHEN length(CAST(BRANCH_ZIP AS VARCHAR)) < 5 THEN lpad(CAST(BRANCH_ZIP AS VARCHAR), 5, '0')
            ELSE CAST(BRANCH_ZIP AS VARCHAR) END AS BRANCH_ZIP_TEXT
FROM bank_branches"""

DATE_FROM_PARTS = """SELECT TRANSACTION_ID, timezone('UTC', LOADED_AT) AS LOADED_AT, YEAR, MONTH, DAY,
       CAST(try_strptime(CAST(YEAR AS VARCHAR) || '-' || CAST(MONTH AS VARCHAR) || '-' || CAST(DAY AS VARCHAR),
                         '%Y-%m-%d') AS DATE) AS TIMEID
FROM card_txns"""

# Query name -> SQL, for the column rules of this package.
REFERENCE_SQL = {
    "title_case": TITLE_CASE,
    "lower_case": LOWER_CASE,
    "full_address": FULL_ADDRESS,
    "format_phone": FORMAT_PHONE,
    "default_zip": DEFAULT_ZIP,
    "date_from_parts": DATE_FROM_PARTS,
}
