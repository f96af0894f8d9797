"""DuckDB reference SQL for the source queries, used by the tests."""

from shelfmark.functions.sql import (
    FEED,
    KEY,
    MONTH,
    START,
    TEXT_ROWS_CTE,
    TODAY,
    calendar_subquery,
    file_name,
)

SCAN_DRIFTING_FILES = f"""
WITH {FEED}, {TEXT_ROWS_CTE}
SELECT {file_name("file_month")} AS file_url, {KEY}, price, NOT bad_price AS castable FROM feed
UNION ALL
SELECT {file_name("file_month", "text")}, {KEY}, price, NOT (bad_date OR bad_price) FROM text_rows
"""

SCAN_MONTH_RANGE = f"""
WITH {FEED}
SELECT {file_name("file_month")} AS file_url, file_month, {KEY}, price
FROM feed WHERE file_month BETWEEN {START} AND {TODAY}
"""

SCAN_MISSING_MONTH = f"""
SELECT strftime(month, '%Y-%m') AS year_month, {file_name("month")} AS file_url,
    (SELECT count(*) FROM price_feed WHERE {MONTH} = month) AS stray_rows
FROM {calendar_subquery(START, TODAY, "MONTH")} AS months(month)
WHERE month NOT IN (SELECT file_month FROM price_feed)
"""

CONFORM_SCHEMA = f"""
WITH {TEXT_ROWS_CTE}
SELECT file_month, {KEY}, price, bad_date, bad_price,
    day_text AS raw_date, premise AS raw_premise, item AS raw_item, amount AS raw_price
FROM text_rows
"""
