"""DuckDB SQL reference implementations of the operator queries, used by the tests."""

from shelfmark.functions.sql import (
    FEED,
    KEY,
    MARK,
    MONTH,
    NOW,
    NULL_KEY,
    PRICE_COUNT,
    START,
    TODAY,
    calendar_subquery,
    file_name,
)

_CATCH_UP_ROWS_CTE = f"due AS (SELECT * FROM feed WHERE date BETWEEN {MARK} AND {TODAY} AND {MONTH} = file_month)"
_BACKFILL_ROWS_CTE = (
    f"in_range AS (SELECT * FROM feed WHERE file_month BETWEEN {START} AND {TODAY})"
)
_ACCEPTED = "NOT EXISTS (FROM offers WHERE verdict <> 'valid')"


def _key_candidates_sql(source_table: str) -> str:
    return f"""
    offers AS (
        SELECT file_month, {KEY},
            CASE WHEN {NULL_KEY} THEN 'null_key' WHEN bool_or(bad_price) THEN 'invalid_price'
                WHEN {PRICE_COUNT} > 1 THEN 'conflict' ELSE 'valid' END AS verdict
        FROM {source_table} ANTI JOIN stored_price USING ({KEY})
        GROUP BY file_month, {KEY}
        QUALIFY file_month = min(file_month) OVER (PARTITION BY {KEY})
    ),
    insertable AS (SELECT * FROM offers WHERE {_ACCEPTED}),
    per_file AS (
        SELECT file_month, count(verdict) AS records_loaded
        FROM (SELECT DISTINCT file_month FROM {source_table}) LEFT JOIN insertable USING (file_month) GROUP BY file_month
    )
    """


DISTINCT_FEED_ROWS = f"""
WITH {FEED} SELECT file_month, {KEY}, price, count(*) AS copies FROM feed WHERE NOT bad_price GROUP BY ALL
"""

NEW_KEY_ROWS = f"""
WITH {FEED} SELECT DISTINCT {KEY}, price FROM feed ANTI JOIN stored_price USING ({KEY}) WHERE NOT bad_price
"""

PRIMARY_KEY_VIOLATIONS = f"""
SELECT {KEY},
    CASE WHEN {NULL_KEY} THEN 'null_key' WHEN {PRICE_COUNT} > 1 THEN 'conflict' ELSE 'repeat' END AS violation,
    count(*) AS row_count, {PRICE_COUNT} AS price_count, min(price) AS min_price, max(price) AS max_price
FROM keyless_price GROUP BY {KEY} HAVING {NULL_KEY} OR count(*) > 1
"""

ANTI_JOIN_NEW_KEYS = f"WITH {FEED}, {_key_candidates_sql('feed')} SELECT * FROM offers"

FILTER_DAY = f"WITH {FEED}, {_CATCH_UP_ROWS_CTE} SELECT {KEY}, price FROM due"

DISTINCT_DATES = (
    "SELECT DISTINCT file_month, date FROM price_feed WHERE date IS NOT NULL"
)

HIGH_WATER_MARK = f"""
SELECT {MARK} AS mark, coalesce(max(processed_date), {START}) AS mark_after_writes
FROM (SELECT processed_date FROM data_processing_log UNION ALL SELECT processed_date FROM log_writes)
"""

COUNT_LOADED_PER_FILE = f"""
WITH {FEED}, {_BACKFILL_ROWS_CTE}, {_key_candidates_sql("in_range")} SELECT *, {_ACCEPTED} AS accepted FROM per_file
"""

COUNT_LOADED_PER_DAY = f"""
WITH {FEED}, {_CATCH_UP_ROWS_CTE}, {_key_candidates_sql("due")}
SELECT date, count(verdict) AS records_loaded, {_ACCEPTED} AS accepted
FROM {calendar_subquery(MARK, TODAY)} LEFT JOIN insertable USING (date) GROUP BY date
"""

TOTAL_LOADED = f"""
WITH {FEED}, {_BACKFILL_ROWS_CTE}, {_key_candidates_sql("in_range")} SELECT count(*) AS total_loaded, {_ACCEPTED} AS accepted FROM insertable
"""

BUILD_LOG_ROWS = f"""
WITH {FEED}, {_BACKFILL_ROWS_CTE}, {_key_candidates_sql("in_range")}
SELECT date AS processed_date, {NOW} AS processed_at, {file_name("min(file_month)")} AS file_url,
    arg_max(records_loaded, file_month) AS records_loaded
FROM in_range JOIN per_file USING (file_month) WHERE date IS NOT NULL GROUP BY date
"""

FILTER_LOGGABLE = f"""
WITH {FEED}, {_CATCH_UP_ROWS_CTE}, {_key_candidates_sql("due")}
SELECT date AS processed_date, {NOW} AS processed_at, {file_name("date")} AS file_url,
    count(*) AS records_loaded
FROM insertable GROUP BY date
"""
