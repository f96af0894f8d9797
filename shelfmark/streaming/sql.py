"""DuckDB reference queries used by the tests to check each stream's output after all files have landed."""

from shelfmark.functions.sql import KEY, NULL_KEY, PRICE_SUM, TEXT_ROWS_CTE, VERSIONS

STREAM_TEXT_QUARANTINE = f"""
WITH {TEXT_ROWS_CTE},
routed AS (
    SELECT *, CASE WHEN day_text IS NULL OR premise IS NULL OR item IS NULL THEN 'null_key'
        WHEN bad_date THEN 'bad_date' WHEN bad_price THEN 'bad_price' ELSE 'accepted' END AS route
    FROM text_rows
)
SELECT file_month, route, count(*) AS row_count, CASE WHEN route = 'accepted' THEN {PRICE_SUM} END AS price_sum
FROM routed GROUP BY file_month, route
"""

STREAM_DAILY_TOTALS = f"""
SELECT date, sum(copies)::BIGINT AS rows_seen, count(*) AS key_count, min(arrived_at) AS first_seen_at,
    max(arrived_at) AS completed_at
FROM (
    SELECT date, count(*) AS copies, min(fetched_at) AS arrived_at
    FROM feed_versions WHERE NOT {NULL_KEY} GROUP BY {KEY}
)
GROUP BY date
"""

STREAM_CURRENT_PRICES = f"""
WITH {VERSIONS}
SELECT premise_code, item_code, date, price, fetched_at FROM usable_versions WHERE price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY premise_code, item_code ORDER BY date DESC, fetched_at DESC, price DESC) = 1
"""

STREAM_CORRECTION_ALERTS = f"""
WITH {VERSIONS}
SELECT {KEY}, fetched_at, lag(fetched_at) OVER same_key AS previous_fetched_at,
    lag(max(price)) OVER same_key AS old_price, max(price) AS new_price
FROM usable_versions GROUP BY {KEY}, fetched_at
WINDOW same_key AS (PARTITION BY {KEY} ORDER BY fetched_at)
QUALIFY previous_fetched_at IS NOT NULL AND old_price IS DISTINCT FROM new_price
"""

STREAM_REPORTING_SESSIONS = """
WITH days AS (
    SELECT premise_code, date, count(*) AS row_count,
        coalesce(date - lag(date) OVER (PARTITION BY premise_code ORDER BY date) > 14, true) AS opens_session
    FROM price_feed WHERE date IS NOT NULL AND premise_code IS NOT NULL GROUP BY premise_code, date
),
numbered AS (SELECT *, count_if(opens_session) OVER (PARTITION BY premise_code ORDER BY date) AS number FROM days)
SELECT premise_code::VARCHAR AS premise_code, min(date) AS first_date, max(date) AS last_date,
    sum(row_count)::BIGINT AS row_count
FROM numbered GROUP BY numbered.premise_code, number
"""
