"""DuckDB SQL reference implementations of the audit queries, used by the tests."""

from shelfmark.functions.sql import (
    FEED,
    KEY,
    MARK,
    MEDIAN,
    MONTH,
    NULL_KEY,
    PRICE_COUNT,
    START,
    TEXT_ROWS_CTE,
    TODAY,
    VERSIONS,
    calendar_subquery,
    file_name,
)

MONTH_MANIFEST = f"""
SELECT strftime(month, '%Y-%m') AS year_month, {file_name("month")} AS file_url, count(file_month) > 0 AS found,
    count(file_month) AS row_count, count(DISTINCT date) AS date_count,
    coalesce(string_agg(DISTINCT date::VARCHAR, ',' ORDER BY date::VARCHAR), '') AS dates
FROM {calendar_subquery(START, TODAY, "MONTH")} AS months(month) LEFT JOIN price_feed ON file_month = month
GROUP BY month
"""

FEED_FILE_PROFILE = f"""
SELECT file_month, count(*) AS row_count, count(DISTINCT ({KEY}, price)) AS distinct_rows,
    count(*) FILTER ({NULL_KEY}) AS null_key_rows,
    count(*) FILTER (price IS NULL) AS null_price_rows,
    count(*) FILTER (isnan(price) OR abs(price) >= 99999999.995) AS invalid_price_rows,
    count(*) FILTER (price <= 0 AND price > -99999999.995) AS nonpositive_price_rows,
    count(*) FILTER ({MONTH} < file_month) AS earlier_rows,
    count(*) FILTER ({MONTH} > file_month) AS later_rows,
    count(DISTINCT premise_code) AS premise_count, count(DISTINCT item_code) AS item_count,
    min(date) AS first_date, max(date) AS last_date
FROM price_feed GROUP BY file_month
"""

CAST_FAILURE_REPORT = f"""
WITH {TEXT_ROWS_CTE},
failures (file_month, column_name, raw_value, shaped) AS (
    SELECT file_month, 'day_text', day_text, date_shaped FROM text_rows WHERE bad_date
    UNION ALL
    SELECT file_month, 'amount', amount, price_shaped FROM text_rows WHERE bad_price
)
SELECT file_month, column_name, raw_value, CASE WHEN shaped THEN 'out_of_range' ELSE 'malformed' END AS reason,
    count(*) AS row_count
FROM failures GROUP BY ALL
"""

BACKFILL_BLOCKERS = f"""
WITH {FEED},
remaining AS (
    SELECT * FROM feed ANTI JOIN stored_price USING ({KEY})
    QUALIFY {NULL_KEY} OR file_month = min(file_month) OVER (PARTITION BY {KEY})
)
SELECT file_month, {KEY},
    CASE WHEN {NULL_KEY} THEN 'null_key' WHEN bool_or(bad_price) THEN 'invalid_price'
        WHEN {PRICE_COUNT} > 1 THEN 'conflict' END AS reason,
    count(*) AS row_count
FROM remaining GROUP BY file_month, {KEY} HAVING reason IS NOT NULL
"""

FEED_ROW_FATES = f"""
WITH {FEED},
fates AS (
    SELECT file_month,
        CASE WHEN {NULL_KEY} THEN 'null_key'
            WHEN is_stored THEN 'stored'
            WHEN file_month > min(file_month) OVER (PARTITION BY {KEY}) THEN 'earlier_file'
            WHEN bad_price THEN 'invalid_price'
            WHEN {PRICE_COUNT} OVER remaining > 1 THEN 'conflict'
            WHEN row_number() OVER remaining = 1 THEN 'new' ELSE 'repeat' END AS fate
    FROM feed LEFT JOIN (SELECT {KEY}, true AS is_stored FROM stored_price) USING ({KEY})
    WINDOW remaining AS (PARTITION BY file_month, {KEY}, bad_price)
)
SELECT file_month, fate, count(*) AS row_count FROM fates GROUP BY ALL
"""

CATCH_UP_PLAN = f"""
WITH {FEED},
own AS (SELECT * FROM feed WHERE {MONTH} = file_month),
fresh AS (SELECT DISTINCT {KEY} FROM own ANTI JOIN stored_price USING ({KEY}) WHERE NOT {NULL_KEY})
SELECT day AS date, {file_name("day")} AS file_url,
    date_trunc('month', day)::DATE IN (SELECT file_month FROM feed) AS found,
    (SELECT count(*) FROM own WHERE date = day) AS feed_rows,
    (SELECT count(*) FROM own WHERE date = day AND {NULL_KEY}) AS null_key_rows,
    (SELECT count(*) FROM fresh WHERE date = day) AS new_keys,
    day IN (SELECT date FROM fresh) AS would_log
FROM {calendar_subquery(MARK, TODAY)} AS days(day)
"""

INCOMING_PRICE_JUMPS = f"""
WITH {FEED},
incoming AS (SELECT DISTINCT {KEY}, price FROM usable_feed ANTI JOIN stored_price USING ({KEY}) WHERE price > 0)
SELECT incoming.*, previous.date AS previous_date, previous.price AS previous_price,
    incoming.price::DOUBLE / previous.price::DOUBLE AS ratio
FROM incoming ASOF JOIN (FROM stored_price WHERE price > 0) AS previous
    ON incoming.premise_code = previous.premise_code AND incoming.item_code = previous.item_code
    AND incoming.date > previous.date
WHERE incoming.price >= 3 * previous.price OR 3 * incoming.price <= previous.price
"""

DROPPED_CORRECTIONS = f"""
WITH {FEED}
SELECT DISTINCT file_month, {KEY}, offered.price AS feed_price, kept.price AS kept_price,
    (offered.price - kept.price)::DECIMAL(11,2) AS difference
FROM usable_feed AS offered JOIN stored_price AS kept USING ({KEY})
WHERE offered.price IS DISTINCT FROM kept.price
"""

ROWS_MISSED_BY_CATCH_UP = f"""
WITH {FEED},
missing AS (
    SELECT {KEY}, min(file_month) AS first_file, bool_or({MONTH} = file_month) AS in_own_file
    FROM feed ANTI JOIN stored_price USING ({KEY}) WHERE NOT {NULL_KEY} GROUP BY {KEY}
)
SELECT {KEY}, CASE WHEN date < {MARK} THEN 'before_mark' ELSE 'wrong_file' END AS reason, first_file
FROM missing WHERE date < {MARK} OR NOT in_own_file
"""

RECONCILE_FEED_WITH_STORE = f"""
WITH {FEED},
compared AS (
    SELECT date,
        CASE WHEN count(kept.date) = 0 THEN 'feed_only' WHEN count(offered.date) = 0 THEN 'store_only'
            WHEN bool_and(offered.price IS NOT DISTINCT FROM kept.price) THEN 'matching' ELSE 'differing' END AS state
    FROM usable_feed AS offered FULL JOIN stored_price AS kept USING ({KEY}) GROUP BY {KEY}
)
SELECT date, count(*) FILTER (state = 'feed_only') AS feed_only, count(*) FILTER (state = 'store_only') AS store_only,
    count(*) FILTER (state = 'matching') AS matching, count(*) FILTER (state = 'differing') AS differing,
    bool_and(state = 'matching') AS in_sync
FROM compared GROUP BY date
"""

COVERAGE_GAPS = f"""
WITH empty_days AS (
    SELECT date, date - (row_number() OVER (ORDER BY date))::INTEGER AS gap
    FROM {calendar_subquery(START, MARK)} ANTI JOIN stored_price USING (date)
),
gaps AS (
    SELECT min(date) AS first_date, max(date) AS last_date, count(*)::INTEGER AS day_count FROM empty_days GROUP BY gap
),
published AS (SELECT DISTINCT {KEY} FROM price_feed WHERE NOT {NULL_KEY})
SELECT *,
    (SELECT count(*) FROM published WHERE date BETWEEN first_date AND last_date) AS recoverable_keys,
    (SELECT count(*)::INTEGER FROM data_processing_log WHERE processed_date BETWEEN first_date AND last_date)
        AS logged_days
FROM gaps
"""

AUDIT_LOAD_LOG = """
SELECT coalesce(date, processed_date) AS date, coalesce(held, 0) AS stored_rows, records_loaded,
    CASE WHEN processed_date IS NULL THEN 'unlogged' WHEN held IS NULL THEN 'no_rows'
        WHEN records_loaded IS NULL OR records_loaded < 0 THEN 'no_count'
        WHEN records_loaded = held THEN 'match' WHEN records_loaded > held THEN 'over' ELSE 'under' END AS status
FROM (SELECT date, count(*) AS held FROM stored_price GROUP BY date)
FULL JOIN data_processing_log ON date = processed_date
"""

DAILY_VOLUME_ALERTS = f"""
WITH days AS (
    SELECT date, count(item_code) AS row_count
    FROM {calendar_subquery("(SELECT min(date) FROM stored_price)", "(SELECT max(date) FROM stored_price)")}
    LEFT JOIN stored_price USING (date) GROUP BY date
),
compared AS (
    SELECT *, (
        SELECT CASE WHEN count(*) = 4 THEN median(row_count) END
        FROM days AS earlier WHERE days.date - earlier.date IN (7, 14, 21, 28)
    )::DOUBLE AS baseline
    FROM days
)
SELECT *, CASE WHEN row_count < baseline / 2 THEN 'low' WHEN row_count > baseline * 2 THEN 'high'
    WHEN baseline IS NULL THEN 'unknown' ELSE 'ok' END AS alert
FROM compared
"""

PREMISE_FRESHNESS = f"""
SELECT premise_code, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS report_days,
    count(DISTINCT item_code) AS item_count, greatest(max(step) - 1, 0)::INTEGER AS longest_silence,
    ({MARK} - max(date))::INTEGER AS days_behind
FROM (SELECT *, date - lag(date) OVER (PARTITION BY premise_code ORDER BY date) AS step FROM stored_price)
GROUP BY premise_code
"""

PRICE_OUTLIERS = f"""
WITH prices AS (SELECT *, {MONTH} AS month FROM stored_price),
medians AS (
    SELECT item_code, month, {MEDIAN} AS median_price FROM prices WHERE price > 0 GROUP BY ALL HAVING count(*) >= 5
)
SELECT {KEY}, price, median_price,
    CASE WHEN price <= 0 THEN 'not_positive' WHEN price > 5 * median_price THEN 'high'
        WHEN 5 * price < median_price THEN 'low' END AS reason
FROM prices LEFT JOIN medians USING (item_code, month) WHERE reason IS NOT NULL
"""

_TIMELINE_CTE = """
timeline AS (
    SELECT file_month, fetched_at, lag(fetched_at) OVER file AS previous_fetched_at,
        lead(fetched_at) OVER file AS next_fetched_at
    FROM (SELECT DISTINCT file_month, fetched_at FROM feed_versions)
    WINDOW file AS (PARTITION BY file_month ORDER BY fetched_at)
)
"""

FEED_VERSION_CHANGES = f"""
WITH {VERSIONS}, {_TIMELINE_CTE},
newer AS (
    SELECT file_month, fetched_at, {KEY}, list_sort(list(DISTINCT coalesce(price::VARCHAR, 'none'))) AS new_prices
    FROM usable_versions GROUP BY file_month, fetched_at, {KEY}
),
older AS (
    SELECT file_month, next_fetched_at AS fetched_at, {KEY}, new_prices AS old_prices
    FROM newer JOIN timeline USING (file_month, fetched_at)
),
compared AS (SELECT * FROM newer FULL JOIN older USING (file_month, fetched_at, {KEY}))
SELECT file_month, fetched_at, previous_fetched_at,
    count(new_prices) FILTER (old_prices IS NULL) AS added, count(old_prices) FILTER (new_prices IS NULL) AS removed,
    count(*) FILTER (new_prices <> old_prices) AS changed, count(*) FILTER (new_prices = old_prices) AS unchanged,
    previous_fetched_at IS NOT NULL AND added + removed + changed = 0 AS identical
FROM timeline LEFT JOIN compared USING (file_month, fetched_at)
GROUP BY file_month, fetched_at, previous_fetched_at
"""

PRICE_REVISION_HISTORY = f"""
WITH {VERSIONS}, {_TIMELINE_CTE},
held AS (
    SELECT *, coalesce(lag(fetched_at) OVER same_row <> previous_fetched_at, true) AS opens_run
    FROM (SELECT DISTINCT * FROM usable_versions) JOIN timeline USING (file_month, fetched_at)
    WINDOW same_row AS (PARTITION BY file_month, {KEY}, price ORDER BY fetched_at)
),
runs AS (
    SELECT *, count_if(opens_run) OVER (PARTITION BY file_month, {KEY}, price ORDER BY fetched_at) AS run FROM held
)
SELECT file_month, {KEY}, price, min(fetched_at) AS valid_from, last(next_fetched_at ORDER BY fetched_at) AS valid_to
FROM runs GROUP BY file_month, {KEY}, price, run
"""

LATE_ARRIVAL_PROFILE = f"""
WITH sound AS (SELECT * FROM feed_versions WHERE NOT {NULL_KEY} AND date <= fetched_at::DATE),
arrivals AS (SELECT date AS day, min(fetched_at) AS arrived_at FROM sound GROUP BY {KEY}),
lateness AS (
    SELECT greatest((SELECT max(date) FROM sound WHERE fetched_at < arrived_at) - day, 0)::INTEGER AS days_late
    FROM arrivals
)
SELECT days_late, count(*) AS key_count,
    (sum(count(*)) OVER (ORDER BY days_late))::DOUBLE / (sum(count(*)) OVER ())::DOUBLE AS covered_share
FROM lateness GROUP BY days_late
"""
