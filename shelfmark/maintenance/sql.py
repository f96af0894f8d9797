"""DuckDB reference implementations of the maintenance queries, used by the tests."""

from shelfmark.functions.sql import (
    FEED,
    KEY,
    MONTH,
    NOW,
    NULL_KEY,
    PRICE_COUNT,
    PRICE_SUM,
    START,
    TEXT_ROWS_CTE,
    VERSIONS,
    YEAR_MONTH,
    file_name,
    lenient_load,
    plain,
)


def _normalize_code_sql(code: str) -> str:
    return f"coalesce(nullif(regexp_extract({plain(code)}, '^0*([0-9]+)([.]0+)?$', 1), ''), {code})"


UPSERT_LOAD_LOG = """
SELECT processed_date, last(processed_at ORDER BY write_id NULLS FIRST) AS processed_at,
    first(file_url ORDER BY write_id NULLS FIRST) AS file_url,
    last(records_loaded ORDER BY write_id NULLS FIRST) AS records_loaded
FROM (FROM data_processing_log UNION ALL BY NAME FROM log_writes)
WHERE processed_date IS NOT NULL GROUP BY processed_date
"""

REPAIR_LOAD_LOG = f"""
WITH compared AS (
    SELECT *,
        CASE WHEN processed_date IS NULL THEN 'added' WHEN records_loaded = held THEN 'kept'
            ELSE 'corrected' END AS action
    FROM (SELECT date, count(*)::INTEGER AS held FROM stored_price GROUP BY date)
    LEFT JOIN data_processing_log ON date = processed_date
)
SELECT date AS processed_date, CASE action WHEN 'kept' THEN processed_at ELSE {NOW} END AS processed_at,
    CASE action WHEN 'added' THEN {file_name("date")} ELSE file_url END AS file_url, held AS records_loaded, action
FROM compared
"""

MERGE_CORRECTIONS = f"""
WITH {FEED},
latest AS (FROM usable_feed QUALIFY file_month = max(file_month) OVER (PARTITION BY {KEY})),
offered AS (SELECT {KEY}, min(price) AS price FROM latest GROUP BY {KEY} HAVING {PRICE_COUNT} = 1)
SELECT {KEY}, CASE WHEN offered.date IS NULL THEN kept.price ELSE offered.price END AS price,
    CASE WHEN kept.date IS NULL THEN 'inserted'
        WHEN offered.date IS NOT NULL AND offered.price IS DISTINCT FROM kept.price THEN 'updated'
        ELSE 'kept' END AS action
FROM stored_price AS kept FULL JOIN offered USING ({KEY})
"""

_REPLACED_CTES = f"""
{VERSIONS},
newest AS (FROM versions QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY file_month)),
offered AS (SELECT DISTINCT * FROM newest WHERE {MONTH} = file_month),
sound AS (
    SELECT file_month FROM offered
    EXCEPT
    SELECT file_month FROM offered GROUP BY file_month, {KEY} HAVING {NULL_KEY} OR bool_or(bad_price) OR count(*) > 1
),
afterwards AS (
    SELECT * FROM stored_price WHERE {MONTH} NOT IN (FROM sound)
    UNION ALL
    SELECT {KEY}, price FROM offered WHERE file_month IN (FROM sound)
)
"""

REPLACE_MONTHS = f"""
WITH {_REPLACED_CTES},
compared AS (
    SELECT {YEAR_MONTH} AS year_month, {MONTH} IN (FROM sound) AS replaced, stored_price.date IS NOT NULL AS was_there,
        afterwards.date IS NOT NULL AS is_there, stored_price.price AS old_price, afterwards.price
    FROM stored_price FULL JOIN afterwards USING ({KEY})
)
SELECT year_month, replaced, count(*) FILTER (was_there) AS rows_before, count(*) FILTER (is_there) AS rows_after,
    count(*) FILTER (NOT was_there) AS added, count(*) FILTER (NOT is_there) AS removed,
    count(*) FILTER (was_there AND is_there AND old_price IS DISTINCT FROM price) AS changed, {PRICE_SUM} AS price_sum
FROM compared GROUP BY year_month, replaced
"""

PRICE_CHANGE_FEED = f"""
WITH {_REPLACED_CTES}
SELECT {KEY},
    CASE WHEN stored_price.date IS NULL THEN 'added' WHEN afterwards.date IS NULL THEN 'removed'
        WHEN stored_price.price IS DISTINCT FROM afterwards.price THEN 'changed' END AS change,
    stored_price.price AS old_price, afterwards.price AS new_price
FROM stored_price FULL JOIN afterwards USING ({KEY}) WHERE change IS NOT NULL
"""

MIGRATE_KEYLESS_TABLE = f"""
SELECT {KEY}, min(price) AS price, count(*) AS copies
FROM keyless_price WHERE NOT {NULL_KEY} GROUP BY {KEY} HAVING {PRICE_COUNT} = 1
"""

REWIND_WAREHOUSE = f"""
WITH dated AS (
    SELECT *, date <= DATE '2022-09-15' AS stays
    FROM (
        SELECT date, price, false AS is_log FROM stored_price
        UNION ALL
        SELECT processed_date, NULL, true FROM data_processing_log
    )
)
SELECT {YEAR_MONTH} AS year_month, count(*) FILTER (NOT is_log AND NOT stays) AS rows_removed,
    count(*) FILTER (NOT is_log AND stays) AS rows_left,
    coalesce(sum(price) FILTER (stays), 0)::DECIMAL(20,2) AS price_sum,
    count(*) FILTER (is_log AND NOT stays) AS log_rows_removed, count(*) FILTER (is_log AND stays) AS log_rows_left,
    (SELECT coalesce(max(date), {START}) FROM dated WHERE is_log AND stays) AS mark
FROM dated GROUP BY year_month
"""

UNIFY_CODE_SPELLINGS = f"""
WITH {TEXT_ROWS_CTE}, {lenient_load("loaded", "text_rows", "stored_price")},
originals (date, premise, item, price) AS (FROM stored_price UNION ALL SELECT {KEY}, price FROM loaded)
SELECT date, {_normalize_code_sql("premise")} AS premise_code, {_normalize_code_sql("item")} AS item_code, price,
    count(*) OVER (PARTITION BY {KEY}) AS spellings
FROM originals
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY premise <> premise_code OR item <> item_code, premise, item) = 1
"""

REFRESH_MONTHLY_SUMMARY = f"""
WITH {FEED},
earliest AS (
    FROM usable_feed ANTI JOIN stored_price USING ({KEY}) QUALIFY file_month = min(file_month) OVER (PARTITION BY {KEY})
),
loaded AS (
    SELECT *, false AS is_added FROM stored_price
    UNION ALL
    SELECT {KEY}, min(price), true FROM earliest GROUP BY {KEY} HAVING {PRICE_COUNT} = 1
)
SELECT {YEAR_MONTH} AS year_month, item_code, count(*) AS row_count, count(price) AS priced_rows,
    {PRICE_SUM} AS price_sum, min(price) AS min_price, max(price) AS max_price, count(*) FILTER (is_added) AS rows_added
FROM loaded GROUP BY year_month, item_code
"""

# The file count is not determined by the data, so these two queries omit it.
MONTHLY_EXPORT_FIGURES = f"""
SELECT {YEAR_MONTH} AS year_month, count(*) AS row_count, count(*) - count(price) AS null_prices,
    {PRICE_SUM} AS price_sum, count(DISTINCT premise_code) AS premise_count, count(DISTINCT item_code) AS item_count,
    sum(strlen(premise_code || item_code))::BIGINT AS code_bytes
FROM stored_price GROUP BY year_month
"""

MONTHLY_TABLE_FIGURES = f"""
SELECT {YEAR_MONTH} AS year_month, count(*) AS row_count, count(DISTINCT date) AS date_count,
    count(*) - count(price) AS null_prices, {PRICE_SUM} AS price_sum
FROM stored_price GROUP BY year_month
"""
