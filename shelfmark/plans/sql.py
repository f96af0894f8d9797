"""DuckDB SQL reference implementations of the load queries, used by the tests.

Each run is a group of CTEs. A run named ``x`` reads ``<previous_run>_price`` and ``<previous_run>_log`` and
defines ``x_offending``, ``x_inserted``, ``x_price`` and ``x_log``, so runs can be chained.
"""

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
    TODAY,
    VERSIONS,
    calendar_subquery,
    file_name,
    lenient_load,
    parsed_text_cte,
    plain,
)

_APPENDED_CTE = "appended AS (SELECT * FROM feed WHERE file_month = DATE '2022-02-01')"


def _initial_state_sql(prices: bool = True, log: bool = True) -> str:
    return f"""
    {FEED},
    start_price AS (SELECT * FROM stored_price WHERE {prices}),
    start_log AS (SELECT * FROM data_processing_log WHERE {log})
    """


def _load_sql(
    run: str, previous_run: str, condition: str, source_table: str = "feed"
) -> str:
    return f"""
    {run}_read AS (SELECT * FROM {source_table} WHERE {condition}),
    {run}_new AS (
        SELECT DISTINCT * FROM {run}_read ANTI JOIN {previous_run}_price USING ({KEY})
        QUALIFY file_month = min(file_month) OVER (PARTITION BY {KEY})
    ),
    {run}_offending AS (
        SELECT file_month FROM {run}_new GROUP BY file_month, {KEY}
        HAVING {NULL_KEY} OR bool_or(bad_price) OR count(*) > 1
    )
    """


def _publish_sql(run: str, onto: str, entries_sql: str) -> str:
    return f"""
    {run}_inserted AS (
        SELECT * FROM {run}_new ANTI JOIN {onto}_price USING ({KEY}) WHERE NOT EXISTS (FROM {run}_offending)
    ),
    {run}_price AS (SELECT * FROM {onto}_price UNION ALL SELECT {KEY}, price FROM {run}_inserted),
    {run}_entries (processed_date, processed_at, file_url, records_loaded) AS ({entries_sql}),
    {run}_log AS (
        SELECT * FROM {onto}_log ANTI JOIN {run}_entries USING (processed_date)
        UNION ALL
        SELECT entry.processed_date, entry.processed_at,
            CASE WHEN logged.processed_date IS NULL THEN entry.file_url ELSE logged.file_url END,
            entry.records_loaded::INTEGER
        FROM {run}_entries AS entry LEFT JOIN {onto}_log AS logged ON entry.processed_date = logged.processed_date
    )
    """


def _backfill_log_sql(run: str, now: str, file_url: str) -> str:
    return f"""
        SELECT date, {now}, {file_url}, (SELECT count(*) FROM {run}_inserted WHERE file_month = last_file)
        FROM (SELECT date, min(file_month) AS first_file, max(file_month) AS last_file FROM {run}_read GROUP BY date)
        WHERE date IS NOT NULL AND NOT EXISTS (FROM {run}_offending)
    """


def _backfill_sql(
    run: str,
    previous_run: str,
    end: str = TODAY,
    now: str = NOW,
    onto: str | None = None,
) -> str:
    entries_sql = _backfill_log_sql(run, now, file_name("first_file"))
    return f"{_load_sql(run, previous_run, f'file_month BETWEEN {START} AND {end}')}, {_publish_sql(run, onto or previous_run, entries_sql)}"


def _catch_up_sql(run: str, previous_run: str, look_back_days: int = 0) -> str:
    date_filter = f"{MONTH} = file_month AND date BETWEEN {_high_water_mark_sql(previous_run, look_back_days)} AND {TODAY}"
    entries_sql = f"SELECT date, {NOW}, {file_name('date')}, count(*) FROM {run}_inserted GROUP BY date"
    return f"{_load_sql(run, previous_run, date_filter)}, {_publish_sql(run, previous_run, entries_sql)}"


def _append_sql(run: str, previous_run: str) -> str:
    return f"""
    {run}_keys AS (SELECT {KEY}, count(*) AS copies FROM appended WHERE NOT {NULL_KEY} GROUP BY ALL),
    {run}_check AS (
        SELECT count(*) AS file_rows, count(*) FILTER ({NULL_KEY}) AS null_key_rows,
            count(*) FILTER (bad_price) AS invalid_price_rows,
            (SELECT count(*) FROM {run}_keys WHERE copies > 1) AS repeated_keys,
            (SELECT count(*) FROM {run}_keys SEMI JOIN {previous_run}_price USING ({KEY})) AS stored_keys
        FROM appended
    ),
    {run}_new AS (SELECT * FROM appended),
    {run}_offending AS (
        FROM {run}_check WHERE file_rows = 0 OR null_key_rows + invalid_price_rows + repeated_keys + stored_keys > 0
    ),
    {_publish_sql(run, previous_run, "SELECT * FROM data_processing_log WHERE false")}
    """


def _high_water_mark_sql(run: str, look_back_days: int = 0) -> str:
    return f"(SELECT coalesce(max(processed_date) - {look_back_days}, {START}) FROM {run}_log)"


def _accepted_sql(run: str) -> str:
    return f"NOT EXISTS (FROM {run}_offending) AS accepted"


def _totals_sql(run: str) -> str:
    return f"(SELECT count(*) AS table_rows, {PRICE_SUM} AS price_sum FROM {run}_price)"


def _backfill_report_sql(run_number: int, run: str) -> str:
    return f"""
    SELECT {run_number} AS run_number, {_accepted_sql(run)},
        (SELECT strftime(min(file_month), '%Y-%m') FROM {run}_offending) AS failed_month, table_rows, price_sum,
        (SELECT count(*) FROM {run}_log) AS log_rows, (SELECT max(processed_date) FROM {run}_log) AS mark
    FROM {_totals_sql(run)}
    """


def _command_report_sql(run: str) -> str:
    return f"""
    SELECT '{run}' AS command, {_accepted_sql(run)}, (SELECT count(*) FROM {run}_inserted) AS records_loaded,
        table_rows, {_high_water_mark_sql(run)} AS mark
    FROM {_totals_sql(run)}
    """


_PRICES_WITH_LOG = "SELECT * EXCLUDE (processed_date) FROM last_price LEFT JOIN last_log ON date = processed_date"
_LOG_WITH_TOTALS = f"""
SELECT last_log.*, count(date) AS stored_rows, {PRICE_SUM} AS price_sum
FROM last_log LEFT JOIN last_price ON date = processed_date GROUP BY ALL
"""
_LOG_WITH_ROWS = f"SELECT * EXCLUDE (price_sum) FROM ({_LOG_WITH_TOTALS})"

APPEND_MONTH_KEYLESS = f"""
WITH {FEED}, {_APPENDED_CTE}
SELECT * FROM keyless_price
UNION ALL
SELECT {KEY}, price FROM appended WHERE NOT EXISTS (FROM appended WHERE bad_price)
"""

APPEND_MONTH_KEYED = f"""
WITH {_initial_state_sql()}, {_APPENDED_CTE}, {_append_sql("first", "start")}, {_append_sql("last", "first")}
SELECT 1 AS run_number, {_accepted_sql("first")}, * FROM first_check POSITIONAL JOIN {_totals_sql("first")}
UNION ALL
SELECT 2, {_accepted_sql("last")}, * FROM last_check POSITIONAL JOIN {_totals_sql("last")}
"""

BACKFILL_PRICES = (
    f"WITH {_initial_state_sql()}, {_backfill_sql('last', 'start')} {_PRICES_WITH_LOG}"
)

BACKFILL_FIRST_RUN = f"""
WITH {_initial_state_sql(prices=False, log=False)}, {_backfill_sql("last", "start")}
SELECT strftime(month, '%Y-%m') AS year_month, month IN (SELECT file_month FROM feed) AS found,
    (SELECT count(*) FROM last_inserted WHERE file_month = month) AS records_loaded,
    (SELECT {PRICE_SUM} FROM last_inserted WHERE file_month = month) AS price_sum,
    (SELECT count(*) FROM last_log WHERE file_url = {file_name("month")}) AS log_rows,
    {_accepted_sql("last")}, (SELECT count(*) FROM last_price) AS total_loaded
FROM {calendar_subquery(START, TODAY, "MONTH")} AS months(month)
"""

BACKFILL_RERUN = f"""
WITH {_initial_state_sql()},
{_backfill_sql("first", "start", "DATE '2022-12-20'", "TIMESTAMP '2022-12-20 12:00:00'")},
{_backfill_sql("last", "first")}
{_LOG_WITH_ROWS}
"""

BACKFILL_ALL_OR_NOTHING = f"""
WITH {_initial_state_sql()}, {_backfill_sql("first", "start", "DATE '2023-07-31'")}, {_backfill_sql("last", "first")}
{_backfill_report_sql(1, "first")} UNION ALL {_backfill_report_sql(2, "last")}
"""

_MIRROR_PREFIX = "CASE WHEN first_file IN (SELECT file_month FROM recent) THEN 'recent/' ELSE 'archive/' END"

BACKFILL_FROM_MIRRORS = f"""
WITH {_initial_state_sql()}, {VERSIONS},
recent AS (
    SELECT * EXCLUDE (fetched_at) FROM versions QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY file_month)
),
preferred AS (FROM recent UNION ALL FROM feed ANTI JOIN recent USING (file_month)),
{_load_sql("last", "start", f"file_month BETWEEN {START} AND DATE '2023-01-31'", "preferred")},
{_publish_sql("last", "start", _backfill_log_sql("last", NOW, f"{_MIRROR_PREFIX} || {file_name('first_file')}"))}
SELECT * EXCLUDE (processed_at) FROM ({_LOG_WITH_ROWS})
"""

CATCH_UP_PRICES = (
    f"WITH {_initial_state_sql()}, {_catch_up_sql('last', 'start')} {_PRICES_WITH_LOG}"
)

CATCH_UP_WITHOUT_LOG = f"WITH {_initial_state_sql(log=False)}, {_catch_up_sql('last', 'start')} {_LOG_WITH_TOTALS}"

CATCH_UP_RESTART = (
    f"WITH {_initial_state_sql()}, {_catch_up_sql('last', 'start')} {_LOG_WITH_ROWS}"
)

CATCH_UP_WITH_LOOK_BACK = f"WITH {_initial_state_sql()}, {_catch_up_sql('last', 'start', 21)} {_LOG_WITH_TOTALS}"

LOAD_COMMANDS_IN_TURN = f"""
WITH {_initial_state_sql(prices=False, log=False)}, {_APPENDED_CTE}, {_append_sql("append", "start")},
{_backfill_sql("backfill", "append", "DATE '2022-12-31'")}, {_catch_up_sql("catch_up", "backfill")}
{_command_report_sql("append")} UNION ALL {_command_report_sql("backfill")} UNION ALL {_command_report_sql("catch_up")}
"""

OVERLAPPING_LOAD_RUNS = f"""
WITH {_initial_state_sql()}, {_catch_up_sql("first", "start")}, {_backfill_sql("last", "start", onto="first")},
days (day) AS (SELECT date FROM last_price UNION SELECT processed_date FROM last_log)
SELECT day AS date,
    (SELECT count(*) FROM last_price WHERE date = day) AS stored_rows,
    (SELECT count(*) FROM (SELECT DISTINCT {KEY} FROM last_price) WHERE date = day) AS stored_keys,
    (SELECT count(*) FROM start_price WHERE date = day) AS rows_before,
    (SELECT count(*) FROM first_inserted WHERE date = day) AS catch_up_rows,
    (SELECT count(*) FROM last_inserted WHERE date = day) AS backfill_rows,
    processed_at, file_url, records_loaded
FROM days LEFT JOIN last_log ON day = processed_date
"""

LOAD_WITH_QUARANTINE = f"""
WITH {TEXT_ROWS_CTE},
loaded AS (
    SELECT {KEY}, min(file_month) AS loaded_from
    FROM (
        SELECT file_month, {KEY} FROM text_rows WHERE NOT bad_price GROUP BY file_month, {KEY} HAVING {PRICE_COUNT} = 1
    )
    GROUP BY ALL
)
SELECT file_month, {KEY}, price,
    CASE WHEN bad_date OR bad_price THEN 'bad_value' WHEN {NULL_KEY} THEN 'null_key'
        WHEN is_stored OR file_month > loaded_from THEN 'known'
        WHEN file_month = loaded_from THEN 'loaded' ELSE 'conflict' END AS outcome,
    count(*) AS row_count
FROM text_rows LEFT JOIN loaded USING ({KEY})
LEFT JOIN (SELECT {KEY}, true AS is_stored FROM stored_price) USING ({KEY})
GROUP BY ALL
"""

RELEASE_QUARANTINE = rf"""
WITH {TEXT_ROWS_CTE}, {lenient_load("loaded", "text_rows", "stored_price")},
afterwards AS (SELECT *, 'stored' AS origin FROM stored_price UNION ALL SELECT {KEY}, price, 'loaded' FROM loaded),
unloaded AS (
    SELECT file_month, {plain("day_text")} AS written_day, premise, item, {plain("amount")} AS written_amount
    FROM text_rows LEFT JOIN afterwards USING ({KEY}) WHERE origin IS NULL
),
repaired AS (
    SELECT file_month, premise, item, regexp_replace(written_amount, ',([0-9][0-9]?)$', '.\1') AS amount,
        CASE WHEN try_cast(written_day[1:2] AS INTEGER) > 12 OR written_day[1:2] = written_day[4:5]
            THEN regexp_replace(written_day, '^(\d\d)/(\d\d)/(\d\d\d\d)$', '\3-\2-\1') ELSE written_day END AS day_text
    FROM unloaded
),
{parsed_text_cte("repaired_rows", "repaired")}, {lenient_load("released", "repaired_rows", "afterwards")}
FROM afterwards UNION ALL SELECT {KEY}, price, 'released' FROM released
"""
