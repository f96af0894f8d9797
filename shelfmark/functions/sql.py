"""DuckDB SQL fragments that mirror the conversion rules, used to build reference queries for tests."""

KEY = "date, premise_code, item_code"
NULL_KEY = "(date IS NULL OR premise_code IS NULL OR item_code IS NULL)"
MONTH = "date_trunc('month', date)::DATE"
YEAR_MONTH = "strftime(date, '%Y-%m')"
PRICE_COUNT = "count(DISTINCT coalesce(price::VARCHAR, 'none'))"
PRICE_SUM = "coalesce(sum(price), 0)::DECIMAL(20,2)"
MEDIAN = "median(price::DECIMAL(11,3))::DECIMAL(11,3)"
START = "DATE '2022-01-01'"
TODAY = "DATE '2023-06-20'"
NOW = "TIMESTAMP '2023-06-20 12:00:00'"
MARK = f"(SELECT coalesce(max(processed_date), {START}) FROM data_processing_log)"

_TYPED_COLUMNS = """
    date, premise_code::VARCHAR AS premise_code, item_code::VARCHAR AS item_code,
    CASE WHEN abs(price) < 99999999.995 THEN try_cast(price::VARCHAR AS DECIMAL(10,2)) END AS price,
    coalesce(isnan(price) OR abs(price) >= 99999999.995, false) AS bad_price
"""

FEED = f"""
feed AS (SELECT file_month, {_TYPED_COLUMNS} FROM price_feed),
usable_feed AS (SELECT * FROM feed WHERE NOT {NULL_KEY} AND NOT bad_price)
"""

VERSIONS = f"""
versions AS (SELECT fetched_at, file_month, {_TYPED_COLUMNS} FROM feed_versions),
usable_versions AS (SELECT * FROM versions WHERE NOT {NULL_KEY} AND NOT bad_price)
"""


def parsed_text_cte(name: str, source: str) -> str:
    """Build a CTE that adds parsed values alongside the raw columns of a text table."""
    return f"""
    {name}_shaped AS (
        SELECT *,
            regexp_full_match(day_text, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *') AS date_shaped,
            regexp_full_match(amount, ' *[+-]?[0-9]+([.][0-9]+)? *') AS price_shaped
        FROM {source}
    ),
    {name} AS (
        SELECT *, premise AS premise_code, item AS item_code,
            CASE WHEN date_shaped AND trim(day_text) >= '0001' THEN try_cast(trim(day_text) AS DATE) END AS date,
            CASE WHEN price_shaped THEN try_cast(
                round(try_cast(regexp_extract(amount, '[+-]?[0-9]+([.][0-9]{{1,3}})?') AS DECIMAL(38,3)), 2)
                AS DECIMAL(10,2)
            ) END AS price,
            day_text IS NOT NULL AND date IS NULL AS bad_date,
            amount IS NOT NULL AND price IS NULL AS bad_price
        FROM {name}_shaped
    )
    """


TEXT_ROWS_CTE = parsed_text_cte("text_rows", "feed_text")


def lenient_load(name: str, source: str, target: str) -> str:
    """Build a CTE that selects each key missing from ``target`` from the oldest file where its valid rows agree."""
    return f"""
    {name} AS (
        SELECT file_month, {KEY}, min(price) AS price
        FROM {source} ANTI JOIN {target} USING ({KEY}) WHERE NOT {NULL_KEY} AND NOT bad_price
        GROUP BY file_month, {KEY} HAVING {PRICE_COUNT} = 1
        QUALIFY file_month = min(file_month) OVER (PARTITION BY {KEY})
    )
    """


def plain(text_expr: str) -> str:
    """Build a SQL expression that trims spaces and converts full-width digits to ASCII."""
    return f"translate(trim({text_expr}, ' '), '０１２３４５６７８９', '0123456789')"


def file_name(date_expr: str, prefix: str = "feed") -> str:
    """Build a SQL expression for a date's monthly file name."""
    return f"'{prefix}_' || strftime({date_expr}, '%Y-%m') || '.parquet'"


def calendar_subquery(start: str, end: str, step: str = "DAY") -> str:
    """Build a subquery with one ``date`` per step of an inclusive range."""
    return f"(SELECT unnest(generate_series({start}::TIMESTAMP, {end}::TIMESTAMP, INTERVAL 1 {step}))::DATE AS date)"
