"""DuckDB SQL reference implementations of the price reports, used by the tests."""

from shelfmark.functions.sql import MEDIAN, YEAR_MONTH

_OBSERVED_CTE = "observed AS (SELECT * FROM stored_price WHERE price IS NOT NULL)"
_POSITIVE_CTE = f"positive AS (SELECT *, {YEAR_MONTH} AS year_month FROM stored_price WHERE price > 0)"
_SERIES_WINDOW = "series AS (PARTITION BY premise_code, item_code ORDER BY date)"

LATEST_PRICES = f"""
WITH {_OBSERVED_CTE}
SELECT premise_code, item_code, date, price, lag(date) OVER series AS previous_date,
    lag(price) OVER series AS previous_price, row_number() OVER series AS observations
FROM observed WINDOW {_SERIES_WINDOW} QUALIFY lead(date) OVER series IS NULL
"""

PRICE_SPELLS = f"""
WITH {_OBSERVED_CTE},
runs AS (
    SELECT *, row_number() OVER series - row_number() OVER same_price AS run
    FROM observed WINDOW {_SERIES_WINDOW}, same_price AS (PARTITION BY premise_code, item_code, price ORDER BY date)
)
SELECT premise_code, item_code, min(date) AS first_date, max(date) AS last_date, price, count(*) AS observations,
    (price - lag(price) OVER (PARTITION BY premise_code, item_code ORDER BY min(date)))::DECIMAL(11,2) AS price_change
FROM runs GROUP BY premise_code, item_code, price, run
"""

DAILY_PRICE_FILL = f"""
WITH {_OBSERVED_CTE}, carried AS (SELECT *, unnest(range(7))::INTEGER AS age FROM observed)
SELECT carried.date + age AS date, premise_code, item_code, arg_min(price, age) AS price, min(age) AS age_days
FROM carried WHERE carried.date + age <= (SELECT max(date) FROM stored_price) GROUP BY ALL
"""

MONTHLY_ITEM_PRICES = f"""
WITH {_POSITIVE_CTE}
SELECT year_month, item_code, count(*) AS observations, count(DISTINCT premise_code) AS premise_count,
    min(price) AS min_price, {MEDIAN} AS median_price, sum(price)::DOUBLE / count(*) AS mean_price,
    max(price) AS max_price
FROM positive GROUP BY year_month, item_code
"""

ROLLING_ITEM_PRICES = f"""
WITH {_POSITIVE_CTE}
SELECT item_code, date, count(*) AS observations, sum(price)::DOUBLE / count(*) AS mean_price,
    (sum(count(*)) OVER four_weeks)::BIGINT AS observations_28d,
    (sum(sum(price)) OVER four_weeks)::DOUBLE / observations_28d AS mean_price_28d
FROM positive GROUP BY item_code, date
WINDOW four_weeks AS (PARTITION BY item_code ORDER BY date RANGE INTERVAL 27 DAYS PRECEDING)
"""

CHEAPEST_PREMISES = f"""
WITH {_POSITIVE_CTE},
latest AS (FROM positive QUALIFY date = max(date) OVER (PARTITION BY year_month, item_code, premise_code))
SELECT year_month, item_code,
    (row_number() OVER (PARTITION BY year_month, item_code ORDER BY price, date DESC, premise_code))::INTEGER AS place,
    premise_code, date, price
FROM latest QUALIFY place <= 5
"""

CHAINED_PRICE_INDEX = f"""
WITH {_POSITIVE_CTE},
levels AS (
    SELECT item_code, year_month, premise_code, avg(ln(price::DOUBLE)) AS level,
        dense_rank() OVER (PARTITION BY item_code ORDER BY year_month) AS period
    FROM positive GROUP BY item_code, year_month, premise_code
),
earlier AS (SELECT item_code, premise_code, period + 1 AS period, level AS earlier_level FROM levels),
links AS (
    SELECT item_code, year_month, count(earlier_level) AS matched_premises,
        exp(coalesce(avg(level - earlier_level), 0)) AS link
    FROM levels LEFT JOIN earlier USING (item_code, premise_code, period) GROUP BY item_code, year_month
)
SELECT *, 100 * product(link) OVER (PARTITION BY item_code ORDER BY year_month) AS price_index FROM links
"""
