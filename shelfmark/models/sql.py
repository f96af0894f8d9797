"""DuckDB reference implementations of the models with exact results, used by the tests."""

ITEM_PRICE_TRENDS = """
WITH points AS (
    SELECT *, ln(price::DOUBLE) AS y, (date - DATE '2022-01-01') / 365.25::DOUBLE AS t FROM stored_price WHERE price > 0
),
centred AS (
    SELECT item_code, premise_code, y - avg(y) OVER series AS dy, t - avg(t) OVER series AS dt,
        date - min(date) OVER series AS span
    FROM points WINDOW series AS (PARTITION BY item_code, premise_code)
)
SELECT item_code, count(*) AS observations, count(DISTINCT premise_code) AS premise_count,
    CASE WHEN max(span) >= 28 THEN exp(sum(dy * dt) / sum(dt * dt) / 12) END AS monthly_factor
FROM centred GROUP BY item_code
"""

RECODED_PREMISE_GROUPS = """
WITH RECURSIVE reports AS (
    SELECT date, premise_code, list((item_code, price) ORDER BY item_code) AS report
    FROM stored_price WHERE price IS NOT NULL GROUP BY date, premise_code
),
links AS (
    SELECT DISTINCT one.premise_code AS source, other.premise_code AS target
    FROM reports AS one JOIN reports AS other USING (date, report) WHERE len(report) >= 5
),
reached (premise_code, other) AS (
    SELECT premise_code, premise_code FROM reports
    UNION
    SELECT premise_code, target FROM reached JOIN links ON other = source
)
SELECT premise_code, min(other) AS group_code, count(*) AS group_size FROM reached GROUP BY premise_code
"""

# For queries whose last column is an estimate, the SQL below covers only the exact columns.
_LAST_DAY = "(SELECT max(date) FROM stored_price)"

ROWS_TO_IMPUTE = """
SELECT *, CASE WHEN price IS NULL THEN 'missing' ELSE 'check' END FROM stored_price
WHERE price IS NULL OR (price > 0 AND day(date) IN (10, 20, 30))
"""

OBSERVED_REPORTS = f"""
WITH known AS (SELECT DISTINCT premise_code FROM stored_price WHERE date <= {_LAST_DAY} - 28),
days AS (SELECT premise_code, {_LAST_DAY} - unnest(range(28))::INTEGER AS date FROM known)
SELECT premise_code, date, count(item_code) > 0
FROM days LEFT JOIN stored_price USING (premise_code, date) GROUP BY ALL
"""

ACTUAL_WEEKLY_PRICES = f"""
WITH prices AS (SELECT *, 4 - ({_LAST_DAY} - date) // 7 AS week FROM stored_price WHERE price > 0),
weeks AS (SELECT DISTINCT item_code, unnest([1, 2, 3, 4]) AS week FROM prices WHERE prices.week < 1)
SELECT item_code, week, count(price), median(price::DECIMAL(11,3))
FROM weeks LEFT JOIN prices USING (item_code, week) GROUP BY ALL
"""
