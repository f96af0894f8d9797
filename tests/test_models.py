"""Test the models against dense reference solutions, and against simple baselines on held-out data."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfmark.models import queries, sql
from shelfmark.models.forecast import forecast_weekly_prices
from shelfmark.models.imputation import impute_prices
from shelfmark.models.price_levels import premise_price_levels
from shelfmark.models.reporting import predict_reports
from shelfmark.sources.export import Export
from tests.support import assert_same_rows, make_prices_df, run_sql, settings

parametrize_exports = pytest.mark.parametrize("export", ["sf0.001", "awkward", "empty"])


def collect_positive_prices(prices_df):
    return (
        prices_df.where(F.col("price") > 0)
        .withColumn("price", F.col("price").cast("double"))
        .toPandas()
    )


def dense_price_levels(prices_df):
    pdf = collect_positive_prices(prices_df)
    if pdf.empty:
        return {}
    premise_dummies = pd.get_dummies(pdf.premise_code, dtype=float)
    item_month_dummies = pd.get_dummies(
        pdf.item_code + "/" + pdf.date.astype(str).str[:7], dtype=float
    )
    penalty = np.eye(
        premise_dummies.shape[1], premise_dummies.shape[1] + item_month_dummies.shape[1]
    )
    design = np.vstack([np.hstack([premise_dummies, item_month_dummies]), penalty])
    solution = np.linalg.lstsq(
        design, np.concatenate([np.log(pdf.price), np.zeros(premise_dummies.shape[1])])
    )[0]
    return dict(zip(premise_dummies.columns, np.exp(solution), strict=False))


@parametrize_exports
def test_price_levels_match_dense_least_squares_solution(spark, exports, export):
    prices_df = Export(spark, exports[export]).prices()
    result = queries.premise_price_levels(spark, exports[export]).collect()
    assert {code: level for code, _, level in result} == pytest.approx(
        dense_price_levels(prices_df), rel=1e-7
    )
    assert {
        code: row_count for code, row_count, _ in result
    } == collect_positive_prices(prices_df).premise_code.value_counts().to_dict()


def test_price_levels_match_with_auto_broadcast_disabled(spark):
    rows = [
        (1, 1, 2.0),
        (1, 2, 5.0),
        (2, 2, 6.5),
        (2, 3, 1.0),
        (3, 3, 0.8),
        (3, 1, 1.5),
        (4, 4, 9.0),
        (5, 1, 0),
    ]
    prices_df = make_prices_df(
        spark, [("2022-01-02", 1, 1, 2.2), *(("2022-01-01", *row) for row in rows)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = premise_price_levels(prices_df).collect()
    assert {code: level for code, _, level in result} == pytest.approx(
        dense_price_levels(prices_df), rel=1e-7
    )


@parametrize_exports
def test_every_null_and_held_out_price_gets_a_positive_estimate(spark, exports, export):
    _, expected = run_sql(exports[export], sql.ROWS_TO_IMPUTE)
    result = queries.impute_missing_prices(spark, exports[export]).collect()
    assert_same_rows([row[:-1] for row in result], expected)
    assert all(0 < row.estimate < math.inf for row in result)


def test_imputation_beats_item_median_baseline_on_held_out_prices(spark, exports):
    pdf = collect_positive_prices(Export(spark, exports["sf0.1"]).prices())
    train_pdf = pdf[~pd.to_datetime(pdf.date).dt.day.isin([10, 20, 30])]
    test_pdf = collect_positive_prices(
        queries.impute_missing_prices(spark, exports["sf0.1"])
    )
    baseline = test_pdf.item_code.map(
        train_pdf.groupby("item_code").price.median()
    ).fillna(train_pdf.price.median())
    error, baseline_error = (
        np.abs(np.log(predicted / test_pdf.price))
        for predicted in (test_pdf.estimate, baseline)
    )
    assert error.median() <= 0.5 * baseline_error.median()
    assert error.mean() <= 0.8 * baseline_error.mean()


def test_unseen_codes_get_an_estimate_unless_training_set_is_empty(spark):
    unseen_row = ("2022-01-10", "new", "new", 3.0)
    assert impute_prices(make_prices_df(spark, [unseen_row])).first().estimate is None
    assert impute_prices(
        make_prices_df(spark, [unseen_row, ("2022-01-01", 1, 1, 5)])
    ).first().estimate == pytest.approx(5)


@parametrize_exports
def test_every_known_premise_gets_a_probability_for_each_day(spark, exports, export):
    _, expected = run_sql(exports[export], sql.OBSERVED_REPORTS)
    result = queries.predict_premise_reports(spark, exports[export]).collect()
    assert_same_rows([row[:-1] for row in result], expected)
    assert all(0 <= row.probability <= 1 for row in result)


@pytest.mark.parametrize("export", ["sf0.01", "sf0.1"])
def test_report_probabilities_beat_base_rate_on_brier_score(spark, exports, export):
    result = queries.predict_premise_reports(spark, exports[export]).toPandas()
    base_rate = result.reported.mean()
    assert ((result.probability - result.reported) ** 2).mean() <= 0.95 * base_rate * (
        1 - base_rate
    )


@parametrize_exports
def test_every_known_item_gets_a_forecast_and_exact_weekly_median(
    spark, exports, export
):
    _, expected = run_sql(exports[export], sql.ACTUAL_WEEKLY_PRICES)
    result = queries.forecast_item_prices(spark, exports[export]).collect()
    assert_same_rows([row[:-1] for row in result], expected)
    assert all(0 < row.forecast < math.inf for row in result)


def test_forecasts_beat_historical_median_baseline(spark, exports):
    pdf = collect_positive_prices(Export(spark, exports["sf0.1"]).prices())
    medians = (
        pdf[pdf.date <= pdf.date.max() - timedelta(days=28)]
        .groupby("item_code")
        .price.median()
    )
    result = (
        queries.forecast_item_prices(spark, exports["sf0.1"])
        .where("observations >= 20")
        .toPandas()
    )
    error, baseline_error = (
        np.abs(np.log(predicted / result.actual_price.astype(float))).mean()
        for predicted in (result.forecast, result.item_code.map(medians))
    )
    assert error <= 0.7 * baseline_error


@pytest.mark.parametrize(
    ("model", "held_out", "change", "outputs"),
    [
        (
            impute_prices,
            "day(date) IN (10, 20, 30) AND price > 0",
            {"price": "12.34"},
            ["price"],
        ),
        (
            forecast_weekly_prices,
            "date > '2022-10-20'",
            {"price": "12.34"},
            ["observations", "actual_price"],
        ),
        (
            predict_reports,
            "date > '2022-10-20'",
            {"premise_code": "premise_code || 'x'"},
            ["reported"],
        ),
    ],
)
def test_held_out_rows_do_not_leak_into_predictions(
    spark, exports, model, held_out, change, outputs
):
    prices_df = Export(spark, exports["awkward"]).prices()
    altered_df = prices_df.withColumns(
        {
            name: F.expr(f"IF({held_out}, {value}, {name})")
            for name, value in change.items()
        }
    )
    assert_same_rows(
        model(altered_df).drop(*outputs).collect(),
        model(prices_df).drop(*outputs).collect(),
    )
