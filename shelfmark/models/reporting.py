"""Predict each premise's daily reporting probability, to distinguish missing reports from normal gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.periods import day_series
from shelfmark.storage.scratch import materialize

# Report weights decay with a half-life of 90 days.
DAILY_DECAY = 0.5 ** (1 / 90)
# Prior strength: a premise's own history outweighs the pooled rate after this many days.
PRIOR_DAYS = 7
# Assumed daily probability that a premise permanently stops reporting.
DAILY_CHURN_RATE = 1 / 365


def predict_reports(stored: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Return each known premise's daily ``probability`` and ``reported`` flag for the table's last ``horizon_days``.

    Only earlier rows are used for training. The probability is the premise's recent daily rate, shrunk towards the
    pooled rate, multiplied by a day-of-week factor and the probability that the premise is still active.
    """
    max_date = stored.agg(F.max("date")).first()[0]
    end_date = F.lit(max_date).cast("date")
    cutoff_date = F.date_sub(end_date, horizon_days)
    reports = materialize(stored.select("premise_code", "date").distinct())
    train_df = reports.filter(F.col("date") <= cutoff_date).withColumn(
        "age", F.datediff(cutoff_date, "date")
    )
    weekday_factors = train_df.agg(
        F.array(
            *(
                (F.count_if(F.weekday("date") == day) + 1) * 7 / (F.count("*") + 7)
                for day in range(7)
            )
        )
    ).scalar()
    probability = (
        F.least(F.col("rate") * F.get(weekday_factors, F.weekday("date")), F.lit(1.0))
        * _active_probability()
    )
    return (
        _compute_report_rates(train_df)
        .withColumn("date", F.explode(day_series(F.date_add(cutoff_date, 1), end_date)))
        .join(
            reports.filter(F.col("date") > cutoff_date).withColumn("seen", F.lit(True)),
            ["premise_code", "date"],
            "left",
        )
        .select(
            "premise_code",
            "date",
            F.col("seen").isNotNull().alias("reported"),
            probability.alias("probability"),
        )
    )


def _compute_report_rates(reports: DataFrame) -> DataFrame:
    """Compute each premise's decay-weighted reporting rate since its first report, and the days since its last one."""
    decay = F.lit(DAILY_DECAY)
    first_weight = F.pow(decay, F.max("age"))
    premise_stats = reports.groupBy("premise_code").agg(
        (F.sum(F.pow(decay, "age")) - first_weight).alias("reports"),
        ((1 - first_weight) / (1 - decay)).alias("days"),
        F.min("age").alias("silence"),
    )
    pooled_rate = premise_stats.agg(
        (F.sum("reports") + 1) / (F.sum("days") + 2)
    ).scalar()
    return premise_stats.withColumn(
        "rate",
        (F.col("reports") + pooled_rate * PRIOR_DAYS) / (F.col("days") + PRIOR_DAYS),
    )


def _active_probability() -> Column:
    """Return the probability that a premise has not churned given the days since its last report, using Bayes' rule."""
    gap_likelihood = F.pow(1 - F.col("rate"), "silence")
    return gap_likelihood / (
        gap_likelihood + DAILY_CHURN_RATE * (1 - gap_likelihood) / F.col("rate")
    )
