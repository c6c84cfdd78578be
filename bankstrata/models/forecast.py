"""Linear trend forecast of each account's monthly debits."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.analytics.utilisation import deduplicate_monthly_summaries
from bankstrata.functions.dates import months_apart
from bankstrata.tables import UNKNOWN

# Anything smaller than this is rounding noise from the fit.
_EPSILON = 1e-7


def forecast_debits(
    summaries: DataFrame, month: date, min_months: int = 6
) -> DataFrame:
    """Forecast debits at `month` by least squares, for accounts with enough earlier months.

    Missing months are skipped rather than treated as zero, and forecasts are floored at zero.
    """
    month_offset = months_apart("month", F.lit(month.replace(day=1)))
    trend = F.regr_slope("total_debits", "time")
    forecast = F.regr_intercept("total_debits", "time")
    return (
        deduplicate_monthly_summaries(summaries.filter(F.col("account_id") != UNKNOWN))
        .withColumn("time", month_offset)
        .filter("time < 0")
        .groupBy("account_id")
        .agg(
            F.count("*").cast("int").alias("month_count"),
            F.when(F.abs(trend) >= _EPSILON, trend)
            .otherwise(0.0)
            .alias("monthly_trend"),
            F.when(forecast >= _EPSILON, forecast)
            .otherwise(0.0)
            .alias("forecast_debits"),
        )
        .filter(F.col("month_count") >= min_months)
    )
