"""Detect days with abnormally low source volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.operators.timeline import extract_day
from bankstrata.scratch import materialise

# Minimum history for a baseline, so the initial load is not treated as a typical day.
_MIN_BASELINE_DAYS = 7
# The square root of a Poisson count has a standard deviation of about 0.5. This is six times that.
_NOISE_SIGMAS = 3


def find_low_volume_days(
    extracts_df: DataFrame, min_ratio: float = 0.25, baseline_days: int = 28
) -> DataFrame:
    """Return days per `table_name` whose row count is below `min_ratio` of the trailing median.

    A broken feed fails silently, because extracts may omit unchanged rows. Days with no rows
    count as 0, from a table's first extract to the last extract of any table. Drops that are
    within the random variation of small counts are ignored.
    """
    by_table_and_day = extracts_df.groupBy(
        "table_name", extract_day().alias("extract_day")
    )
    daily_counts_df = materialise(by_table_and_day.agg(F.count("*").alias("row_count")))
    last_day = daily_counts_df.agg(F.max("extract_day")).scalar()
    date_spine_df = (
        daily_counts_df.groupBy("table_name")
        .agg(F.min("extract_day").alias("first_day"))
        .withColumn("last_day", last_day)
        .select(
            "table_name",
            F.explode(F.sequence("first_day", "last_day")).alias("extract_day"),
        )
    )
    table_window = Window.partitionBy("table_name").orderBy("extract_day")
    baseline_window = table_window.rowsBetween(-baseline_days, -1)
    has_baseline = F.count("*").over(baseline_window) >= _MIN_BASELINE_DAYS
    baseline_median = F.when(
        has_baseline, F.percentile("row_count", 0.5).over(baseline_window)
    )
    return (
        date_spine_df.join(daily_counts_df, ["table_name", "extract_day"], "left")
        .fillna(0)
        .withColumn("usual_rows", baseline_median)
        .filter(F.col("row_count") < min_ratio * F.col("usual_rows"))
        .filter(F.sqrt("usual_rows") - F.sqrt("row_count") > _NOISE_SIGMAS)
    )
