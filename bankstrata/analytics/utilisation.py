"""Monthly credit utilisation reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bankstrata.functions.dates import month_label
from bankstrata.functions.parsing import parse_month
from bankstrata.operators.ordered import latest_per_key

# Inclusive lower bounds of utilisation bands 1 to 4.
BAND_LOWER_BOUNDS = (0.25, 0.5, 0.75, 1.0)


def deduplicate_monthly_summaries(summaries: DataFrame) -> DataFrame:
    """Keep the summary with the highest ID per account and `month`, dropping invalid months."""
    valid_summaries = summaries.withColumn(
        "month", parse_month(F.col("month_year"))
    ).dropna(subset="month")
    return latest_per_key(valid_summaries, ["account_id", "month"], ["summary_id"])


def compute_monthly_utilisation(summaries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Divide monthly average balance by current credit limit, for accounts with a positive limit."""
    limits = accounts.filter("credit_limit > 0").select(
        "account_id", "customer_id", "credit_limit"
    )
    utilisation = F.col("avg_balance") / F.col("credit_limit")
    return (
        deduplicate_monthly_summaries(summaries)
        .join(limits, "account_id")
        .select("account_id", "customer_id", "month", utilisation.alias("utilisation"))
    )


def count_band_transitions(
    monthly_utilisation: DataFrame, lower_bounds: Sequence[float] = BAND_LOWER_BOUNDS
) -> DataFrame:
    """Count utilisation band transitions between consecutive calendar months."""
    band = sum((F.col("utilisation") >= bound).cast("int") for bound in lower_bounds)
    is_consecutive = F.lag("month").over(_account_month_window()) == F.add_months(
        "month", -1
    )
    transitions = monthly_utilisation.select(
        "month",
        F.when(is_consecutive, F.lag(band).over(_account_month_window())).alias(
            "from_band"
        ),
        band.alias("to_band"),
    ).dropna()
    from_band_total = F.sum("count").over(Window.partitionBy("month", "from_band"))
    return (
        transitions.groupBy("month", "from_band", "to_band")
        .count()
        .select(
            month_label("month").alias("month_year"),
            "from_band",
            "to_band",
            F.col("count").alias("account_count"),
            (F.col("count") / from_band_total).alias("move_share"),
        )
    )


def find_high_utilisation_streaks(
    monthly_utilisation: DataFrame, threshold: float = 0.75, min_months: int = 3
) -> DataFrame:
    """Find streaks of at least `min_months` consecutive calendar months at or above `threshold`."""
    # Gaps and islands: the month minus its row number is constant within a streak.
    streak_id = F.add_months("month", -F.row_number().over(_account_month_window()))
    return (
        monthly_utilisation.filter(F.col("utilisation") >= threshold)
        .withColumn("streak", streak_id)
        .groupBy("account_id", "customer_id", "streak")
        .agg(
            month_label(F.min("month")).alias("first_month"),
            month_label(F.max("month")).alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.max("utilisation").alias("peak_utilisation"),
        )
        .filter(F.col("month_count") >= min_months)
        .select(
            "account_id",
            "first_month",
            "last_month",
            "customer_id",
            "month_count",
            "peak_utilisation",
        )
    )


def _account_month_window() -> WindowSpec:
    return Window.partitionBy("account_id").orderBy("month")
