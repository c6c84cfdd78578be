"""Risk flag reports: review queues, daily backlog and time to resolution."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.functions.money import to_cents, to_rounded_amount
from bankstrata.functions.scales import severity_score
from bankstrata.operators.ordered import top_per_group
from bankstrata.tables import UNKNOWN


def build_branch_review_queues(
    flags: DataFrame, accounts: DataFrame, queue_size: int = 20
) -> DataFrame:
    """Return each branch's top customers by highest open flag severity, then branch balance."""
    open_flag_stats = (
        flags.filter(~F.col("resolved") & (F.col("customer_id") != UNKNOWN))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("open_flags"),
            F.max(severity_score()).alias("max_open_severity"),
        )
    )
    branch_balances = accounts.groupBy("branch_code", "customer_id").agg(
        to_rounded_amount(F.sum(to_cents("balance"))).alias("branch_balance")
    )
    candidates = branch_balances.join(open_flag_stats, "customer_id")
    order_by = [F.desc("max_open_severity"), F.desc("branch_balance"), "customer_id"]
    queues = top_per_group(
        candidates, ["branch_code"], order_by, queue_size, "queue_position"
    )
    return queues.select(
        "branch_code", "queue_position", *open_flag_stats.columns, "branch_balance"
    )


def get_flag_lifecycles(flags: DataFrame) -> DataFrame:
    """Return each flag's severity, `raised` date and `closed` date (null if still open).

    Flags with missing or inconsistent dates are excluded.
    """
    closed_date = F.when(F.col("resolved"), F.col("resolved_date"))
    return (
        flags.filter(F.col("flag_date").isNotNull())
        .filter("NOT resolved OR resolved_date >= flag_date")
        .select(
            "severity", F.col("flag_date").alias("raised"), closed_date.alias("closed")
        )
    )


def compute_daily_backlog(
    flags: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count the flags raised, resolved and open at end of day, per day and severity."""
    # Clamp events outside the reporting period to the day before or the day after it.
    day_before = F.lit(first_day - timedelta(days=1))
    day_after = F.lit(last_day + timedelta(days=1))
    events = (
        get_flag_lifecycles(flags)
        .unpivot("severity", ["raised", "closed"], "event", "day")
        .dropna()
        .groupBy(
            "severity",
            F.least(F.greatest("day", day_before), day_after).alias("report_date"),
        )
        .agg(
            F.count_if(F.col("event") == "raised").alias("raised_count"),
            F.count_if(F.col("event") == "closed").alias("resolved_count"),
        )
    )
    report_dates = F.explode(F.sequence(day_before, F.lit(last_day))).alias(
        "report_date"
    )
    date_spine = events.select("severity").distinct().select(report_dates, "severity")
    cumulative_window = Window.partitionBy("severity").orderBy("report_date")
    net_change = F.col("raised_count") - F.col("resolved_count")
    return (
        date_spine.join(events, ["report_date", "severity"], "left")
        .fillna(0)
        .withColumn("open_count", F.sum(net_change).over(cumulative_window))
        .filter(F.col("report_date") > day_before)
    )


def estimate_resolution_curve(flags: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of flags still open, by severity and duration.

    Flags unresolved at `as_of` are right-censored: they are at risk for the time they were open.
    """
    duration = F.datediff(F.coalesce("closed", F.lit(as_of)), "raised").alias(
        "duration_days"
    )
    severity_window = Window.partitionBy("severity")
    at_risk = F.sum("count").over(severity_window.orderBy(F.desc("duration_days")))
    cumulative_window = severity_window.orderBy("duration_days")
    conditional_survival = 1 - F.col("resolved_count") / F.col("at_risk")
    return (
        get_flag_lifecycles(flags)
        .groupBy("severity", duration)
        .agg(F.count("*").alias("count"), F.count("closed").alias("resolved_count"))
        .filter("duration_days >= 0")
        .select("severity", "duration_days", at_risk.alias("at_risk"), "resolved_count")
        .filter("resolved_count > 0")
        .withColumn(
            "still_open_share", F.product(conditional_survival).over(cumulative_window)
        )
    )
