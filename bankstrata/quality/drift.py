"""Measure feature distribution drift between two populations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.functions.money import to_cents, total
from bankstrata.operators.ordered import quantile_edges

# Floor on bin proportions, which keeps the logarithm finite for empty bins.
_MIN_BIN_PROPORTION = 0.0001


def population_stability(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    num_bins: int = 10,
) -> DataFrame:
    """Return each feature's baseline mean, current mean and population stability index (PSI).

    By convention, a PSI below 0.1 is stable and one above 0.25 calls for retraining. Bin edges are
    the deduplicated baseline quantiles. An empty baseline produces no rows.
    """
    bin_edges = {
        name: sorted(set(e))
        for name, e in quantile_edges(baseline_df, features, num_bins).items()
    }
    combined_df = baseline_df.withColumn("is_baseline", F.lit(True)).unionByName(
        current_df.withColumn("is_baseline", F.lit(False))
    )
    binned_features = F.inline(
        F.array(*(_assign_bin(name, edges) for name, edges in bin_edges.items()))
    )
    is_baseline = F.col("is_baseline")
    value_cents = to_cents("value")
    histogram_df = (
        combined_df.select("is_baseline", binned_features)
        .groupBy("feature_name", "bin_count", "bin")
        .agg(
            F.count_if(is_baseline).alias("baseline_count"),
            F.count_if(~is_baseline).alias("current_count"),
            F.sum(F.when(is_baseline, value_cents)).alias("baseline_sum"),
            F.sum(F.when(~is_baseline, value_cents)).alias("current_sum"),
        )
    )
    baseline_share = F.col("before")
    current_share = F.col("now")
    return (
        histogram_df.withColumns(
            {
                "before": _bin_proportion("baseline_count"),
                "now": _bin_proportion("current_count"),
            }
        )
        .groupBy("feature_name", "bin_count")
        .agg(
            F.try_divide(total("baseline_sum"), F.sum("baseline_count")).alias(
                "baseline_mean"
            ),
            F.try_divide(total("current_sum"), F.sum("current_count")).alias(
                "current_mean"
            ),
            F.sum(
                (current_share - baseline_share) * F.log(current_share / baseline_share)
            ).alias("stability_index"),
        )
        .filter(F.col("baseline_mean").isNotNull())
    )


def _assign_bin(feature_name: str, edges: list[float]) -> Column:
    value = F.col(feature_name).cast("double")
    edges_below = F.filter(
        F.lit(edges).cast("array<double>"), lambda edge: edge < value
    )
    return F.struct(
        F.lit(feature_name).alias("feature_name"),
        F.lit(len(edges) + 1).alias("bin_count"),
        F.array_size(edges_below).alias("bin"),
        value.alias("value"),
    )


def _bin_proportion(count_col: str) -> Column:
    population_size = F.sum(count_col).over(Window.partitionBy("feature_name"))
    return F.greatest(
        F.try_divide(count_col, population_size), F.lit(_MIN_BIN_PROPORTION)
    )
