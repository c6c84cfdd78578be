"""Filter out documents that are too short, repetitive, or outliers in their peer group.

Each text's statistics are transformed into a feature vector. A `robust_covariance` estimate is
fitted per language and source, and a document is rejected if its Mahalanobis distance from its
group exceeds a chi-squared threshold. Symbols that are normal in one source can therefore be
flagged in another.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.columns import column
from bankstrata.llm.batches import map_slices
from bankstrata.llm.documents import text_or_empty
from bankstrata.llm.robust_covariance import (
    Estimates,
    chi_squared_quantile,
    fit_estimates,
    quantise,
    squared_distance,
)
from bankstrata.llm.text_statistics import STATISTICS, statistics_of
from bankstrata.scratch import materialise, materialise_counted

# Feature expressions, each with its ridge: the spread tolerated even in a zero-variance group.
# Log and square-root transforms make counts and ratios approximately normal.
_COORDINATES = {
    "ln(n_words)": 1.5,
    "ln(word_chars / n_words)": 0.12,
    "sqrt(n_symbols / n_words)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "sqrt(n_capitals / word_chars)": 0.08,
    "sqrt(n_punctuation / word_chars)": 0.05,
    "sqrt(n_stutters / n_words)": 0.08,
}
# Small slices keep their word-to-id tables in the CPU cache.
_SLICE_BYTES = 512 << 10


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the two fixed rules, and settings for peer group outlier detection.

    Documents are grouped by the `peers` columns. A group with fewer than `min_peers` distinct peers
    falls back to a coarser one by dropping the last column, repeating up to the whole corpus.
    `support` is the fraction of peers assumed to be inliers, and `false_alarms` is the allowed
    false positive rate.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    peers: tuple[str, ...] = ("lang", "source")
    min_peers: int = 50
    support: float = 0.6
    false_alarms: float = 1e-6


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, the `STATISTICS` columns, `base_failed`, `kept` and `distance` for each row.

    A document that fails a fixed rule is marked `base_failed`, is not kept, has a null distance and
    is excluded from fitting. Null and empty texts have no words, so they fail. Long texts are not
    truncated. A null language or source is a regular grouping value. Duplicate rows are retained
    and get the same result, but feature vectors are deduplicated before fitting, so mass duplicates
    cannot bias the estimate. A distance exactly at the threshold is kept. Empty input gives empty
    output, and other columns are ignored.
    """
    features = materialise(_compute_quality_features(docs, ["doc_id"], rules))
    scored = _apply_quality_rules(features, _fit_peer_estimates(features, rules), rules)
    return scored.select("row.*", *STATISTICS, "base_failed", "kept", "distance")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns.

    Features are recomputed map-side to avoid shuffling the texts for a join with the results.
    """
    estimates = _fit_peer_estimates(
        _compute_quality_features(docs, ["doc_id"], rules), rules
    )
    scored = _apply_quality_rules(
        _compute_quality_features(docs, docs.columns, rules), estimates, rules
    )
    return scored.filter("kept").select("row.*")


def _compute_quality_features(
    docs: DataFrame, passthrough_cols: Sequence[str], rules: QualityRules
) -> DataFrame:
    """Compute text statistics, the feature vector (`point`) and peer `groups`, most specific first.

    `passthrough_cols` are nested in the `row` struct.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    counts = map_slices(
        docs.sparkSession, statistics_of, text_or_empty(), schema, _SLICE_BYTES
    )
    groups = (
        _group_key(rules.peers[:level]) for level in range(len(rules.peers), -1, -1)
    )
    failed = (F.col("n_words") < max(rules.min_words, 1)) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    point = F.when(
        ~failed, F.array(*(quantise(F.expr(formula)) for formula in _COORDINATES))
    )
    row = F.struct(*map(column, passthrough_cols))
    return (
        docs.select(
            row.alias("row"), F.array(*groups).alias("groups"), counts.alias("counts")
        )
        .select("row", "groups", "counts.*")
        .withColumns({"base_failed": failed, "point": point})
    )


def _fit_peer_estimates(features: DataFrame, rules: QualityRules) -> Estimates:
    """Fit an estimate per peer group, falling back to the next coarser group with enough peers."""
    peers = materialise(
        features.filter("NOT base_failed").select("groups", "point").distinct()
    )
    estimates = fit_estimates(
        peers.select(F.explode("groups").alias("group"), "point"),
        list(_COORDINATES.values()),
        rules.support,
        F.when(F.col("group") == _group_key(()), 1).otherwise(rules.min_peers),
    )
    candidate_cols = F.col("groups")[0].alias("own"), F.posexplode("groups").alias(
        "width", "group"
    )
    candidates = estimates.attach(
        peers.select("groups").distinct().select(*candidate_cols), "inner"
    )
    selected = candidates.groupBy("own").agg(F.min_by("estimate", "width"))
    return Estimates(*materialise_counted(selected.toDF("group", "estimate")))


def _apply_quality_rules(
    features: DataFrame, estimates: Estimates, rules: QualityRules
) -> DataFrame:
    max_distance = (
        chi_squared_quantile(1 - rules.false_alarms, len(_COORDINATES)) ** 0.5
    )
    return (
        estimates.attach(features.withColumn("group", F.col("groups")[0]), "left")
        .withColumn("distance", F.sqrt(squared_distance(len(_COORDINATES))))
        .withColumn("kept", F.coalesce(F.col("distance") <= max_distance, F.lit(False)))
    )


def _group_key(columns: tuple[str, ...]) -> Column:
    values = F.array(*(F.col(name).cast("string") for name in columns))
    return F.to_json(values.cast("array<string>"))
