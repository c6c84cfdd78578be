"""Test generic DataFrame operators against brute-force references and on skewed input."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from bankstrata.analytics.sketches import find_heavy_hitters
from bankstrata.functions.dates import time_literal
from bankstrata.operators import cleaning, versions
from bankstrata.operators.joins import (
    as_of_join,
    join_lookup,
    prepare_for_aqe_skew_join,
)
from bankstrata.operators.keys import key_range, compute_key_stats
from bankstrata.operators.ordered import latest_per_key, quantile_edges, running_totals
from bankstrata.operators.timeline import Timeline, known_on, split_by_time
from bankstrata.quality.volumes import find_low_volume_days
from bankstrata.scratch import materialise
from bankstrata.session import small_frame
from bankstrata.tables import FLAGS, TableSpec, schema_of
from tests.support import assert_rows_equal, day, create_extract_df, get_physical_plan


def skewed(spark, num_rows: int = 60_000):
    """Return a DataFrame where a third of the rows have key 0 and the rest have unique keys."""
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def test_running_totals_accumulate_across_range_partitions(spark, spark_settings):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    totals = Counter()
    expected = []
    for position in range(3000):
        group = rng.choice(["hot", "hot", f"g{position % 40}"])
        amount = rng.randint(-9, 9)
        totals[group] += amount
        expected.append((group, position, amount, totals[group]))
    rng.shuffle(expected)
    df = small_frame(
        spark, [row[:3] for row in expected], "g string, n int, amount int"
    )
    assert_rows_equal(
        running_totals(df, ["g"], ["n"], {"so_far": F.col("amount")}), expected
    )


@pytest.mark.parametrize("count", [0, 1, 3, 997])
def test_quantile_edges_are_exact(spark, spark_settings, count):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(count)
    rows = [(rng.random(), rng.choice([0, 0, n])) for n in range(count)]
    df = small_frame(spark, [*rows, (None, None)], "spread double, lumpy int")
    actual = quantile_edges(df, df.columns, parts=10)
    for index, name in enumerate(df.columns):
        values = sorted(row[index] for row in rows)
        assert actual[name] == [
            values[-(-k * count // 10) - 1] for k in range(1, 10) if count
        ]


def test_latest_per_key_applies_group_limit_before_shuffle(spark):
    latest_df = latest_per_key(skewed(spark), ["key"], ["id"])
    assert "WindowGroupLimit" in get_physical_plan(latest_df).partition("Exchange")[2]
    assert latest_df.filter("key = 0").first().id == 59_997


@pytest.fixture
def plain_shuffles(spark_settings):
    """Disable auto-broadcast and AQE coalescing so each task reads one shuffle partition."""
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def collect_and_assert_no_skew(df) -> list:
    """Collect the rows and assert that no partition holds more than a quarter of them."""
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) <= len(rows) / 4
    return rows


@pytest.mark.parametrize("first_known", [0, 1])
def test_join_lookup_avoids_skew_on_hot_key(spark, plain_shuffles, first_known):
    lookup_df = spark.range(first_known, 50_000).selectExpr(
        "id AS key", "id + 1 AS value"
    )
    actual = collect_and_assert_no_skew(join_lookup(skewed(spark), lookup_df, ["key"]))
    assert sorted(row.id for row in actual) == list(range(60_000))
    lookup_keys = range(first_known, 50_000)
    assert all(
        row.value == (row.key + 1 if row.key in lookup_keys else None) for row in actual
    )


def test_as_of_join_distributes_hot_key_across_partitions(spark, plain_shuffles):
    versions_df = small_frame(
        spark, [(0, 9, "old"), (0, 900, "new")], "key long, since long, v string"
    )
    actual = collect_and_assert_no_skew(
        as_of_join(skewed(spark, 300_000), versions_df, "key", "id", "since")
    )
    assert Counter(row.v for row in actual) == {
        None: 200_003,
        "old": 297,
        "new": 99_700,
    }


def test_aqe_splits_skewed_join_with_prepared_aggregate(spark, spark_settings):
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = skewed(spark)
    joined_df = df.join(prepare_for_aqe_skew_join(df.groupBy("key").count()), "key")
    assert Counter(row["count"] for row in joined_df.collect()) == {
        20_000: 20_000,
        1: 40_000,
    }
    assert "skew=true" in get_physical_plan(joined_df)


def test_compute_key_stats_detects_skew(spark):
    for key, is_even in (("id", True), ("key", False)):
        stats = compute_key_stats(skewed(spark), key)
        assert (stats.rows, stats.null_keys, len(stats.ranges), stats.is_even) == (
            60_000,
            0,
            1,
            is_even,
        )


def test_key_range_groups_numerically_close_ids(spark):
    expected_groups = [
        ["TXN0000000000", "TXN0000099999"],
        ["TXN0000100000"],
        ["", "7x"],
    ]
    ids_df = small_frame(
        spark, [(key,) for keys in expected_groups for key in keys], "id string"
    )
    actual = (
        ids_df.groupBy(key_range("id"))
        .agg(F.sort_array(F.collect_list("id")))
        .collect()
    )
    assert sorted(keys for _, keys in actual) == sorted(expected_groups)


def test_join_lookup_avoids_skew_on_null_keys(spark, plain_shuffles):
    df = skewed(spark).withColumn("key", F.nullif("key", F.lit(0)))
    assert (
        len(
            collect_and_assert_no_skew(
                join_lookup(df, spark.range(9).toDF("key"), ["key"])
            )
        )
        == 60_000
    )


def test_low_volume_check_flags_outage_but_ignores_initial_load_and_small_counts(spark):
    daily_counts = {
        "busy": [5_000, *19 * [80], 0, 5, *5 * [80]],
        "quiet": 9 * [13, 14, 2],
    }
    rows = [
        (table, day(n))
        for table in daily_counts
        for n, count in enumerate(daily_counts[table])
        for _ in range(count)
    ]
    actual_df = find_low_volume_days(
        small_frame(spark, rows, "table_name string, extracted_at timestamp_ntz")
    )
    assert_rows_equal(
        actual_df, [("busy", day(20).date(), 0, 80), ("busy", day(21).date(), 5, 80)]
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    df = skewed(spark).withColumn("key", F.expr("if(id % 450 = 1, 1, key)"))
    assert_rows_equal(
        find_heavy_hitters(df, "key"), [(0, 20_000, 60_000), (1, 134, 60_000)]
    )


def test_as_of_join_matches_latest_version_at_or_before_event(spark):
    rng = random.Random(4)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(20)]
    history = {
        (k, d): rng.choice([None, 1, 2]) for k in "ab" for d in rng.sample(days, 5)
    }
    events = 2 * [
        (key, event_date)
        for key in ("a", "b", "c", None)
        for event_date in (None, *days)
    ]

    def get_value_as_of(key, event_date):
        candidates = [
            (k, d) for k, d in history if k == key and event_date and d <= event_date
        ]
        return history[max(candidates)] if candidates else None

    actual_df = as_of_join(
        small_frame(spark, events, "k string, at date"),
        small_frame(
            spark, [(*k, v) for k, v in history.items()], "k string, since date, v int"
        ),
        key="k",
        event_time="at",
        version_time="since",
    )
    assert_rows_equal(
        actual_df, [(*event, get_value_as_of(*event)) for event in events]
    )


def test_known_on_lists_dates_when_row_was_current(spark):
    df = create_extract_df(
        spark, FLAGS, "notes", *((n, "F", f"day {n}") for n in (1, 2, 2, 25, 40))
    )
    days = [day(n).date() for n in (0, 10, 20, 25)]
    actual_df = known_on(df, "flag_id", days, into="days").select("notes", "days")
    assert_rows_equal(actual_df, [("day 2", days[1:3]), ("day 25", days[3:])])


@pytest.mark.parametrize("times", [[], [5, 5], [0, 3, 3, 6, 9]])
def test_split_by_time_preserves_rows_and_order(spark, times):
    batches = split_by_time(
        create_extract_df(spark, FLAGS, "", *((n, "F") for n in times)), 3
    )
    actual = [row.extracted_at for batch_df in batches for row in batch_df.collect()]
    assert actual == [day(n) for n in times]


def test_changed_rows_returns_inserts_and_updates(spark):
    existing_df = versions.with_row_hash(
        small_frame(spark, [(1, "kept"), (2, "was")], "k int, v string")
    )
    batch_df = small_frame(
        spark, [("kept", 1), ("is", 2), ("added", 3)], "v string, k int"
    )
    assert_rows_equal(
        versions.changed_rows(batch_df, existing_df, "k").select("k"), [(2,), (3,)]
    )
    with pytest.raises(KeyError, match="'id'"):
        versions.changed_rows(batch_df, existing_df, "id")


def test_timeline_preserves_lag_and_lead_when_splitting_hot_key(spark, plain_shuffles):
    df = skewed(spark).withColumn(
        "at", F.timestamp_add("SECOND", "id", time_literal(day(0)))
    )
    duplicated_df = materialise(df.union(df.filter("id < 5000")))
    timeline = Timeline(duplicated_df, "key", ["at"])
    df = timeline.numbered(timeline.without_copies(duplicated_df), "number")
    df = timeline.with_next(
        timeline.with_previous(df, "before", df.id), "after", F.col("id")
    )
    ids = [None, *range(0, 60_000, 3), None]
    expected = [(ids[n], n, ids[n - 1], ids[n + 1]) for n in range(1, 20_001)]
    expected += [(n, 1, None, None) for n in range(60_000) if n % 3]
    assert_rows_equal(
        [(r.id, r.number, r.before, r.after) for r in collect_and_assert_no_skew(df)],
        expected,
    )


@pytest.mark.parametrize("even", [True, False])
def test_new_versions_match_with_and_without_skew_handling(spark, even):
    notes = [(0, "a"), (0, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "a")]
    df = materialise(
        create_extract_df(spark, FLAGS, "notes", *((n, "F", note) for n, note in notes))
    )
    incoming_df = versions.with_lineage(df, FLAGS.name)
    actual_df = versions.filter_by_kind(
        versions.classify(incoming_df, None, FLAGS.key, even), versions.VERSION
    )
    assert (get_physical_plan(actual_df).count("Exchange") == 1) == even
    expected = [(day(0), "a"), (day(2), "c"), (day(3), "a")]
    assert_rows_equal(actual_df.select("_ingested_at", "notes"), expected)


def test_clean_casts_strings_and_skips_missing_columns(spark):
    spec = TableSpec("t", "k", schema_of(), ("n", "whole", "absent"), ("d",), ("b",))
    rows = [
        ("1", "2.5", 3, "2024-05-01 06:00", "yes", ""),
        ("2", "n/a", None, "n/a", "false", None),
    ]
    df = small_frame(
        spark, rows, "k string, n string, whole int, d string, b string, t string"
    )
    cleaned_df = cleaning.clean(df, spec)
    assert dict(cleaned_df.dtypes)["whole"] == "int"
    assert_rows_equal(
        cleaned_df,
        [
            ("1", 2.5, 3, date(2024, 5, 1), True, ""),
            ("2", 0, 0, None, False, "unknown"),
        ],
    )


@pytest.mark.parametrize("names", [("Account ID", "accountId"), ("id", "#")])
def test_snake_case_columns_rejects_colliding_or_invalid_names(spark, names):
    with pytest.raises(ValueError, match=names[1]):
        cleaning.snake_case_columns(spark.range(1).select("id", "id").toDF(*names))
