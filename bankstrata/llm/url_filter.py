"""Apply allow and block rules to URLs with a sort-merge range join, in pure Spark SQL.

With its labels reversed, a host is a prefix of all its subdomains, so they form one interval of the
sorted keys, as do the paths that start with a rule's path. These intervals are nested or disjoint.
Rules and URLs are therefore sorted together and swept with a stack of open intervals: once for
hosts, and once for the paths under each host that has a rule. Neither side has to fit in memory.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.operators.joins import join_lookup
from bankstrata.scratch import materialise, materialise_observed

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# The sorted keys are swept in independent chunks (the `stretch` column) of 2 ** 7 rows.
_STRETCH_BITS = 7


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, its best matching `rule`, and the `verdict`.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains if its path
    is a prefix of the URL's. The longest matching rule wins; ties go to the longer host, then to
    block. If no rule matches, `rule` is null and the verdict is `default`. A rule without a host or
    a valid verdict is ignored, and one without a path matches any path.

    The host follows the first `://` and is compared verbatim, ignoring ASCII case. A URL that is
    null or has no `://` has an empty host and path. All rows are preserved, including duplicates,
    and existing output columns are overwritten. Each distinct (host, path) is evaluated once.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    parsed_pages = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": _ascii_lower(host), "path": path}
    )
    rules, metrics = materialise_observed(
        _normalise_rules(rules), longest=F.max(F.length("key"))
    )
    max_key_length = metrics["longest"] or 0

    distinct_urls = parsed_pages.select("host", "path").distinct()
    host_matches = _match_prefix_intervals(
        distinct_urls.select(
            _host_key("host").alias("key"), F.struct("host", "path").alias("point")
        ),
        rules.select(
            F.col("host_key").alias("key"), F.col("host_key").alias("value")
        ).distinct(),
        max_key_length,
    )
    path_matches = _match_prefix_intervals(
        host_matches.select("point", F.explode("stack").alias("host_key")).select(
            _path_key("host_key", "point.path").alias("key"), "point"
        ),
        rules.select("key", "value"),
        max_key_length,
    )
    best_matches = (
        path_matches.groupBy("point.host", "point.path")
        .agg(F.max(F.element_at("stack", -1)).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    joined = join_lookup(parsed_pages, materialise(best_matches), ["host", "path"])
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules for `apply_url_rules` from a short list of (`verdict`, `host`, `path`)."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _host_key(host: str) -> Column:
    """Reverse the labels so parent domains are prefixes: `www.example.org` -> `org.example.www.`"""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(host_key: Column | str, path: str) -> Column:
    return F.concat(host_key, F.lit("?"), path)


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Return the valid rules, deduplicated, with their keys and a `value` that sorts by precedence."""
    rule_name = F.concat("host", "path")
    value = F.struct(
        F.length(rule_name).alias("length"),
        F.length("host").alias("host_length"),
        rule_name.alias("rule"),
        F.when(F.col("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
    )
    return (
        rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
        .select(
            _host_key("host").alias("host_key"),
            _path_key(_host_key("host"), "path").alias("key"),
            value.alias("value"),
        )
    )


def _match_prefix_intervals(
    points: DataFrame, intervals: DataFrame, max_key_length: int
) -> DataFrame:
    """Return each matched `point` with the `stack` of its intervals' values, outermost first.

    An interval contains all keys prefixed by its `key`, whose length is at most `max_key_length`.
    """
    events = intervals.unionByName(points, allowMissingColumns=True)
    # An interval has a null point, so it sorts before the points that share its key. Including
    # the point also lets range partitioning split a skewed key across partitions.
    sorted_events = events.repartitionByRange("key", "point").sortWithinPartitions(
        "key", "point"
    )
    chunk_id = F.shiftright(F.monotonically_increasing_id(), _STRETCH_BITS)
    chunks = materialise(sorted_events.withColumn("stretch", chunk_id)).groupBy(
        "stretch"
    )
    event_array = F.sort_array(F.collect_list(F.struct("key", "point", "value")))

    # Seed each chunk with the intervals that contain its first key.
    lengths = F.sequence(F.lit(0), F.least(F.length("first"), F.lit(max_key_length)))
    prefixes = F.transform(lengths, lambda length: F.left("first", length))
    first_keys = chunks.agg(F.min("key").alias("first"))
    enclosing_intervals = join_lookup(
        first_keys.select("stretch", F.explode(prefixes).alias("key")),
        intervals.unionByName(points.limit(0), allowMissingColumns=True),
        ["key"],
        "inner",
    )
    seed_intervals = enclosing_intervals.groupBy("stretch").agg(
        event_array.alias("reopened")
    )
    empty_array = F.slice("events", 1, 0)
    seed_events = F.coalesce(F.array_except("reopened", "events"), empty_array)

    def sweep_step(stacks: Column, event: Column) -> Column:
        open_intervals = F.filter(
            F.element_at(stacks, -1), lambda entry: event.key.startswith(entry.key)
        )
        stack = F.when(event.point.isNull(), F.array_append(open_intervals, event))
        return F.array_append(stacks, stack.otherwise(open_intervals))

    stacks = F.reduce("events", F.array(empty_array), sweep_step)
    return (
        chunks.agg(event_array.alias("events"))
        .join(seed_intervals, "stretch", "left")
        .select(F.concat(seed_events, "events").alias("events"))
        .select("events", F.slice(stacks, 2, F.size("events")).alias("stacks"))
        .select(F.inline(F.arrays_zip("events", "stacks")))
        .select("events.point", F.col("stacks.value").alias("stack"))
        .filter(F.col("point").isNotNull() & (F.size("stack") > 0))
    )
