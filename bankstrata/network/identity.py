"""Entity resolution: find the customer ids that belong to the same person.

Two ids are linked if they share a location and a matching name, and a chance collision is unlikely.
The location (the `place` column) is the blocking key: a branch, a branch and account opening date,
or an account. Expected name collisions are estimated from the number of other customers at the
location and the name's frequency elsewhere. A shared branch is thus enough for a rare name, while
a common one needs a narrower location: a false merge does more harm than a missed match.

Names match if they are equal ignoring case, accents, punctuation, word order and a hyphenated
second surname. They also match if they differ by one deletion, substitution or adjacent
transposition inside a word, as long as they meet the similarity threshold.

Each id is linked to one representative per name rather than pairwise, so the cost stays linear
even if one name appears on a large share of the accounts.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.functions.parsing import parse_date
from bankstrata.operators.graph import connected_components
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.keys import hot_keys
from bankstrata.scratch import materialise, materialise_counted
from bankstrata.tables import ISO_DATE, UNKNOWN

# Link ids only if the expected number of chance name collisions at the location is below this.
_MAX_EXPECTED_NAME_COLLISIONS = 0.03
# Smooth name frequencies with this many extra customers, so no name looks common in a small bank.
_PRIOR_CUSTOMERS = 1_000
# Minimum fraction of a name that a typo must leave unchanged for a fuzzy match.
_MIN_SIMILARITY = 0.85

# Maps accented lower-case Latin letters to their ASCII base letters.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x1F00))
    if letter.islower() and unicodedata.normalize("NFD", letter)[0].isascii()
}


def name_key(name: Column) -> Column:
    """Normalise a name to its sorted lower-case words, without accents or apostrophes."""
    unaccented = F.translate(
        F.lower(name),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    cleaned = F.regexp_replace(
        unaccented, r"['\x{2019}\p{InCombiningDiacriticalMarks}]", ""
    )
    words = F.regexp_extract_all(cleaned, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.array_join(F.sort_array(words), " ")


def resolve_people(account_rows: DataFrame) -> DataFrame:
    """Map each customer id to its `person_id` (the person's smallest id) and `id_count`.

    `account_rows` should be the full history, so that former names and branches are matched too.
    """
    registrations = materialise(
        account_rows.filter(~F.col("customer_id").isin("", UNKNOWN))
        .select(
            "customer_id", "customer_name", "branch_code", "open_date", "account_id"
        )
        .distinct()
    )
    customer_ids, customer_count = materialise_counted(
        registrations.select("customer_id").distinct()
    )
    components = connected_components(_build_match_edges(registrations, customer_count))
    return customer_ids.join(
        components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).select(
        "customer_id",
        F.coalesce("component", "customer_id").alias("person_id"),
        F.coalesce("size", F.lit(1)).alias("id_count"),
    )


def map_to_person_ids(df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace each `customer_id` with its resolved person id."""
    aliases = id_mapping.filter("customer_id != person_id").select(
        "customer_id", "person_id"
    )
    joined = join_lookup(df, aliases, ["customer_id"])
    return joined.withColumn(
        "customer_id", F.coalesce("person_id", "customer_id")
    ).select(*df.columns)


def _build_match_edges(registrations: DataFrame, customer_count: int) -> DataFrame:
    name_locations = materialise(_name_keys_by_location(registrations))
    match_keys = ["place", "name"]
    name_stats = name_locations.groupBy(*match_keys).agg(
        F.min("customer_id").alias("target"), F.count("*").alias("ids")
    )
    for key in match_keys:
        totals = name_locations.groupBy(key).agg(
            F.count_distinct("customer_id").alias(f"{key}_ids")
        )
        name_stats = join_lookup(materialise(name_stats), materialise(totals), [key])
    count_elsewhere = F.col("name_ids") - F.col("ids")
    frequency = count_elsewhere / (
        customer_count - F.col("place_ids") + _PRIOR_CUSTOMERS
    )
    expected_collisions = frequency * (F.col("place_ids") - F.col("ids"))
    candidates = materialise(
        name_stats.filter("place_ids > 1").filter(
            expected_collisions < _MAX_EXPECTED_NAME_COLLISIONS
        )
    )
    exact_matches = join_lookup(
        name_locations,
        candidates.filter("ids > 1"),
        match_keys,
        "inner",
        hot_keys(candidates, match_keys, "ids"),
    )
    return exact_matches.select(F.col("customer_id").alias("source"), "target").union(
        _fuzzy_match_names(candidates)
    )


def _name_keys_by_location(registrations: DataFrame) -> DataFrame:
    name = F.col("customer_name")
    variants = F.array(name, F.regexp_replace(name, r"(?<=\S)-[\p{L}\p{M}]+\h*\z", ""))
    branch = F.upper(F.regexp_replace("branch_code", r"\h", ""))
    branch = F.concat(
        F.lit("branch "), F.when(~branch.isin("", UNKNOWN.upper()), branch)
    )
    open_date = parse_date(F.col("open_date"), [ISO_DATE]).cast("string")
    locations = F.array(
        branch, F.concat(open_date, branch), F.concat(F.lit("account "), "account_id")
    )
    return (
        registrations.withColumn(
            "name", F.explode(F.transform(F.array_distinct(variants), name_key))
        )
        .filter(~F.col("name").isin("", UNKNOWN))
        .select(
            "customer_id", "name", F.explode(F.array_compact(locations)).alias("place")
        )
        .distinct()
    )


def _fuzzy_match_names(names: DataFrame) -> DataFrame:
    """Return edges between names at the same location that are one edit apart.

    Such names become equal after deleting at most one letter from each, which avoids a pairwise
    comparison. A word's first and last letters are never deleted, so Daniel does not match Daniela.
    """
    name = F.col("name")
    other_name = F.col("other.name")
    position = F.col("at")
    variant = F.when(position > 1, F.overlay(name, F.lit(""), position, 1)).otherwise(
        name
    )
    previous = F.lag(F.struct("name", "target")).over(
        Window.partitionBy("place", F.xxhash64(variant)).orderBy("name")
    )
    edit_distance = F.levenshtein(name, other_name, 2)
    letters = [F.split(text, "") for text in (name, other_name)]
    diff_mask = F.array_join(
        F.zip_with(*letters, lambda a, b: (a != b).cast("int")), ""
    )
    is_transposition = diff_mask.rlike("^0*110*$") & (
        F.sort_array(letters[0]) == F.sort_array(letters[1])
    )
    similarity = 1 - 1 / F.greatest(F.length(name), F.length(other_name))
    return (
        names.withColumn("at", F.explode(F.sequence(F.lit(1), F.length(name))))
        .filter(
            (position == 1)
            | F.substring(name, position - 1, F.lit(3)).rlike(r"^\p{L}{3}")
        )
        .withColumn("other", previous)
        .filter(
            ((edit_distance == 1) | is_transposition) & (similarity >= _MIN_SIMILARITY)
        )
        .select(F.col("other.target").alias("source"), "target")
    )
