"""Randomness tests in pure Spark SQL that distinguish generated keys from words and names.

A token's encoding is the smallest standard alphabet that contains all its symbols. If the symbols
were drawn uniformly and independently from that alphabet, three statistics would be small:
chi-squared for uniformity, the Wald-Wolfowitz runs test, and serial correlation. Their sum, the
deviation score, is then approximately chi-squared at any length. For ordinary text it grows in
proportion to the length. A low score is therefore strong evidence of a key for a long token and
weak evidence for a short one, which the p-value reflects.
"""

from math import pi, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankstrata.llm.expressions import let, total

# Alphabets in ascending order of size, each with its symbols ordered by value.
ENCODINGS = {
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base32_lower": ascii_lowercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64_url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# Most symbols occur at most once in a short token, so uniformity is also tested on these classes.
_SYMBOL_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    digits,
    "+/-_",
)
# The mean deviation score of a random token, the minimum that ordinary text adds per character, and
# the maximum plausible score of a random token.
_RANDOM_DEVIATION = 6.0
_TEXT_DEVIATION = 0.7
_MAX_DEVIATION = 45.0
# Splits a token into chunks that overlap by one symbol, so each adjacent pair is in exactly one.
_CHUNK_PATTERN = "(?=(.{2,4097}+)).{1,4096}+"


def examine(token: Column) -> Column:
    """Return a token's `encoding` and its `p_value` under the null hypothesis of ordinary text.

    A token that matches no encoding gets a null encoding and a p-value of 1.
    """

    def score_token(encoding: Column) -> Column:
        raw_p_value = let(
            deviation_score(token, encoding.alphabet),
            lambda d: _p_value(d, F.length(token)),
        )
        p_value = F.when(encoding.isNotNull(), raw_p_value).otherwise(1.0)
        return F.struct(encoding.label.alias("encoding"), p_value.alias("p_value"))

    encodings = [
        F.struct(F.lit(label).alias("label"), F.lit(alphabet).alias("alphabet"))
        for label, alphabet in ENCODINGS.items()
    ]
    matching = F.filter(
        F.array(*encodings), lambda encoding: F.btrim(token, encoding.alphabet) == ""
    )
    return let(F.get(matching, 0), score_token)


def apply_benjamini_hochberg(results: Column, fdr: float) -> Column:
    """Keep the elements whose `p_value` is significant under the Benjamini-Hochberg procedure.

    The false discovery rate, the expected fraction of ordinary text among them, is at most `fdr`.
    """

    def filter_significant(family: Column) -> Column:
        p_values = F.sort_array(family.p_value)
        passing = F.filter(
            p_values, lambda p, rank: p * F.size(family) <= (rank + 1) * fdr
        )
        return let(
            F.array_max(passing),
            lambda cutoff: F.filter(family, lambda x: x.p_value <= cutoff),
        )

    return let(results, filter_significant)


def deviation_score(token: Column, alphabet: Column) -> Column:
    """Sum the test statistics into a single measure of deviation from randomness."""
    order_statistic_sum = total(
        order_scores(token, alphabet), lambda score: F.pow(score, 2)
    )
    repeat_score = F.greatest(uniformity_score(token, alphabet), F.lit(0.0))
    return (
        pooled_chi_squared(token, alphabet)
        + F.pow(repeat_score, 2)
        + order_statistic_sum
    )


def uniformity_score(token: Column, alphabet: Column) -> Column:
    """Compute chi-squared over individual symbols, as a z-score (Wilson and Hilferty, 1931)."""
    n, dof = F.length(token), F.length(alphabet) - 1
    sum_squares = total(
        F.split(alphabet, ""), lambda s: F.pow(n - F.length(F.replace(token, s)), 2)
    )
    chi_squared = (dof + 1) * sum_squares / n - n
    variance = 2 / (9 * dof)
    return (F.cbrt(chi_squared / dof) - 1 + variance) / F.sqrt(variance)


def pooled_chi_squared(token: Column, alphabet: Column) -> Column:
    """Compute chi-squared over the symbol classes present in the alphabet."""
    n = F.length(token)
    alphabet_size = F.length(alphabet)

    def compute_term(symbol_class: str) -> Column:
        observed = n - F.length(F.translate(token, symbol_class, ""))
        class_size = alphabet_size - F.length(F.translate(alphabet, symbol_class, ""))
        return F.zeroifnull(F.try_divide(F.pow(observed, 2), class_size))

    return sum(map(compute_term, _SYMBOL_CLASSES)) * alphabet_size / n - n


def order_scores(token: Column, alphabet: Column) -> Column:
    """Compute the `runs_score` and `serial_score` of a whole token of at least two symbols.

    Both are sums over adjacent pairs, divided by the square root of the pair count. They are
    accumulated chunk by chunk, so a multi-megabyte blob is never expanded into one symbol array.
    """
    alphabet_size = F.length(alphabet)
    num_pairs = F.octet_length(token) - 1

    def add_chunk(acc: Column, chunk: Column) -> Column:
        positions = F.transform(
            F.split(chunk, ""), lambda symbol: F.position(symbol, alphabet)
        )
        values = let(
            (alphabet_size + 1) / 2,
            lambda mid: F.transform(positions, lambda pos: pos - mid),
        )
        scores = let(
            values, lambda v: F.array(runs_score(v), serial_score(v, alphabet_size))
        )
        weight = F.sqrt((F.octet_length(chunk) - 1) / num_pairs)
        return F.zip_with(
            acc, scores, lambda subtotal, score: subtotal + weight * score
        )

    return F.reduce(
        F.regexp_extract_all(token, F.lit(_CHUNK_PATTERN), 1),
        F.lit([0.0, 0.0]),
        add_chunk,
    )


def runs_score(values: Column) -> Column:
    """Compute the z-score of the number of runs above and below the alphabet's midpoint."""
    num_pairs = F.size(values) - 1
    sign_changes = total(
        _neighbour_products(values), lambda product: (product < 0).cast("int")
    )
    return (2 * sign_changes - num_pairs) / F.sqrt(num_pairs)


def serial_score(values: Column, alphabet_size: Column) -> Column:
    """Compute the lag-1 serial correlation of midpoint-centred symbol values, as a z-score."""
    variance = (F.pow(alphabet_size, 2) - 1) / 12
    product_sum = total(_neighbour_products(values), lambda product: product)
    return product_sum / variance / F.sqrt(F.size(values) - 1)


def normal_tail(score: Column) -> Column:
    """Approximate P(Z > `score`) for a standard normal, to 0.3% (Börjesson and Sundberg, 1979)."""
    density = F.exp(-score * score / 2) / sqrt(2 * pi)
    tail = density / (0.661 * F.abs(score) + 0.339 * F.sqrt(score * score + 5.51))
    return F.when(score >= 0, tail).otherwise(1 - tail)


def _neighbour_products(values: Column) -> Column:
    num_pairs = F.size(values) - 1
    return F.zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), lambda a, b: a * b
    )


def _p_value(observed: Column, length: Column) -> Column:
    """Return the probability that ordinary text of this length scores at most `observed`.

    The square root of the deviation score is modelled as normally distributed.
    """
    expected = _RANDOM_DEVIATION + _TEXT_DEVIATION * length
    probability = let(F.sqrt(expected) - F.sqrt(observed), normal_tail)
    return F.when(observed <= _MAX_DEVIATION, probability).otherwise(1.0)
