"""Detect and redact credentials in text using only Spark SQL expressions, with no shuffle.

Three regex patterns match common credential formats. In addition, long tokens are checked with the
statistical tests in `randomness` and reported if they appear randomly generated. The false
discovery rate is controlled per document, so results never depend on the rest of the corpus.
"""

from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.llm.documents import unique_column_name, text_or_empty, replace_text
from bankstrata.llm.expressions import let, prefix_scan
from bankstrata.llm.randomness import apply_benjamini_hochberg, examine

# An assignment to a credential-like name, a cloud access key ID, and a long hexadecimal string.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)
DISCOVERY_RATE = 0.05

_MIN_ASSIGNED_LENGTH = 6
_ASSIGNED_VALUE_PATTERN = f"""[:=] *["']?[A-Za-z0-9+/_.=-]{{{_MIN_ASSIGNED_LENGTH}}}"""
_TOKEN_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
# Plain words (with or without separators) and plain numbers are not treated as encoded data.
_PLAIN_TOKEN_PATTERN = "^([A-Z]?[a-z+/_-]*|[A-Z+/_-]*|[0-9+/_-]*)=*$"
_CHUNK_CHARS = 1_024


def find_secrets(docs: DataFrame, discovery_rate: float = DISCOVERY_RATE) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each finding in the full `text`.

    Positions are zero-based code point offsets, and `end` is exclusive. A pattern finding spans the
    entire match; assignments require a value of at least six characters. Findings are sorted by
    start, then in `KINDS` order, and different kinds may overlap. A random token contained in a
    pattern match is not reported separately. Null and empty texts have no findings. Rows are
    scanned independently, so duplicates are preserved and empty input produces empty output. An
    existing `secrets` column is overwritten.
    """
    return docs.withColumn("secrets", secret_spans(text_or_empty(), discovery_rate))


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", discovery_rate: float = DISCOVERY_RATE
) -> DataFrame:
    """Replace each group of overlapping findings with one `mask`, preserving all rows and columns.

    Texts with no findings, including null and empty texts, are left unchanged.
    """
    secrets_col = unique_column_name(docs, "secrets")
    redacted_col = unique_column_name(docs, "redacted")
    masked_text = F.when(
        F.size(secrets_col) > 0, _mask_spans(text_or_empty(), F.col(secrets_col), mask)
    )
    scanned_df = docs.withColumn(
        secrets_col, secret_spans(text_or_empty(), discovery_rate)
    )
    scanned_df = scanned_df.withColumn(
        redacted_col, masked_text.otherwise(F.col("text"))
    )
    return replace_text(scanned_df, F.col(redacted_col)).drop(secrets_col, redacted_col)


def secret_spans(text: Column, discovery_rate: float = DISCOVERY_RATE) -> Column:
    """Return the findings described in `find_secrets` for a non-null text column."""

    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.text, PATTERNS["assign"], 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def with_p_value(match: Column) -> Column:
        test_result = let(F.btrim(match.text, F.lit("=")), examine)
        return match.withField("p_value", test_result.p_value)

    def scan_text(full_text: Column) -> Column:
        return let(
            _find_matches(full_text, _TOKEN_PATTERN),
            lambda tokens: find_spans(full_text, tokens),
        )

    def find_spans(full_text: Column, tokens: Column) -> Column:
        matches = {
            kind: _find_matches(
                F.when(_may_contain(kind, full_text, tokens), full_text).otherwise(""),
                pattern,
            )
            for kind, pattern in PATTERNS.items()
        }
        matches["assign"] = F.filter(matches["assign"], has_min_value_length)
        encoded_tokens = F.filter(
            tokens, lambda match: ~match.text.rlike(_PLAIN_TOKEN_PATTERN)
        )
        matches[RANDOM] = apply_benjamini_hochberg(
            F.transform(encoded_tokens, with_p_value), discovery_rate
        )
        return F.sort_array(
            F.concat(*(_to_sortable_spans(matches[kind], kind) for kind in KINDS))
        )

    def with_kind_name(span: Column) -> Column:
        kind = F.lit(list(KINDS))[span.kind]
        return F.struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    return F.transform(let(let(text, scan_text), _drop_covered_tokens), with_kind_name)


def _may_contain(kind: str, text: Column, tokens: Column) -> Column:
    """Return a cheap prefilter for `kind` that rejects most texts and has no false negatives.

    Assignments need a value of the minimum length. Other kinds always occur within one of `tokens`.
    """
    if kind == "assign":
        return text.rlike(_ASSIGNED_VALUE_PATTERN)
    return F.exists(tokens, lambda token: token.text.rlike(PATTERNS[kind]))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's `text`, `start` and `end`, with offsets from match and gap lengths."""

    def to_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        return F.struct(match.alias("text"), start.alias("start"), end.alias("end"))

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, prefix_scan(offset_deltas, add), to_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), compute_spans)


def _to_sortable_spans(matches: Column, kind: str) -> Column:
    kind_index = F.lit(KINDS.index(kind)).alias("kind")
    return F.transform(
        matches,
        lambda match: F.struct(
            match.start.alias("start"), kind_index, match.end.alias("end")
        ),
    )


def _drop_covered_tokens(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span.kind != KINDS.index(RANDOM))
            | (span.end > F.zeroifnull(F.get(max_ends, i - 1))),
        )

    return let(prefix_scan(spans.end, F.greatest), filter_spans)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each group of overlapping spans with `mask`.

    Spark scans a string from the start to find an offset, so substrings are taken from chunks.
    """

    def build_masked_text(chunks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk = (start / _CHUNK_CHARS).cast("int")
            last_chunk = (end / _CHUNK_CHARS).cast("int")
            joined_chunks = F.array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            return F.substring(joined_chunks, start % _CHUNK_CHARS + 1, end - start)

        def build_masked_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), F.lit(mask)),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, build_masked_segment), ""), suffix
        )

    chunks_expr = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    max_ends_expr = prefix_scan(spans.end, F.greatest)
    return let(
        chunks_expr,
        lambda chunks: let(
            max_ends_expr, lambda max_ends: build_masked_text(chunks, max_ends)
        ),
    )
