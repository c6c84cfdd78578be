"""Small test corpora. All texts, credentials and chat turns here are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.session import small_frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_PATTERN = re.compile("[^\x20\x09-\x0d]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    " Two\x0bWORDS \r\n",
    "no-break\xa0space, em\u2003space and \x1c\x85 separators",
    "İ ÉΣ e\u0301 \u0301x 王小明 😀😀 \U0010ffff \x00 end",
    "a marker ▁ and ▁word, <s> </s> <0x41> <|endoftext|> it's 1234",
]
# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "key",
    "rank",
    "count",
    "group",
    "outcome",
    "lost",
    "row",
    "wanted",
    "a.b",
    "c `d`",
)


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a long-tailed distribution like natural language."""
    rng = random.Random(seed)
    syllables = "ta ren ol mi ka su ve nor ith la pe dru".split()

    def generate_word() -> str:
        return "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 3])))

    sentences = [
        " ".join(generate_word() for _ in range(10)).capitalize()
        for _ in range(num_words // 10)
    ]
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from (id, text) or (id, text, language, source) tuples."""
    full_rows = [
        (*(*row, "en", "web")[:4], row[1] and len(row[1]) or None) for row in rows
    ]
    return small_frame(spark, full_rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns with conflicting names, each holding its own name as a literal."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )
