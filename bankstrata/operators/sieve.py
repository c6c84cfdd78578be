"""A Bloom filter for ruling out non-matching rows of a large table without shuffling it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.columns import column
from bankstrata.scratch import materialise

_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 40
# Caps the bit array at 32 MB. Exceeding its key capacity only raises the false positive rate.
_MAX_BLOCKS = 1 << 19


class BloomFilter:
    """A Bloom filter over the keys of a batch of `size` rows, stored as a small broadcast table.

    Any columns in `along` form a composite key with `key`.
    """

    def __init__(
        self, batch: DataFrame, key: str, size: int, along: Sequence[str] = ()
    ) -> None:
        # Hash keys as strings, so they match across tables even if type widths differ.
        key_hash = F.xxhash64(column(key).cast("string"), *map(column, along))
        num_blocks = min(size // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
        self._block = F.shiftrightunsigned(key_hash, 24) % num_blocks
        self._word = _extract_bits(key_hash, 18, _WORDS_PER_BLOCK)
        one = F.lit(1).cast("long")
        bit_a, bit_b, bit_c = (
            F.call_function("shiftleft", one, _extract_bits(key_hash, offset, 64))
            for offset in (0, 6, 12)
        )
        self._mask = bit_a.bitwiseOR(bit_b).bitwiseOR(bit_c)
        masks = batch.select(self._block, self._word, self._mask).toDF(
            "_block", "word", "mask"
        )
        words = (
            F.expr(f"bit_or(if(word = {n}, mask, 0))") for n in range(_WORDS_PER_BLOCK)
        )
        self._bits = materialise(
            masks.groupBy("_block").agg(F.array(*words).alias("_words"))
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        flagged = self.mark(rows, "_passes")
        might_match = F.col("_passes")
        return flagged.filter(might_match).drop("_passes"), flagged.filter(
            ~might_match
        ).drop("_passes")

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column `name` that is true if the filter might contain the row's key."""
        probed = rows.withColumn("_block", self._block).join(
            F.broadcast(self._bits), "_block", "left"
        )
        might_match = (
            F.get("_words", self._word).bitwiseAND(self._mask).eqNullSafe(self._mask)
        )
        return probed.select(*map(column, rows.columns), might_match.alias(name))


def _extract_bits(key_hash: Column, at: int, base: int) -> Column:
    return F.shiftrightunsigned(key_hash, at).bitwiseAND(base - 1).cast("int")
