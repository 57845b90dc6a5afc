"""Bloom filter pruning, to avoid shuffling rows that cannot match a join.

A key set that is too large to broadcast still fits in a Bloom filter of bounded size. The filter has
no false negatives but some false positives, so an exact join must follow. It affects only how much
data is shuffled: a saturated filter passes every row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Skip the Bloom filter for up to this many keys, since Spark broadcasts them directly.
FEW_KEYS = 10_000
KEYS_PER_WORD = 8
MAX_WORDS = 1 << 20


def split_by_bloom_filter(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    lookup_count: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may occur in ``lookup`` and the rest.

    Null keys are treated like any other value. ``lookup`` is scanned again, twice if
    ``lookup_count`` is omitted, so it should be materialized.
    """
    lookup_count = lookup.count() if lookup_count is None else lookup_count
    if lookup_count <= FEW_KEYS:
        return rows, rows.limit(0)
    key_hash = F.xxhash64(*key)
    word_index = F.pmod(
        F.shiftright(key_hash, 12),
        F.lit(min(lookup_count // KEYS_PER_WORD + 1, MAX_WORDS)),
    )
    mask = _bit_mask(key_hash).bitwiseOR(_bit_mask(F.shiftright(key_hash, 6)))
    keys = lookup.select(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in key)
    )
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("_word_no")).agg(F.bit_or(mask).alias("_word"))
    )
    might_match = (word_index == F.col("_word_no")) & (
        F.col("_word").bitwiseAND(mask) == mask
    )
    return rows.join(bloom_filter, might_match, "left_semi"), rows.join(
        bloom_filter, might_match, "left_anti"
    )


def apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``key`` may occur in ``lookup``. See :func:`split_by_bloom_filter`."""
    return split_by_bloom_filter(rows, lookup, key)[0]


def _bit_mask(code: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), code.bitwiseAND(63).cast("int")
    )
