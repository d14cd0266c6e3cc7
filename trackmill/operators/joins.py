"""Equi-join helpers for skewed or nullable keys, and for joining a large table to a much smaller one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.text import quoted_text

# Row count limit for an explicit broadcast. Assumes narrow rows of a few ids and numbers.
MAX_BROADCAST_ROWS = 100_000

# Maximum number of 64-bit words in a Bloom filter, regardless of key count: 64 MiB including the word indexes.
_FILTER_WORDS = 2**22

# Up to this many keys are pushed down as an IN predicate instead, so that the scan can skip files and pages.
_PUSHED_KEYS = 2_000


def can_broadcast(spark: SparkSession, row_count: int | None) -> bool:
    """Return whether ``row_count`` is known and within the broadcast limit, and broadcast joins are enabled."""
    if row_count is None or row_count > MAX_BROADCAST_ROWS:
        return False
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def broadcast_if_small(df: DataFrame, at_most: int | None) -> DataFrame:
    """Add a broadcast hint if ``at_most``, an upper bound on the row count, allows it."""
    return F.broadcast(df) if can_broadcast(df.sparkSession, at_most) else df


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    at_most: int | None = None,
) -> DataFrame:
    """Join on keys that may be heavily skewed in ``left``, such as a large epic or a bot account.

    Adaptive query execution (AQE) broadcasts ``right`` if it is small enough at runtime, and otherwise splits
    skewed partitions across tasks. Splitting only applies if the join reads both sides directly from a shuffle
    and its partitioning is not reused; an aggregation on the same keys, before or after, silently disables it.
    Adding a hash of the keys as an extra join key forces dedicated shuffles. The key types must match.

    ``at_most`` is an optional upper bound on the row count of ``right``. If small, a broadcast avoids both shuffles.
    """
    if can_broadcast(left.sparkSession, at_most):
        return left.join(F.broadcast(right), list(keys), how)
    key_hash = f"hash({', '.join(keys)}) AS _route"
    return (
        left.selectExpr("*", key_hash)
        .join(right.selectExpr("*", key_hash), [*keys, "_route"], how)
        .drop("_route")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe key equality. Supports inner and all left join types; key columns come from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``lookup`` without shuffling ``df``, allowing false positives.

    Use before an exact join to keep most of a large table out of the shuffle. Each lookup key sets one bit in
    a fixed-size Bloom filter, so more keys raise the false positive rate rather than the size; ten million keys
    give a rate of about 4%. The key types must match.
    """
    if len(keys) == 1 and lookup.select(*keys).dtypes[0][1] == "string":
        key_values = [
            key for (key,) in lookup.select(*keys).distinct().take(_PUSHED_KEYS + 1)
        ]
        if len(key_values) <= _PUSHED_KEYS and None not in key_values:
            return df.where(
                f"{keys[0]} IN ({', '.join(map(quoted_text, key_values))})"
                if key_values
                else "false"
            )
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {_FILTER_WORDS}) AS _word"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bloom_filter = lookup.groupBy(F.expr(word_index)).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    candidates = df.selectExpr("*", word_index).join(F.broadcast(bloom_filter), "_word")
    return candidates.where(f"_bits & {bit_mask} != 0").drop("_word", "_bits")
