"""Shared DataFrame helpers: salted joins, Bloom filtering, sampling and unique column names."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_SIZE_COLUMN = "_group_rows"

_SALT_BUCKETS_PER_PARTITION = 4
_MIN_SALT_BUCKET_ROWS = 64
_FILTER_WORD_BITS = 19


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def group_size_agg() -> Column:
    """Return the row count aggregate that :func:`salted_join` uses to detect hot keys."""
    return F.count("*").alias(GROUP_SIZE_COLUMN)


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` many-to-one to ``groups``, salting hot keys to reduce skew.

    ``groups`` must be materialised and include per-key row counts from :func:`group_size_agg`. Keys
    with more than a quarter of an average partition's rows are salted by hashing ``salt_by``. Only
    those keys are broadcast, and there are at most four of them per shuffle partition.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows = groups.agg(F.sum(GROUP_SIZE_COLUMN)).first()[0] or 0
    bucket_size = max(
        n_rows / (_SALT_BUCKETS_PER_PARTITION * n_partitions), _MIN_SALT_BUCKET_ROWS
    )
    n_buckets = F.ceil(F.col(GROUP_SIZE_COLUMN) / bucket_size)
    salt_col = unique_column_name(df, "_salt")

    hot_keys = groups.filter(n_buckets > 1).select(*keys, n_buckets.alias(salt_col))
    salted = df.join(F.broadcast(hot_keys), list(keys), "left").withColumn(
        salt_col, F.pmod(F.xxhash64(*salt_by), F.coalesce(salt_col, F.lit(1)))
    )
    replicated = groups.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted.join(replicated.drop(GROUP_SIZE_COLUMN), [*keys, salt_col], how).drop(
        salt_col
    )


def sift(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may be in ``lookup`` and rows whose keys are not.

    The second group can skip the join shuffle. Uses a broadcast blocked Bloom filter of at most
    2 ** 19 words. The false positive rate is 3% at four million keys and increases beyond that.
    Null is treated as a regular key value.
    """
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    word_index = F.shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS)
    # shiftleft uses only the lowest six bits of the shift amount.
    bits = [
        F.call_function("shiftleft", one, F.hash(key_hash, F.lit(seed)))
        for seed in range(3)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    word_col = unique_column_name(df, "_word")
    bits_col = unique_column_name(df, "_bits")
    bloom = lookup.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    is_hit = (word_index == F.col(word_col)) & (
        F.col(bits_col).bitwiseAND(mask) == mask
    )
    candidates, unmatched = (
        df.join(F.broadcast(bloom), is_hit, how) for how in ("semi", "anti")
    )
    return candidates, unmatched


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` distinct rows by hashing ``key``."""
    rank = F.pmod(F.xxhash64(key), F.lit(2**52)) / 2**52
    candidates = df.filter(rank < 2 * max_rows / max(df.count(), 1))
    return candidates.distinct().orderBy(rank, *df.columns).limit(max_rows)
