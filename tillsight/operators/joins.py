"""Many-to-one joins on skewed keys, and Bloom filter helpers.

Adaptive query execution splits a skewed join only in some plans, and not when either side, or the
next step, is an aggregate on the join key. `skew_aware_join` stays balanced in any plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from tillsight.functions.amounts import total
from tillsight.runtime import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
# Rows are counted per hash bucket of the join key, which caps the counts table at this many rows.
LOAD_BUCKETS = 2**16
MIN_PIECE_ROWS = 20_000
# Maximum number of 64-bit words (one per row) in a Bloom filter, regardless of the key count.
FILTER_WORDS = 2**20
# Hash offsets that select a key's bits within its word. They do not overlap the word index bits.
_BIT_OFFSETS = (0, 52, 58)


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame to estimate whether it is small enough to broadcast."""
    row_bytes = octet_length(struct("*").cast("string")) + 8 * len(df.columns)
    total_bytes = df.select(row_bytes.alias("bytes")).agg(total("bytes")).first()[0]
    return total_bytes <= MAX_BROADCAST_BYTES


def bloom_prefilter(rows: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter ``rows`` to those whose key may be in ``lookup``, without shuffling them.

    Each lookup key sets three bits in a broadcast Bloom filter. There are no false negatives. The
    false positive rate grows with the key count: about 1 in 70 at five million. Null keys match.
    """
    keys = lookup.select(*(col(name).cast(rows.schema[name].dataType) for name in on))
    key_hash = xxhash64(*on)
    return rows.join(
        broadcast(_build_bloom_filter(keys, key_hash)),
        _might_contain(key_hash),
        "left_semi",
    )


def sifted(
    rows: DataFrame, on: Sequence[str], involving: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into guaranteed unique rows and possible duplicates, by the ``on`` columns.

    Only key hashes are shuffled. Duplicate hashes form a Bloom filter as in `bloom_prefilter`, so
    the second output has every copy of a duplicated row plus a few false positives. ``rows`` is
    read once for the filter and once per output, so it must be deterministic. If ``involving`` is
    given, equal rows count as duplicates only if at least one of them meets that condition.
    """
    key_hash = xxhash64(*on)
    is_duplicate = count("*") > 1
    if involving is not None:
        is_duplicate &= bool_or(involving)
    hash_groups = rows.groupBy(key_hash.alias("fingerprint"))
    duplicate_hashes = hash_groups.agg(is_duplicate.alias("repeated")).filter(
        "repeated"
    )
    bloom_filter = broadcast(
        materialize(_build_bloom_filter(duplicate_hashes, col("fingerprint")))
    )
    in_filter = _might_contain(key_hash)
    return rows.join(bloom_filter, in_filter, "left_anti"), rows.join(
        bloom_filter, in_filter, "left_semi"
    )


def _bloom_word_and_masks(key_hash: Column) -> tuple[Column, list[Column]]:
    word_index = pmod(shiftright(key_hash, 6), lit(FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_OFFSETS
    )
    return word_index, [
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    ]


def _build_bloom_filter(keys: DataFrame, key_hash: Column) -> DataFrame:
    word_index, masks = _bloom_word_and_masks(key_hash)
    combined_mask = reduce(lambda left, right: left.bitwiseOR(right), masks)
    return keys.groupBy(word_index.alias("_word")).agg(
        bit_or(combined_mask).alias("_bits")
    )


def _might_contain(key_hash: Column) -> Column:
    """Test filter bits one at a time, as each test hashes the row and most rows fail the first."""
    word_index, masks = _bloom_word_and_masks(key_hash)
    bit_checks = (mask.bitwiseAND(col("_bits")) != 0 for mask in masks)
    return reduce(Column.__and__, bit_checks, word_index == col("_word"))


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str = "row_seq",
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has few rows per key (inner, left, semi or anti join).

    A small lookup table is broadcast. Otherwise skewed keys are salted by ``spread_by``, a column
    that varies within a key, and only their lookup rows are replicated, once per salt value.
    ``lookup`` is read twice, so materialize it first if it is expensive to compute.
    """
    on = list(on)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), on, how)

    bucket = pmod(xxhash64(*on), lit(LOAD_BUCKETS))
    bucket_counts = materialize(rows.groupBy(bucket.alias("_bucket")).count())
    rows_per_salt = bucket_counts.agg(
        greatest(F.sum("count") / LOAD_BUCKETS, lit(MIN_PIECE_ROWS))
    ).scalar()
    salt_counts = bucket_counts.select(
        "_bucket", floor(col("count") / rows_per_salt).alias("_pieces")
    )
    skewed_buckets = salt_counts.filter(col("_pieces") > 1)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            broadcast(skewed_buckets), bucket == col("_bucket"), "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_bucket", "_pieces")

    num_salts = coalesce("_pieces", lit(1))
    salted_rows = add_salt(rows, pmod(xxhash64(spread_by), num_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")
