"""A blocked Bloom filter of the stored keys, persisted as a table (Putze, Sanders and Singler, WEA 2007).

All bits of a key fall in one block, and each block is one row. Building the filter is therefore an aggregation and
probing it is an equi-join, so it never has to fit on one machine.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.schema import KEY, PRICES, Table
from shelfmark.sources.conform import filter_complete_keys
from shelfmark.storage.warehouse import Snapshot, Warehouse, retry_on_conflict

# Four 64-bit words for 16 keys, with two bits per key in each word: at most 2.5 bytes per key, and a false positive
# rate of about 1 in 800.
WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
KEYS_PER_BLOCK = 16

KEY_FILTER = Table(
    "key_filter", {"block": "bigint", **dict.fromkeys(WORD_COLUMNS, "bigint")}
)

# The warehouse property that records the filter's block count and the snapshot version it covers.
FILTER_PROPERTY = "key_filter"

# Target number of feed keys per join bucket ("lane"). Blocks are replicated across lanes so that a filter with
# few blocks does not skew the join.
KEYS_PER_LANE = 64


@retry_on_conflict
def store_key_filter(warehouse: Warehouse) -> Snapshot:
    """Build and store the Bloom filter. It is sized for the stored key count, so rebuild it after 50% growth."""
    with warehouse.draft("key_filter") as draft:
        stored_df = draft.base.read(PRICES)
        num_blocks = stored_df.count() // KEYS_PER_BLOCK + 1
        draft.replace(
            KEY_FILTER, _merge_blocks(_build_filter_blocks(stored_df, num_blocks))
        )
        draft.notes[FILTER_PROPERTY] = {
            "blocks": num_blocks,
            "version": draft.base.version,
        }
        return draft.publish()


def probe_bloom_filter(feed_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the distinct feed keys with a ``maybe_stored`` flag. False guarantees the key is not in the snapshot.

    Reads only the filter and the prices written after it was built. A single shuffle of the feed both deduplicates
    its keys (mostly map-side) and co-locates each key with its block.
    """
    if FILTER_PROPERTY not in snapshot.notes:
        raise LookupError("no key filter has been stored")
    warehouse = snapshot.warehouse
    metadata = snapshot.notes[FILTER_PROPERTY]
    filter_df = snapshot.read(KEY_FILTER)
    num_blocks = metadata["blocks"]
    if new_folders := snapshot.folders_beyond(
        warehouse.snapshot(metadata["version"]), PRICES
    ):
        filter_df = _merge_blocks(
            filter_df.unionByName(
                _build_filter_blocks(
                    warehouse.read_folders(PRICES, new_folders), num_blocks
                )
            )
        )

    num_lanes = num_blocks * (feed_df.count() // (num_blocks * KEYS_PER_LANE) + 1)
    filter_df = filter_df.withColumn(
        "lane", F.explode(F.sequence("block", F.lit(num_lanes - 1), F.lit(num_blocks)))
    )
    keys_df = (
        filter_complete_keys(feed_df)
        .groupBy(_hash_bucket(num_lanes).alias("lane"))
        .agg(F.collect_set(F.struct(*KEY)).alias("keys"))
    )
    bit_checks = (
        F.col(word).bitwiseAND(_word_bitmask(index)).eqNullSafe(_word_bitmask(index))
        for index, word in enumerate(WORD_COLUMNS)
    )
    joined_df = _with_bit_hash(
        keys_df.join(filter_df, "lane", "left").select(F.inline("keys"), *WORD_COLUMNS)
    )
    return joined_df.select(
        *KEY, reduce(operator.and_, bit_checks).alias("maybe_stored")
    )


def _build_filter_blocks(keys_df: DataFrame, num_blocks: int) -> DataFrame:
    words = (
        _word_bitmask(index).alias(word) for index, word in enumerate(WORD_COLUMNS)
    )
    return _with_bit_hash(keys_df).select(
        _hash_bucket(num_blocks).alias("block"), *words
    )


def _merge_blocks(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.groupBy("block").agg(
        *(F.bit_or(word).alias(word) for word in WORD_COLUMNS)
    )


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*KEY), F.lit(num_buckets))


def _with_bit_hash(keys_df: DataFrame) -> DataFrame:
    return keys_df.withColumn("bits", F.xxhash64(F.lit(1), *KEY))


def _word_bitmask(word_index: int) -> Column:
    """Return a key's two-bit mask for one word. Each bit position comes from six bits of the key's second hash."""
    first_bit, second_bit = (
        f"shiftleft(1L, int(shiftright(bits, {6 * slot}) & 63))"
        for slot in (2 * word_index, 2 * word_index + 1)
    )
    return F.expr(f"{first_bit} | {second_bit}")
