"""Entity resolution for premises that report under several codes, which the primary key cannot detect as duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.components import connected_components
from shelfmark.operators.joins import skew_safe_join

_FINGERPRINT_COLUMNS = ["date", "pairs", "hash_0", "hash_1"]


def recoded_premise_groups(stored: DataFrame, min_pairs: int = 5) -> DataFrame:
    """Return each premise code with its group's smallest code and size.

    Two codes are linked if they report the same set of at least ``min_pairs`` item-price pairs on the same date.
    Each group is a connected component of the resulting graph.
    """
    priced_df = stored.filter(F.col("price").isNotNull())
    components = connected_components(
        _link_identical_reports(priced_df, min_pairs)
    ).toDF("premise_code", "root")
    member_counts = components.groupBy(F.col("root").alias("group_code")).agg(
        F.count("*").alias("others")
    )
    code_groups = (
        priced_df.select("premise_code")
        .distinct()
        .join(components, "premise_code", "left")
        .select("premise_code", F.coalesce("root", "premise_code").alias("group_code"))
    )
    group_size = (F.zeroifnull("others") + 1).alias("group_size")
    return skew_safe_join(code_groups, member_counts, ["group_code"], "left").select(
        "premise_code", "group_code", group_size
    )


def _link_identical_reports(priced_df: DataFrame, min_pairs: int) -> DataFrame:
    """Link each premise to the smallest code with an identical report, with one edge per report instead of all pairs.

    Each report is reduced to an order-independent 128-bit fingerprint, so it can be partially aggregated and is
    never held in memory in full. An item occurs once per report, so no two hashes cancel out under XOR.
    """
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "item_code", "price")).alias(f"hash_{seed}")
        for seed in (0, 1)
    )
    fingerprints = (
        priced_df.groupBy("date", "premise_code")
        .agg(F.count("*").alias("pairs"), *hashes)
        .filter(F.col("pairs") >= min_pairs)
    )
    duplicates = (
        fingerprints.groupBy(_FINGERPRINT_COLUMNS)
        .agg(F.min("premise_code").alias("smallest"), F.count("*").alias("premises"))
        .filter(F.col("premises") > 1)
    )
    return skew_safe_join(fingerprints, duplicates, _FINGERPRINT_COLUMNS).select(
        "premise_code", "smallest"
    )
