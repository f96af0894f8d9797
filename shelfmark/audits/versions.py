"""Track changes to the publisher's files across successive downloads.

A version is a full snapshot of one file: all rows with the same ``fetched_at`` and ``file_month``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfmark.functions.prices import sum_where
from shelfmark.operators.joins import skew_safe_join
from shelfmark.schema import JOIN_KEY, KEY, PRICES, VERSION_COLUMNS, Table
from shelfmark.sources.conform import filter_complete_keys, filter_valid_rows
from shelfmark.storage.scratch import materialize
from shelfmark.storage.warehouse import Snapshot, Warehouse, retry_on_conflict

REVISION_HISTORY = Table(
    "price_revision_history",
    {
        "file_month": "date",
        **PRICES.types,
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    dated_by="file_month",
)

# A row's presence across file versions is encoded as a bitmask, with this many versions per word. The lowest bit
# of each word carries over the last version of the previous word.
_VERSIONS_PER_BITMASK = 62


def revision_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one validity interval per run of consecutive versions containing a price."""
    return _find_version_runs(versions, _build_version_timeline(versions))


def count_version_changes(versions: DataFrame) -> DataFrame:
    """Count the keys added, removed, changed and unchanged in each file version relative to the previous one.

    A key changes when a price is added to or removed from its set of prices. Each row's occurrences across versions
    can therefore be aggregated into one bitmask before the shuffle, and each key's prices into two, without ever
    collecting a set of prices.
    """
    version_index = F.row_number().over(_file_version_window()) - 1
    bit_position = {
        "word": F.floor(version_index / _VERSIONS_PER_BITMASK),
        "bit": version_index % _VERSIONS_PER_BITMASK + 1,
    }
    timeline = _build_version_timeline(versions, **bit_position)
    carryover = timeline.filter(F.col("bit") == _VERSIONS_PER_BITMASK).withColumns(
        {"word": F.col("word") + 1, "bit": F.lit(0)}
    )
    bitmask_counts = (
        skew_safe_join(
            filter_valid_rows(versions),
            timeline.unionByName(carryover),
            VERSION_COLUMNS,
        )
        .groupBy(*JOIN_KEY, "price", "file_month", "word")
        .agg(F.expr("bit_or(shiftleft(1L, bit)) AS held"))
        .groupBy(*JOIN_KEY, "file_month", "word")
        .agg(
            F.expr("bit_or(held) AS present"),
            F.expr("bit_or(held ^ shiftleft(held, 1)) AS differs"),
        )
        .groupBy("file_month", "word", "present", "differs")
        .count()
    )
    in_current, in_previous = (
        F.getbit("present", F.col("bit") - offset) == 1 for offset in (0, 1)
    )
    differs = F.getbit("differs", "bit") == 1
    conditions = {
        "added": in_current & ~in_previous,
        "removed": in_previous & ~in_current,
        "changed": in_current & in_previous & differs,
        "unchanged": in_current & ~differs,
    }
    identical = F.col("previous_fetched_at").isNotNull() & (
        sum_where(differs, "count") == 0
    )
    by_version = skew_safe_join(
        bitmask_counts, timeline, ["file_month", "word"]
    ).unionByName(timeline, allowMissingColumns=True)
    return by_version.groupBy("file_month", "fetched_at", "previous_fetched_at").agg(
        *(
            sum_where(condition, "count").alias(name)
            for name, condition in conditions.items()
        ),
        identical.alias("identical"),
    )


@retry_on_conflict
def store_revision_history(versions: DataFrame, warehouse: Warehouse) -> Snapshot:
    """Write :func:`revision_history` as a table, from which every version can be rebuilt."""
    with warehouse.draft("revision_history") as draft:
        draft.replace(REVISION_HISTORY, revision_history(versions))
        return draft.publish()


def profile_late_arrivals(versions: DataFrame) -> DataFrame:
    """Count keys by days late relative to the latest known date, with the share each lookback window would cover."""
    rows = filter_complete_keys(versions).filter(
        F.col("date") <= F.col("fetched_at").cast("date")
    )
    arrivals = (
        rows.groupBy(*KEY)
        .agg(F.min("fetched_at").alias("fetched_at"))
        .groupBy("fetched_at", "date")
        .count()
    )
    # The unpartitioned windows below only see one row per download and one row per days_late value, respectively.
    prior_downloads_window = Window.orderBy("fetched_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        arrivals.groupBy("fetched_at")
        .agg(F.max("date").alias("newest"))
        .select(
            "fetched_at", F.max("newest").over(prior_downloads_window).alias("frontier")
        )
    )
    running_window = Window.orderBy("days_late")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        arrivals.join(watermarks, "fetched_at")
        .groupBy(
            F.greatest(F.datediff("frontier", "date"), F.lit(0)).alias("days_late")
        )
        .agg(F.sum("count").alias("key_count"))
        .withColumn(
            "covered_share",
            F.sum("key_count").over(running_window)
            / F.sum("key_count").over(total_window),
        )
    )


def _file_version_window() -> WindowSpec:
    return Window.partitionBy("file_month").orderBy("fetched_at")


def _build_version_timeline(versions: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return one row per version, with the previous and next fetch times of the same file."""
    adjacent_fetches = {
        "previous_fetched_at": F.lag("fetched_at").over(_file_version_window()),
        "next_fetched_at": F.lead("fetched_at").over(_file_version_window()),
    }
    return materialize(
        versions.select(*VERSION_COLUMNS)
        .distinct()
        .withColumns(adjacent_fetches | extra_columns)
    )


def _find_version_runs(versions: DataFrame, timeline: DataFrame) -> DataFrame:
    """Compute each row's validity intervals in one aggregation, from the versions containing it and their successors.

    An interval starts at a version found only in the first set and ends at one found only in the second. Both sets
    are bounded by the number of downloads of the file, regardless of how many duplicates the row has.
    """
    present_versions = F.collect_set("fetched_at")
    next_versions = F.collect_set("next_fetched_at")
    return (
        skew_safe_join(filter_valid_rows(versions), timeline, VERSION_COLUMNS)
        .groupBy(*JOIN_KEY, "price", "file_month")
        .agg(
            F.sort_array(F.array_except(present_versions, next_versions)).alias(
                "valid_from"
            ),
            F.sort_array(F.array_except(next_versions, present_versions)).alias(
                "valid_to"
            ),
        )
        .select(
            "file_month",
            *KEY,
            "price",
            F.inline(F.arrays_zip("valid_from", "valid_to")),
        )
    )
