import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfmark.llm import queries, simhash
from shelfmark.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
)
from shelfmark.session import create_literal_df
from shelfmark.storage.scratch import Scratch
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_corpus_df,
    read_input_rows,
    make_prose,
    count_by_columns,
    with_colliding_columns,
)
from tests.support import collect_multiset


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=3):
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_result(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups(value for _, value in fingerprints)
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, member in rows_with_id
                    if member in groups[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def signed(value):
    return value - (value >> 63 << 64)


def make_clustered_fingerprints(spark):
    """Generate random walks with steps near the Hamming distance threshold, plus a dense cluster varying in only 11 bits."""
    rng, values = random.Random(1), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(15):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            values.add(value)
    bits = [63, *range(0, 40, 4)]
    values |= {sum(1 << bit for bit in bits if rng.random() < 0.5) for _ in range(300)}
    values = sorted(map(signed, values))
    return values, create_literal_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )


def test_input_corpus_matches_reference(spark, folder):
    expected = reference_result(read_input_rows(folder, "documents", "doc_id", "text"))
    assert collect_multiset(queries.simhash_groups(spark, folder)) == Counter(
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    )


@pytest.mark.parametrize(("max_distance", "cell_rows"), [(0, 512), (3, 20), (5, 512)])
def test_pivots_and_cell_splitting_preserve_connected_components(
    spark, max_distance, cell_rows
):
    values, df = make_clustered_fingerprints(spark)
    expected = {
        value: min(group)
        for value, group in reference_groups(values, max_distance).items()
        if value != min(group)
    }
    assert (
        dict(find_fingerprint_components(df, max_distance, cell_rows).collect())
        == expected
    )


def test_cells_do_not_exceed_row_limit(spark):
    with Scratch(spark, "test") as scratch:
        cells = simhash._partition_into_cells(
            make_clustered_fingerprints(spark)[1], 3, 20, scratch
        )
        assert cells.groupBy("cell").count().agg(F.max("count")).first()[0] <= 20


def test_edge_case_rows_and_near_duplicates_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, f"{make_prose('base', 60)} {make_prose(doc_id, 1)}")
            for doc_id in range(30)
        ),
    ]
    expected = reference_result(rows)
    assert len({group for *_, group in expected}) < len(
        {value for _, value, _ in expected}
    )
    result = find_near_duplicate_groups(
        with_colliding_columns(make_corpus_df(spark, rows), "component_id")
    )
    assert collect_multiset(result) == Counter(
        (doc_id, signed(value), group) for doc_id, value, group in expected
    )


def test_keeps_exactly_one_row_per_group(spark):
    text = make_prose("original", 400)
    other_text = make_prose("other")
    rows = [
        (None, text),
        (3, text + " Postscript."),
        (3, text + " Postscript."),
        (4, text),
        (None, other_text),
        (5, None),
    ]
    result = drop_near_duplicates(
        with_colliding_columns(make_corpus_df(spark, [*rows, (6, "")]))
    ).collect()
    assert count_by_columns(result, "doc_id", "text") == Counter([rows[1], *rows[-2:]])
    assert_colliding_columns_preserved(result)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_corpus_df(spark, [])).collect() == []
