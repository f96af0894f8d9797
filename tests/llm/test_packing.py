import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from shelfmark.llm import queries
from shelfmark.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_patterns,
)
from shelfmark.session import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_corpus_df,
    read_input_rows,
    count_by_columns,
    with_colliding_columns,
)
from tests.support import collect_multiset

PIECE_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")


def token_ids_to_bytes(*token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def reference_pieces(tokenizer_dir, rows):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.PACKING_TOKENIZER))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(token_ids), 4096):
            piece = token_ids[start : start + 4096]
            yield doc_id, start, len(piece), zlib.crc32(
                token_ids_to_bytes(*piece)
            ), len(token_ids)


def reference_sequence_lengths(piece_lengths, capacity):
    """Pack pieces one at a time, shortest pack first (worst-fit decreasing), and return the sorted sequence lengths."""
    sequence_lengths = []
    for length in sorted(piece_lengths, reverse=True):
        if sequence_lengths and min(sequence_lengths) + length <= capacity:
            sequence_lengths[sequence_lengths.index(min(sequence_lengths))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def validate_and_get_sequence_lengths(packed_rows):
    """Assert that sequence IDs and offsets are contiguous, and return the sorted unpadded sequence lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def make_pieces_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, start bigint, length bigint")


@settings(deadline=None, database=None, derandomize=True)
@given(strategies.dictionaries(strategies.integers(1, 32), strategies.integers(1, 40)))
def test_histogram_plan_matches_reference_packing(histogram):
    patterns = plan_patterns(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: repeats * pattern.packs for length, repeats in pattern.contents}
        )
    assert packed_counts == histogram
    sequence_lengths = sorted(
        pattern.used for pattern in patterns for _ in range(pattern.packs)
    )
    assert sequence_lengths == reference_sequence_lengths(
        Counter(histogram).elements(), 32
    )


def test_plan_size_is_bounded_for_trillions_of_pieces():
    patterns = plan_patterns(
        {length: 10**12 // (length + 200) for length in range(1, 4097)}, 4096
    )
    assert len(patterns) <= 2 * 4096
    assert sum(
        pattern.used * pattern.packs for pattern in patterns
    ) > 0.99 * 4096 * sum(p.packs for p in patterns)


def test_sample_corpus_is_fully_packed_with_little_padding(spark, folder, vocabularies):
    result = queries.sequence_packing(spark, folder).collect()
    documents = read_input_rows(folder, "documents", "doc_id", "text")
    assert count_by_columns(result, *PIECE_COLUMNS) == Counter(
        reference_pieces(vocabularies, documents)
    )
    sequence_lengths = validate_and_get_sequence_lengths(result)
    assert sequence_lengths == reference_sequence_lengths(
        [row.length for row in result], 4096
    )
    assert sum(sequence_lengths) > 0.99 * 4096 * len(sequence_lengths)


def test_each_edge_case_row_is_packed_exactly_once(spark, vocabularies):
    result = queries.packed_pieces(
        with_colliding_columns(make_corpus_df(spark, EDGE_CASE_ROWS), "ids", "start")
    ).collect()
    assert count_by_columns(result, *PIECE_COLUMNS) == Counter(
        reference_pieces(vocabularies, EDGE_CASE_ROWS)
    )
    assert max(validate_and_get_sequence_lengths(result)) == 4096


def test_packing_equal_length_pieces_is_independent_of_partitioning(spark):
    pieces_df = with_colliding_columns(
        make_pieces_df(spark, [(n, 0, 3) for n in range(500)]), "offset"
    )
    packed_df = pack_pieces(pieces_df.repartition(7), sequence_length=10)
    assert validate_and_get_sequence_lengths(packed_df.collect()) == [6] + [9] * 166
    assert collect_multiset(
        pack_pieces(pieces_df.coalesce(1), sequence_length=10)
    ) == collect_multiset(packed_df)
    assert_colliding_columns_preserved(packed_df.collect())


def test_assemble_sequences_concatenates_pieces_and_right_pads(spark):
    encoded_df = create_literal_df(
        spark,
        [(1, token_ids_to_bytes(11, 12, 13, 14, 15)), (2, None)],
        "doc_id bigint, ids binary",
    )
    sequences_df = assemble_sequences(
        pack_pieces(split_into_pieces(encoded_df, 2, 4), 4), pad_id=0, sequence_length=4
    )
    assert sorted(sequences_df.collect()) == [
        (0, token_ids_to_bytes(11, 12, 13, 14), [1], [0]),
        (1, token_ids_to_bytes(15, 2, 2, 0), [1, 2], [0, 2]),
    ]


@pytest.mark.parametrize("length", [None, 0, 4097])
def test_pack_pieces_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(make_pieces_df(spark, [(1, 0, 5), (2, 0, length)]))


@pytest.mark.usefixtures("vocabularies")
def test_empty_input_produces_no_sequences(spark):
    assert queries.packed_pieces(make_corpus_df(spark, [])).collect() == []
