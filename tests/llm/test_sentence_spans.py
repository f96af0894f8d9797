import random
from collections import Counter
from itertools import chain, combinations, islice

import pytest

from shelfmark.llm import queries
from shelfmark.llm.sentence_spans import (
    SpanSize,
    remove_repeated_spans,
    split_sentences,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_corpus_df,
    read_input_rows,
    make_prose,
    make_sentence,
    count_by_columns,
    with_colliding_columns,
)


def meets_min_length(run, size):
    return sum(map(len, run)) >= (
        size.min_words if len(run) >= size.sentences else size.enough_words
    )


def all_runs(sentences, size):
    return [
        (a, b)
        for a, b in combinations(range(len(sentences) + 1), 2)
        if meets_min_length(sentences[a:b], size)
    ]


def shortest_runs(sentences, size):
    """Return the shortest run that meets the minimum length in each direction from every sentence boundary."""
    runs = set()
    for boundary in range(len(sentences) + 1):
        forward = ((boundary, stop) for stop in range(boundary + 1, len(sentences) + 1))
        backward = ((start, boundary) for start in reversed(range(boundary)))
        for candidates in (forward, backward):
            runs.update(
                islice(
                    (
                        (a, b)
                        for a, b in candidates
                        if meets_min_length(sentences[a:b], size)
                    ),
                    1,
                )
            )
    return sorted(runs)


def reference_retained_words(rows, size, find_runs):
    """Yield each document's ID and the words left after span deduplication, scanning the corpus in ID order."""
    seen = set()
    for doc_id, text in sorted(rows):
        sentences, removed = [
            sentence.split() for sentence in split_sentences(text)
        ], set()
        for start, stop in find_runs(sentences, size):
            run = tuple(chain.from_iterable(sentences[start:stop]))
            removed.update(range(start, stop) if run in seen else ())
            seen.add(run)
        yield doc_id, [
            word
            for i, sentence in enumerate(sentences)
            if i not in removed
            for word in sentence
        ]


def get_deduplicated_texts(spark, rows, **options):
    return dict(
        remove_repeated_spans(make_corpus_df(spark, rows), **options)
        .select("doc_id", "text")
        .collect()
    )


def test_splits_sentences_at_punctuation_before_whitespace_and_at_line_breaks():
    expected = [
        'He said "go." ',
        "It costs 3.50, really?!  ",
        "Title\n\n",
        "文。",
        "end",
    ]
    assert split_sentences("".join(expected)) == expected
    assert all("".join(split_sentences(text)) == text for text in EDGE_CASE_TEXTS[1:])


def test_input_corpus_matches_reference(spark, folder):
    expected = dict(
        reference_retained_words(
            read_input_rows(folder, "documents", "doc_id", "text"),
            SpanSize(),
            shortest_runs,
        )
    )
    assert {
        row.doc_id: row.text.split()
        for row in queries.repeated_span_removal(spark, folder).collect()
    } == expected


@pytest.mark.parametrize("size", [SpanSize(3, 1, 1000), SpanSize(2, 9, 12)])
def test_corpus_with_few_distinct_sentences_matches_reference(spark, size):
    rng = random.Random(1)
    sentence_pool = [make_sentence(length, length) for length in (1, 2, 4, 7, 13)]
    rows = [
        (doc_id, " ".join(rng.choices(sentence_pool, k=rng.randrange(12))))
        for doc_id in range(60)
    ]
    result = get_deduplicated_texts(spark, rows, size=size)
    assert {doc_id: text.split() for doc_id, text in result.items()} == dict(
        reference_retained_words(rows, size, all_runs)
    )


def test_keeps_only_first_occurrence_of_duplicate_passage(spark):
    passage = make_prose("passage", 5)
    first = make_sentence("one")
    second = make_sentence("two")
    rows = [
        (1, f"{passage} {first} {passage}"),
        (2, f"{second} {make_prose('passage', 5, '\n')}\n\n{make_sentence(2)}"),
        (3, f"{passage} {make_sentence(3)}"),
        (4, passage),
    ]
    assert get_deduplicated_texts(spark, rows) == {
        1: f"{passage} {first}",
        2: f"{second}\n{make_sentence(2)}",
        3: make_sentence(3),
        4: "",
    }


def test_removes_entire_duplicate_passage_regardless_of_sentence_lengths(spark):
    shapes = [
        (40, 12),
        (12, 40),
        (10, 10, 30, 3, 3, 3, 3),
        (1, 1, 1, 50, 1, 1, 1),
        (2,) * 26,
    ]
    passages = [
        " ".join(
            make_sentence(f"{shape}/{n}", length) for n, length in enumerate(shape)
        )
        for shape in shapes
    ]
    rows = [
        (n, f"{make_sentence(n)} {passage} {make_sentence(n + 100)}")
        for n, passage in enumerate(passages * 2)
    ]
    expected = {
        n: text if n < len(shapes) else f"{make_sentence(n)} {make_sentence(n + 100)}"
        for n, text in rows
    }
    assert get_deduplicated_texts(spark, rows) == expected


def test_removes_three_short_sentences_when_duplicate_starts_and_ends_mid_sentence(
    spark,
):
    shapes = [(1, 1, 1), (3, 4, 4), (8, 8, 8), (3,) * 6, (8, 8)]
    runs = [
        " ".join(
            make_sentence(f"{shape}/{n}", length) for n, length in enumerate(shape)
        )
        for shape in shapes
    ]
    rows = [
        (n, f"Text {n} opens alike. {run} Alike closes text {n}.")
        for n, run in enumerate(runs * 2)
    ]
    deduplicated = {
        n: f"Text {n} opens alike. Alike closes text {n}." for n in range(5, 9)
    }
    assert get_deduplicated_texts(spark, rows) == dict(rows) | deduplicated


def test_min_words_keeps_short_duplicate_spans_but_not_a_long_duplicate_sentence(spark):
    rows = [
        (
            n,
            f"{make_sentence(n)} Yes. No. Maybe. {make_sentence(n + 9)} {make_sentence('long', 55)}",
        )
        for n in (1, 2)
    ]
    assert get_deduplicated_texts(spark, rows) == {
        1: rows[0][1],
        2: f"{make_sentence(2)} {make_sentence(11)}",
    }
    result = get_deduplicated_texts(spark, rows, size=SpanSize(min_words=25))
    assert result == {
        1: rows[0][1],
        2: f"{make_sentence(2)} Yes. No. Maybe. {make_sentence(11)}",
    }


def test_removes_only_previously_seen_text_from_edge_case_rows(spark):
    result = remove_repeated_spans(
        with_colliding_columns(make_corpus_df(spark, EDGE_CASE_ROWS), "removed_chars")
    ).collect()
    assert count_by_columns(result, "doc_id", "text", "removed_chars") == Counter(
        (doc_id, "", len(text)) if doc_id in (2000, 2**63 - 1) else (doc_id, text, 0)
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert_colliding_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert get_deduplicated_texts(spark, []) == {}
