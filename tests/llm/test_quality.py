import re
from collections import Counter, defaultdict

from shelfmark.llm import queries
from shelfmark.llm.quality import METRIC_COLUMNS, QualityThresholds, apply_quality_rules
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_corpus_df,
    read_input_rows,
    make_prose,
    count_by_columns,
    with_colliding_columns,
    words,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
RESULT_COLUMNS = ("doc_id", *METRIC_COLUMNS, "base_failed", "kept", "removed_lines")


def reference_metrics(text):
    tokens = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigram_offsets = defaultdict(list)
    for start in range(len(tokens) - 2):
        trigram_offsets[" ".join(tokens[start : start + 3])].append(start)
    repeated = {
        start + i
        for starts in trigram_offsets.values()
        if len(starts) > 1
        for start in starts
        for i in (0, 1, 2)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def reference_quality_results(rows):
    def normalize_lines(text):
        lines = (
            WORD_PATTERN.findall(re.sub("[0-9]", "0", line.lower()))
            for line in text.split("\n")
        )
        return [tuple(line) for line in lines if line]

    distinct_docs = {(source, text or "") for _, text, source in rows}
    docs_per_host = Counter(source for source, _ in distinct_docs)
    line_counts = Counter(
        (source, line)
        for source, text in distinct_docs
        for line in set(normalize_lines(text))
    )
    for doc_id, text, source in rows:
        metrics = reference_metrics(text or "")
        threshold = min(100, max(5, docs_per_host[source] / 100))
        removed = [
            line
            for line in normalize_lines(text or "")
            if line_counts[source, line] > threshold
        ]
        failed = metrics[0] < 50 or 100 * metrics[-1] > 50 * metrics[0]
        yield doc_id, *metrics, failed, not failed and 2 * sum(
            map(len, removed)
        ) <= metrics[0], len(removed)


def get_results_by_id(docs, **options):
    return {row.doc_id: row for row in apply_quality_rules(docs, **options).collect()}


def test_input_corpus_matches_reference(spark, folder):
    expected = Counter(
        reference_quality_results(
            read_input_rows(folder, "documents", "doc_id", "text", "source")
        )
    )
    assert any(row[-1] for row in expected)
    assert (
        count_by_columns(
            queries.quality_verdicts(spark, folder).collect(), *RESULT_COLUMNS
        )
        == expected
    )


def test_removes_line_only_on_hosts_where_it_is_frequent(spark):
    footers = [
        "Page 1 of 9",
        "PAGE 2 OF 9",
        " page  3 of 9\r",
        "page\t4 of 7",
        "Page 5 of 9",
        "Page 6 of 9",
    ]
    rows = [
        (n, f"{make_prose(n)}\n{footer}\n\nEnd {words(n, 1)}", None)
        for n, footer in enumerate(footers)
    ]
    rows += [
        (10 + n, f"{footer}\n{make_prose(n)}\n{footer}", "five pages")
        for n, footer in enumerate(footers[:5])
    ]
    result = get_results_by_id(make_corpus_df(spark, rows))
    assert [result[n].text for n in range(6)] == [
        f"{make_prose(n)}\n\nEnd {words(n, 1)}" for n in range(6)
    ]
    assert all(result[doc_id].text == text for doc_id, text, _ in rows[6:])
    assert all(row.kept for row in result.values())


def test_large_host_applies_line_percent_threshold(spark):
    rows = [
        (n, make_prose(n) + "\nIn ten" * (n < 10) + "\nIn eleven" * (n < 11))
        for n in range(100)
    ]
    result = get_results_by_id(
        make_corpus_df(spark, rows), limits=QualityThresholds(max_line_percent=10)
    )
    assert result[0].text == make_prose(0) + "\nIn ten"


def test_hot_host_removes_line_in_over_100_documents_regardless_of_percent(spark):
    rows = [
        (
            n,
            make_prose(n, 1)
            + "\nAt the ceiling" * (n < 100)
            + "\nAbove it" * (n < 101),
        )
        for n in range(12_000)
    ]
    result = get_results_by_id(make_corpus_df(spark, rows))
    assert {n: row.text for n, row in result.items()} == {
        n: text.removesuffix("\nAbove it") for n, text in rows
    }


def test_document_is_depleted_when_over_half_of_its_words_are_removed(spark):
    notice = " ".join(words("notice", 40))
    result = get_results_by_id(
        make_corpus_df(
            spark, [(n, f"{notice}\n{' '.join(words(n, n))}") for n in range(37, 44)]
        )
    )
    assert [n for n in sorted(result) if result[n].kept] == [40, 41, 42, 43]
    assert all(
        row.depleted != row.kept and row.removed_words == 40 for row in result.values()
    )


def test_exact_duplicates_are_not_treated_as_boilerplate(spark):
    result = get_results_by_id(
        make_corpus_df(spark, [(n, make_prose("copied")) for n in range(300)])
    )
    assert {(row.kept, row.text) for row in result.values()} == {
        (True, make_prose("copied"))
    }


def test_base_rule_boundaries(spark):
    texts = [
        words(1, 49),
        words(1, 50),
        words(2, 25) * 2 + words(3, 50),
        words(2, 25) * 2 + words(3, 49),
    ]
    result = get_results_by_id(
        make_corpus_df(spark, list(enumerate(map(" ".join, texts))))
    )
    assert [result[n].base_failed for n in range(4)] == [True, False, False, True]


def test_edge_case_rows_match_reference(spark):
    rows = [
        (*row, None if i % 2 else "site")
        for i, row in enumerate([*EDGE_CASE_ROWS, EDGE_CASE_ROWS[-2]])
    ]
    result_df = apply_quality_rules(
        with_colliding_columns(make_corpus_df(spark, rows), "KEPT", "n_words")
    )
    result = result_df.collect()
    assert count_by_columns(result, *RESULT_COLUMNS) == Counter(
        reference_quality_results(rows)
    )
    assert count_by_columns(result, "doc_id", "text", "source") == Counter(rows)
    assert "KEPT" not in result_df.columns
    assert_colliding_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert get_results_by_id(make_corpus_df(spark, [])) == {}
