import pytest

from shelfmark.llm import queries, sql
from tests.exports import write_table
from tests.llm.corpora import EDGE_CASE_TEXTS, make_prose
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module", params=["given", "odd"])
def tables(request, exports, tmp_path_factory):
    if request.param == "given":
        return exports["sf0.01"]
    folder = tmp_path_factory.mktemp("odd")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(f"{make_prose(n, n)}\n{make_prose('footer', 4)}" for n in range(12)),
    ]
    rows = [
        (doc_id, text, "site" if doc_id % 5 == 0 else None)
        for doc_id, text in enumerate(texts)
    ]
    write_table(
        folder / "documents.parquet",
        rows,
        {"doc_id": "bigint", "text": "string", "source": "string"},
    )
    write_table(
        folder / "pages.parquet",
        rows,
        {"page_id": "bigint", "html": "string", "url": "string"},
    )
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.quality_verdicts, queries.warc_round_trip],
)
def test_query_matches_reference_sql(spark, tables, query):
    columns, rows = run_sql(
        tables, getattr(sql, query.__name__.upper()), ["documents", "pages"]
    )
    result = query(spark, tables)
    assert result.dtypes == columns
    assert_same_rows(result.collect(), rows)


def test_quality_verdicts_match_reference_sql_on_hot_host(spark, tmp_path):
    rows = [
        (
            n,
            make_prose(n, 1)
            + "\nAt the ceiling" * (n < 100)
            + "\nAbove it" * (n < 101),
            "hot",
        )
        for n in range(12_000)
    ]
    write_table(
        tmp_path / "documents.parquet",
        rows,
        {"doc_id": "bigint", "text": "string", "source": "string"},
    )
    _, expected = run_sql(str(tmp_path), sql.QUALITY_VERDICTS, ["documents"])
    assert_same_rows(queries.quality_verdicts(spark, str(tmp_path)).collect(), expected)
