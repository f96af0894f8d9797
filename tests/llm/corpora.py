"""Small test corpora and related helpers. All text is synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfmark.session import create_literal_df

SYLLABLES = [
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "hé",
    "jä",
    "ko",
    "lu",
    "mi",
    "ño",
    "pa",
    "ri",
    "so",
    "tu",
]

# Names that operators use for intermediate columns, plus names that are error-prone in any query plan.
COLLIDING_COLUMN_NAMES = (
    *(
        "given_0",
        "document",
        "digest",
        "copy",
        "host",
        "line",
        "lines",
        "cut",
        "rest",
        "runs",
        "rank",
        "stripe",
    ),
    *(
        "key_hash",
        "bucket",
        "size",
        "position",
        "fingerprint",
        "root",
        "prediction",
        "count",
        "a.b",
        "back`tick",
    ),
)


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_sentence(seed, num_words=12):
    return " ".join(words(seed, num_words)).capitalize() + "."


def make_prose(seed, num_sentences=6, separator=" "):
    return separator.join(make_sentence(f"{seed}/{i}") for i in range(num_sentences))


LONG_TEXT = make_prose("long", 9000, "\n")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "One TWO",
    "  outer  and   inner spaces ",
    "no break em\x1cfile\x85next line",
    "ÉCOLE école İstanbul ΟΔΟΣ ß ﬁ Ａ é ́x",
    "nul\x00byte \U0001f6d2 漢字だけの文。次の文！",
    "marker▁inside ▁ and ▁▁before <s> </s> <unk> <|endoftext|> it's",
    "crlf;\r\nlines\r\n\r\nlines\r\n",
    "x" * 20_000,
    LONG_TEXT,
]

# The edge-case texts, plus null IDs, a duplicate row, an ID shared by two texts, and the minimum and maximum IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 1000),
    (None, make_prose("nameless")),
    (None, make_prose("twice")),
    (None, None),
    (2000, make_prose("twice")),
    (2001, make_prose("repeated")),
    (2001, make_prose("repeated")),
    (2002, make_prose("shared id")),
    (2002, make_prose("same id")),
    (-(2**63), make_prose("extreme")),
    (2**63 - 1, make_prose("extreme")),
]


def make_corpus_df(spark, rows, num_partitions=3):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    rows_with_source = [(*row, "site")[:3] for row in rows]
    return create_literal_df(
        spark, rows_with_source, "doc_id bigint, text string, source string"
    ).repartition(num_partitions)


def with_colliding_columns(docs_df, *extra_names):
    return docs_df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*COLLIDING_COLUMN_NAMES, *extra_names)),
    )


def assert_colliding_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in COLLIDING_COLUMN_NAMES
    )


def read_input_rows(folder, table_name, *columns):
    values = (
        pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
        .to_pydict()
        .values()
    )
    return list(zip(*values, strict=True))


def count_by_columns(rows, *columns):
    """Count collected rows by their values in the given columns."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def null_first(doc_id):
    return doc_id is not None, doc_id
