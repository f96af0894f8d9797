import hashlib
from array import array
from collections import Counter

import pyarrow.compute as pc
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfmark.llm import queries
from shelfmark.llm.chunk_table import encode_by_chunks
from shelfmark.llm.tokenizing import (
    decode_pieces,
    encode_and_decode_pieces,
    encode_pieces,
    encode_tokens,
)
from shelfmark.session import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_corpus_df,
    read_input_rows,
    with_colliding_columns,
)
from tests.support import collect_multiset


@pytest.fixture(scope="module")
def model(vocabularies):
    return str(vocabularies / queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_input_corpus_matches_sentencepiece(spark, folder, library):
    encoded = [
        (doc_id, library.encode(text))
        for doc_id, text in read_input_rows(folder, "documents", "doc_id", "text")
    ]
    assert collect_multiset(queries.sentencepiece_round_trip(spark, folder)) == Counter(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in encoded
    )


def test_edge_case_rows_across_multiple_blocks_match_sentencepiece(
    spark, model, library
):
    rows = [
        *EDGE_CASE_ROWS,
        *((width, f"a{' ' * width}b{' ' * width}") for width in range(40)),
        *[(7, None)] * 900,
    ]
    docs = with_colliding_columns(make_corpus_df(spark, rows), "ids", "block")
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    for result in (
        decode_pieces(encode_pieces(docs, model, 500), model),
        encode_and_decode_pieces(docs, model),
    ):
        assert Counter(
            (doc_id, tuple(ids), text) for doc_id, ids, text in result.collect()
        ) == Counter(
            (doc_id, tuple(ids), library.decode(ids)) for doc_id, ids in expected
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_tokenizer_regardless_of_whitespace_handling(
    spark, vocabularies, name
):
    tokenizer = Tokenizer.from_file(str(vocabularies / name))
    result = encode_tokens(
        make_corpus_df(spark, EDGE_CASE_ROWS), (vocabularies / name).as_uri()
    ).collect()
    assert Counter(
        (doc_id, tuple(array("i", ids))) for doc_id, ids in result
    ) == Counter(
        (doc_id, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids))
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_each_distinct_word_is_segmented_once_and_texts_are_not_shuffled(spark, capsys):
    segmented_count = spark.sparkContext.accumulator(0)

    class WordLengthTokenizer:
        def split(self, texts):
            return pc.ascii_split_whitespace(texts)

        def segment(self, chunks):
            segmented_count.add(len(chunks))
            return [[len(chunk)] for chunk in chunks]

    docs = make_corpus_df(
        spark,
        [(doc_id, f"the {'w' * (1 + doc_id % 20)} the") for doc_id in range(2000)],
    )
    encoded = encode_by_chunks(docs, WordLengthTokenizer(), block_bytes=1000)
    encoded.explain()
    assert dict(encoded.collect()) == {
        doc_id: [3, 1 + doc_id % 20, 3] for doc_id in range(2000)
    }
    assert segmented_count.value == 21
    assert capsys.readouterr().out.count("Exchange") == 2


def test_rejects_model_with_piece_spanning_word_boundary(spark, model, tmp_path):
    with open(model, "rb") as model_file:
        (tmp_path / "altered.model").write_bytes(
            model_file.read().replace("▁because".encode(), "be▁cause".encode())
        )
    with pytest.raises(ValueError, match="be▁cause"):
        encode_pieces(make_corpus_df(spark, []), str(tmp_path / "altered.model"))


def test_decoding_preserves_other_columns_and_null_ids(spark, model, library):
    encoded = create_literal_df(
        spark, [(None,), ([],), (library.encode("Hi"),)], "ids array<int>"
    )
    result = decode_pieces(with_colliding_columns(encoded, "text"), model).collect()
    assert [row.text for row in result] == [None, "", "Hi"]
    assert_colliding_columns_preserved(result)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_produces_no_tokens(spark, model, rows):
    assert dict(encode_pieces(make_corpus_df(spark, rows), model).collect()) == {
        doc_id: [] for doc_id, _ in rows
    }
