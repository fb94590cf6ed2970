"""Tests for suffix-array subword encoding: parity with SentencePiece and encode/decode round trips."""

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from riverflow.llm import pieces, queries, subwords
from riverflow.llm.arrays import to_byte_buffer, iter_text_slices
from riverflow.llm.pieces import DEFAULT_MODEL, Vocabulary, load_vocabulary
from riverflow.llm.subwords import decode, encode
from riverflow.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    collect_and_check_extra_columns,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_rows, sample_folder

ALPHABETS = ["a", "ab ", " ", " \n\t-=*", "the rin", "привет ", "中文😀\x00▁ é", ".-_/"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@settings(deadline=None, max_examples=60, database=None)
@given(
    *[
        st.lists(
            st.text("aaaaab\x00", min_size=1, max_size=size), min_size=1, max_size=12
        )
        for size in (40, 20)
    ]
)
def test_suffix_array_finds_all_occurrences(words, patterns):
    text, patterns = b"".join(word.encode() + b"\xff" for word in words), patterns + [
        word[-20:] for word in words
    ]
    actual = SuffixArray(np.frombuffer(text, np.uint8), 20).occurrences(
        *to_byte_buffer(pa.array(patterns))
    )
    matches_by_pattern = (
        re.finditer(f"(?={pattern})".encode(), text) for pattern in patterns
    )
    expected = [
        (pattern_index, match.start())
        for pattern_index, matches in enumerate(matches_by_pattern)
        for match in matches
    ]
    assert sorted(zip(*actual)) == expected


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(
        st.one_of(
            st.text(), *(st.text(alphabet, max_size=300) for alphabet in ALPHABETS)
        ),
        min_size=1,
    )
)
def test_token_ids_match_sentencepiece(library, texts):
    ids = load_vocabulary().encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts, num_threads=1)
    assert load_vocabulary().decode(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_all_pieces_and_long_runs_match_sentencepiece_across_slices_and_lattices(
    library, monkeypatch
):
    monkeypatch.setattr(pieces, "LATTICE_BYTES", 20_000)
    piece_texts = [
        library.id_to_piece(piece_id) for piece_id in range(library.get_piece_size())
    ]
    texts = [
        *piece_texts,
        "a" * 5_001,
        " " * 777,
        "=-" * 900,
        generate_text(1, 400).replace(" ", ""),
    ]
    actual = [
        ids
        for text_slice in iter_text_slices(pa.array(texts), 70_000)
        for ids in load_vocabulary().encode(text_slice).to_pylist()
    ]
    assert actual == library.encode(texts, num_threads=1)


def test_sample_corpus_matches_sentencepiece_and_round_trips(spark, library):
    table = pq.read_table(f"{sample_folder('sf0.01')}/documents.parquet").sort_by(
        "doc_id"
    )
    actual = (
        queries.sentencepiece_tokens(spark, sample_folder("sf0.01"))
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert actual["token_ids"] == library.encode(
        table["text"].to_pylist(), num_threads=1
    )
    assert actual["n_tokens"] == list(map(len, actual["token_ids"])) and all(
        actual["round_trip"]
    )


def test_edge_case_rows_round_trip(spark):
    rows = [*edge_case_rows(), (9, "a▁b", None)]
    vocabulary = load_vocabulary()
    encoded_df = encode(
        with_clashing_columns(make_documents_df(spark, rows), "Token_Ids", "decoded"),
        vocabulary,
        verify=True,
    )
    actual = collect_and_check_extra_columns(decode(encoded_df, vocabulary))
    assert len(actual) == len(rows)
    for row in actual:
        expected = ("a b", False) if row["doc_id"] == 9 else (row["text"] or "", True)
        assert (row["decoded"], row["round_trip"]) == expected
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_results_stay_aligned_with_rows_when_batch_is_split(
    spark, library, monkeypatch
):
    monkeypatch.setattr(subwords, "BATCH_BYTES", 500)
    monkeypatch.setattr(subwords, "_IDS_PER_SLAB", 90)
    rows = [(n, generate_text(n, 5 * n) if n % 7 else None) for n in range(30)]
    decoded_df = decode(
        encode(
            make_documents_df(spark, rows).coalesce(1), load_vocabulary(), verify=True
        ),
        load_vocabulary(),
    )
    actual = decoded_df.toArrow().sort_by("doc_id").to_pydict()
    assert actual["decoded"] == [text or "" for _, text in rows] and all(
        actual["round_trip"]
    )
    assert actual["token_ids"] == library.encode(actual["decoded"], num_threads=1)


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [library.bos_id(), word_id, None, word_id, library.eos_id()],
        [lead_byte_id, word_id],
        [-1, 10**6],
    ]
    decoded_df = decode(
        make_df(spark, "n int, token_ids array<int>", enumerate(id_lists)),
        load_vocabulary(),
    )
    assert [text for _, text in collect_sorted_rows(decoded_df, "n", "decoded")] == [
        None,
        "",
        "the the",
        "� the",
        "��",
    ]


def test_rejects_pieces_that_span_words():
    with pytest.raises(ValueError, match="span words"):
        Vocabulary([b"", b"a", b" ", b"a "], {1: 0.0, 2: 0.0, 3: 0.0}, [0] * 256, 0, 0)
