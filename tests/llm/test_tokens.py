"""Token operators against the tokenizer libraries, on small and odd texts."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from array import array

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crease.llm import byte_bpe, packing, token_counts
from crease.llm.support import vocabulary_path

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")

# Made up for the test: white space runs, control strings, other scripts, long runs.
ODD = ["", None, " ", "a", "  a  b ", "a\n \nb", "x▁y ▁ z", "</s><|endoftext|> <s>", "日本語 🙂🙂", "ha" * 3000, " " * 500, "_-" * 99, "1234567 89,5", "can't we'll"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, "en") for i, text in enumerate(ODD)] + [(None, "a", "fr"), (1, "a", "fr")]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens string")


@pytest.fixture(scope="module")
def codec():
    import tiktoken

    ranks = byte_bpe.read_ranks(vocabulary_path(byte_bpe.RANKS))
    own = byte_bpe.ByteBpe(ranks)
    return own, tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(" \n\tabcdehinorstuéäß.,'1▁人🙂"), max_size=80))
def test_own_encoder_merges_as_the_library_does(codec, text):
    own, library = codec
    assert own.encode(text) == library.encode_ordinary(text)
    assert byte_bpe.decode(own.encode(text), {rank: token.encode("latin-1") for token, rank in own.ids.items()}) == text.encode()
    words = byte_bpe.spaced_words(text)
    if words is not None:
        assert [i for word in words for i in own.encode(word)] == library.encode_ordinary(text)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("\n\tabcdehinorstuéäß.,'1▁人🙂"), min_size=1, max_size=60), max_size=30))
def test_words_encoded_side_by_side_are_merged_as_the_library_does(codec, words):
    own, library = codec
    known = byte_bpe.EncodedWords(own)
    known.learn({" " + word for word in words})
    inside = [word for word in words if not word[-1].isspace()]
    assert all(" " + word in known for word in inside)
    assert all(np.frombuffer(known[" " + word], np.uint32).tolist() == library.encode_ordinary(" " + word) for word in words)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(" \n\tabcdehinorstuéäß.,'1▁人🙂"), max_size=80))
def test_word_lengths_add_up_to_the_text(text):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(token_counts.MODEL))
    assert sum(map(token_counts.word_length, token_counts.words(text))) == len(library.encode(text))


def test_count_tokens_on_odd_rows(odd_docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(token_counts.MODEL))
    found = sorted(map(tuple, token_counts.count_tokens(odd_docs, context=100).collect()), key=str)
    rows = [(row.doc_id, row.text or "") for row in odd_docs.collect()]
    assert found == sorted(((i, len(text.encode()), n := len(library.encode(text)), n > 100) for i, text in rows), key=str)


def test_digests_round_trip(odd_docs, codec):
    digests = byte_bpe.token_digests(byte_bpe.encode_documents(odd_docs))
    found = {row.decoded_sha256: row for row in digests.collect()}
    for text in ODD:
        row = found[hashlib.sha256((text or "").encode()).hexdigest()]
        ids = codec[1].encode_ordinary(text or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def check_pack(lengths, window):
    sequences = packing.pack(lengths, window)
    covered = [[] for _ in lengths]
    for sequence in sequences:
        size = sum(length for _, _, length in sequence)
        assert size == window or size & (size - 1) == 0
        for document, start, length in sequence:
            covered[document].append((start, length))
    for pieces, length in zip(covered, lengths):
        at = 0
        for start, size in sorted(pieces):
            assert start == at and size > 0
            at += size
        assert at == length
    return sequences


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 200), max_size=60))
def test_every_token_is_packed_once(lengths):
    check_pack(lengths, 64)


def test_remainders_of_varied_lengths_mostly_stay_whole():
    random.seed(8)
    lengths = [random.randint(1, 1023) for _ in range(8000)]  # as many tokens as one block
    pieces = sum(map(len, check_pack(lengths, 1024)))
    assert pieces < 1.1 * len(lengths)


def test_pieces_hold_the_documents_ids(odd_docs, codec):
    rows = packing.pack_documents(odd_docs, window=32).where("doc_id = 9").orderBy("start").collect()
    ids = codec[1].encode_ordinary(ODD[9]) + [0]
    assert sum(row.length for row in rows) == len(ids) == rows[0].doc_tokens
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(array("I", ids[row.start : row.start + row.length]).tobytes())


def test_token_operators_on_an_empty_table(odd_docs):
    empty = odd_docs.where("false")
    assert token_counts.count_tokens(empty).count() == 0
    assert byte_bpe.token_digests(byte_bpe.encode_documents(empty)).count() == 0
    assert packing.pack_documents(empty).count() == 0
