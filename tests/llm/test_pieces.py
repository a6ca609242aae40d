"""Tests that SentencePiece encoding, decoding and token counts match the sentencepiece library."""

import gc
import random
import string
import sys
import weakref

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ratebook.llm import queries, words
from ratebook.llm.piece_codec import Decoder, Encoder, decode_pieces, encode_pieces
from ratebook.llm.piece_model import PieceModel
from ratebook.llm.token_counts import TokenCounter, count_tokens, iter_merges
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)

TEXTS_STRATEGY = st.lists(st.text() | st.text(" ▁\n.=abeht1é日😀"), max_size=6)


@pytest.fixture(scope="module")
def library(piece_model):
    return sentencepiece.SentencePieceProcessor(model_file=str(piece_model))


@pytest.fixture(scope="module")
def compiled(piece_model):
    model = PieceModel.read(piece_model)
    return Encoder(model), Decoder(model), TokenCounter(model)


@pytest.fixture
def model_message(piece_model):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    return model_pb2.ModelProto.FromString(piece_model.read_bytes())


@settings(max_examples=300, deadline=None)
@given(TEXTS_STRATEGY)
def test_encoding_and_token_counts_match_sentencepiece(library, compiled, texts):
    encoder, _, counter = compiled
    expected = [library.encode(text) for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected
    assert counter.count(pa.array(texts, pa.string())).tolist() == [
        len(ids) for ids in expected
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705), max_size=12
    )
)
def test_decoding_matches_sentencepiece(library, compiled, ids):
    assert compiled[1].decode(pa.array([ids], pa.list_(pa.int32())))[
        0
    ].as_py() == library.decode(ids)


def test_merges_apply_by_rank_then_left_to_right():
    ranks = {"aa": 1, "ab": 0, "aaaa": 2}
    assert list(iter_merges("aaaaab", ranks)) == [
        (0, 4, 6),
        (1, 0, 2),
        (1, 2, 4),
        (2, 0, 4),
    ]


def test_unigram_model_with_normalization_and_no_byte_fallback(model_message, tmp_path):
    # Build a synthetic model by assigning unigram-style scores to the existing pieces.
    model_message.trainer_spec.model_type = model_message.trainer_spec.UNIGRAM
    model_message.trainer_spec.byte_fallback = False
    del model_message.pieces[3:259]
    for index, piece in enumerate(model_message.pieces[3:]):
        piece.score = -5 - index**0.5 / 20
    rules = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    normalizer_spec = model_message.normalizer_spec
    nfkc = model_message.FromString(rules)
    normalizer_spec.precompiled_charsmap = nfkc.normalizer_spec.precompiled_charsmap
    normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "unigram.model").write_bytes(model_message.SerializeToString())

    reference = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    )
    model = PieceModel.read(tmp_path / "unigram.model")
    texts = [text for text in EDGE_CASE_TEXTS if text is not None and len(text) < 100]
    texts += [
        "Ｆｕｌｌ width ㈱ 𓀀𓀁 𓀂 internationalisation",
        "The quick  brown fox\tjumps.",
    ]
    ids = Encoder(model).encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert Decoder(model).decode(ids).to_pylist() == [
        reference.decode(row) for row in ids.to_pylist()
    ]


def test_rejects_model_with_user_defined_pieces(model_message, tmp_path):
    model_message.pieces[500].type = model_message.pieces[500].USER_DEFINED
    (tmp_path / "own.model").write_bytes(model_message.SerializeToString())
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.read(tmp_path / "own.model")


def test_edge_case_rows(spark, piece_model, library):
    docs = with_conflicting_columns(
        table(spark, make_edge_case_rows()), "ids", "decoded", "n_tokens", "other"
    )
    result = count_tokens(
        decode_pieces(encode_pieces(docs, piece_model), piece_model), piece_model
    )
    expected = [
        (doc_id, text, ids, library.decode(ids), len(ids), "mine")
        for doc_id, text in make_edge_case_rows()
        for ids in [library.encode(text or "")]
    ]
    assert result.columns == docs.columns
    assert to_multiset(result) == to_multiset(expected)


def test_decodes_null_and_out_of_range_ids(spark, piece_model):
    encoded = table(spark, [(None,), ([],), ([None, -1, 32_000],)], "ids array<int>")
    assert to_multiset(
        decode_pieces(encoded, piece_model).select("decoded")
    ) == to_multiset([("",), ("",), (" ⁇ " * 3,)])


def test_empty_input(spark, piece_model):
    encoded = encode_pieces(count_tokens(table(spark, []), piece_model), piece_model)
    assert decode_pieces(encoded, piece_model).collect() == []


def test_tokenization_queries_on_realistic_documents(
    spark, realistic_source, stored, library
):
    docs = [
        (doc_id, text, library.encode(text))
        for doc_id, text in stored("documents", "doc_id", "text")
    ]
    assert to_multiset(queries.piece_ids(spark, realistic_source)) == to_multiset(
        (doc_id, ids, len(ids), True) for doc_id, _, ids in docs
    )
    assert to_multiset(queries.token_counts(spark, realistic_source)) == to_multiset(
        (doc_id, len(text.encode()), len(ids), len(ids) > 4096)
        for doc_id, text, ids in docs
    )


def test_encoder_does_not_retain_per_word_objects(piece_model, library):
    encoder = Encoder(PieceModel.read(piece_model))
    rng = random.Random(0)

    def encode_and_count_allocations() -> int:
        text = " ".join(
            "".join(rng.choices(string.ascii_letters, k=10)) for _ in range(20_000)
        )
        assert encoder.encode(pa.array([text])).to_pylist() == [library.encode(text)]
        gc.collect()
        return sys.getallocatedblocks()

    # The first two batches fill the bounded cache of adjacent pieces.
    encode_and_count_allocations()
    baseline = encode_and_count_allocations()
    assert encode_and_count_allocations() - baseline < 2_000


def test_encoder_is_freed_without_cyclic_gc(piece_model):
    encoder = Encoder(PieceModel.read(piece_model))
    encoder.encode(pa.array(["a few words"]))
    weak_refs = [weakref.ref(encoder), weakref.ref(encoder._order)]
    del encoder
    assert [ref() for ref in weak_refs] == [None, None]


def test_full_word_cache_recomputes_uncached_words(monkeypatch):
    monkeypatch.setattr(words, "_MEMO_ENTRIES", 50)
    cache, cache_misses = words.PackedWordCache(), []
    keys = [b"long" * 20, b"", *(b"%d" % number for number in range(100))]

    def double_word(word: bytes) -> bytes:
        cache_misses.append(word)
        return 2 * word

    for _ in range(2):
        assert cache.results(keys, double_word) == [2 * word for word in keys]
    assert cache_misses == [*keys, keys[0], *keys[51:]]
