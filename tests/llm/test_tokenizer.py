"""Tests for tokenizer encoding and decoding against the SentencePiece library."""

import os
import struct
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyloom.llm.piece_model import USER_DEFINED, PieceModel
from tallyloom.llm.queries import TOKENIZER_FILE, load_corpus_tokenizer, token_digests
from tallyloom.llm.tables import read_corpus
from tallyloom.llm.tokenizer import Decoder, Encoder
from tallyloom.sources.scratch import materialize
from tests.llm.support import table
from tests.support import to_sorted_rows

# Synthetic special tokens that overlap, nest or contain a space.
SPECIAL_TOKENS = ["<turn>", "<turn>>", "n><t", "▁<tool>", "heqq"]


@pytest.fixture(scope="module")
def content():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def encoder(content):
    return Encoder(PieceModel.parse(content))


@pytest.fixture(scope="module")
def decoder(content):
    return Decoder(PieceModel.parse(content))


@pytest.mark.parametrize("corpus", ["sample_dir", "awkward_corpus"])
def test_corpus_token_digests_match_sentencepiece(spark, library, corpus, request):
    source_dir = request.getfixturevalue(corpus)
    expected = []
    for doc_id, text in to_sorted_rows(
        read_corpus(spark, source_dir, "documents"), "doc_id", "text"
    ):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = library.decode(ids).encode()
        expected.append(
            (doc_id, len(ids), sha256(packed).hexdigest(), sha256(decoded).hexdigest())
        )
    assert sorted(to_sorted_rows(token_digests(spark, source_dir)), key=repr) == sorted(
        expected, key=repr
    )


def test_materialized_token_ids_decode_to_original_text(spark):
    tokenizer = load_corpus_tokenizer()
    texts = [None, "", "  Größe 語\n😀 "]
    encoded_df = table(spark, "documents", enumerate(texts)).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    decoded_df = materialize(encoded_df, "ids").select(
        "doc_id", tokenizer.decode("ids")
    )
    assert to_sorted_rows(decoded_df) == [
        (doc_id, text or "") for doc_id, text in enumerate(texts)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.text(" ▁\r\n\0aeint.-=*<s>/é語😀", max_size=60), max_size=5)
)
def test_encode_matches_sentencepiece_for_arbitrary_text(library, encoder, texts):
    assert encoder.encode(
        pa.array(texts, pa.string()), framed=False
    ).to_pylist() == list(map(library.encode, texts))


def test_encodes_repeated_characters_and_concatenated_pieces(library, encoder):
    rng = Random(0)
    pieces = [library.id_to_piece(token_id) for token_id in range(library.vocab_size())]
    texts = [
        char * length + suffix
        for char in " a.-=0"
        for length in (*range(70), 20_001)
        for suffix in ("", "the")
    ]
    texts += [
        *pieces,
        *["".join(rng.choices(pieces, k=4)).replace("▁", "") for _ in range(5_000)],
    ]
    assert encoder.encode(pa.array(texts), framed=True).to_pylist() == library.encode(
        texts, add_bos=True, add_eos=True
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 35, 132, 153, 172, 198, 229, 259, 264, 28_705])
        | st.integers(0, 31_999)
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(library, decoder, ids):
    assert decoder.decode(pa.array([ids, None], pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) or "",
        "",
    ]


def test_rejects_non_bpe_model():
    # A synthetic model file containing only a trainer spec with the unigram model type.
    with pytest.raises(ValueError, match="BPE"):
        PieceModel.parse(b"\x12\x02\x18\x01")


@pytest.fixture(scope="module")
def with_markers(content):
    """Return a SentencePiece processor, encoder and decoder with ``SPECIAL_TOKENS`` added as user-defined pieces."""
    pieces = [
        b"\x0a%c%b\x18%c" % (len(token), token, USER_DEFINED)
        for token in map(str.encode, SPECIAL_TOKENS)
    ]
    extended_proto = content + b"".join(
        b"\x0a%c%b" % (len(piece), piece) for piece in pieces
    )
    model = PieceModel.parse(extended_proto)
    return (
        SentencePieceProcessor(model_proto=extended_proto),
        Encoder(model),
        Decoder(model),
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [*SPECIAL_TOKENS, *"t <>é▁", "<tool>", "<tur", "n>", "he", "qq"]
            )
        ).map("".join)
    )
)
def test_user_defined_piece_handling_matches_sentencepiece(with_markers, texts):
    processor, encoder, decoder = with_markers
    expected = [processor.encode(text, add_bos=True, add_eos=True) for text in texts]
    ids = encoder.encode(pa.array(texts, pa.string()), framed=True)
    assert ids.to_pylist() == expected
    assert decoder.decode(ids).to_pylist() == list(map(processor.decode, expected))
