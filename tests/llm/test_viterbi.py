"""Tests for the streaming encoder: optimal segmentation, incremental output and round trips."""

import struct
from itertools import cycle, islice

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    get_physical_plan,
    generate_text,
)
from tests.llm.toy_pieces import PIECES, TOY_VOCABULARY, enumerate_segmentations
from wristflow.llm.pieces import load_vocabulary
from wristflow.llm.queries import PIECE_MODEL, piece_encodings
from wristflow.llm.tables import read_table, get_tokenizer_path
from wristflow.llm.viterbi import PieceCodec, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(get_tokenizer_path(PIECE_MODEL))


def build_unigram_model_proto(
    pieces: dict[str, float], keeps_spaces: bool = True
) -> bytes:
    """Serialize a unigram model with the given piece scores to protobuf, field by field."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        name = text.replace(" ", "▁").encode()
        fields = bytes(
            [10, len(name), *name, 21, *struct.pack("<f", score), 24, piece_type]
        )
        return bytes([10, len(fields), *fields])

    entries = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    entries += [serialize_piece(text, score, 1) for text, score in pieces.items()]
    unigram_byte_fallback_spec = bytes([18, 5, 24, 1, 152, 2, 1])
    return (
        b"".join(entries)
        + unigram_byte_fallback_spec
        + bytes([26, 2, 32, not keeps_spaces])
    )


@given(st.text("ab cé", max_size=11))
@settings(deadline=None, max_examples=300)
def test_stream_finds_highest_scoring_segmentation(text):
    codec = PieceCodec(TOY_VOCABULARY)
    ids = list(codec.stream(text))
    segmentations = enumerate_segmentations(text)
    assert ids in segmentations
    scores = [
        sum(codec.weights[n] for n in segmentation) for segmentation in segmentations
    ]
    assert scores[segmentations.index(ids)] == max(scores)


def test_stream_emits_ids_with_bounded_lookahead(vocabulary):
    consumed = []
    infinite_text = (
        consumed.append(char) or char
        for char in cycle(generate_text(1).replace(" ", ""))
    )
    n_decoded = 0
    for piece_id in islice(PieceCodec(vocabulary).stream(infinite_text), 5000):
        n_decoded += len(vocabulary.surfaces[piece_id].decode())
        assert len(consumed) - n_decoded <= 32


def test_unigram_encoding_matches_sentencepiece(vocabulary, tmp_path):
    scores = {
        vocabulary.surfaces[n].decode(): vocabulary.log_probabilities[n]
        for n in vocabulary.text_ids
    }
    (tmp_path / "unigram.model").write_bytes(build_unigram_model_proto(scores))
    reference = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    codec = PieceCodec(load_vocabulary(tmp_path / "unigram.model"))
    texts = [generate_text(n, 12) for n in range(100)] + [
        "Hello,  world!\n日本語 \U0001fae0",
        "",
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_load_vocabulary_rejects_lossy_model(tmp_path):
    (tmp_path / "lossy.model").write_bytes(
        build_unigram_model_proto(PIECES, keeps_spaces=False)
    )
    with pytest.raises(ValueError, match="normalises"):
        load_vocabulary(tmp_path / "lossy.model")


def test_batch_encoding_matches_streaming_and_round_trips(vocabulary):
    codec = PieceCodec(vocabulary)

    @given(st.lists(st.text() | st.text("the ing.\n▁é"), min_size=1, max_size=5))
    @settings(deadline=None)
    def check(texts):
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == [
            list(codec.stream(text and f" {text}")) for text in texts
        ]
        assert codec.decode(ids).to_pylist() == texts

    check()


def test_edge_case_documents_round_trip(spark, vocabulary):
    docs_df = create_documents_df(spark, edge_case_documents()).withColumn(
        "Piece_Ids", lit("clash")
    )
    decoded_df = decode_pieces(
        encode_pieces(docs_df, vocabulary).drop("text"), vocabulary
    )
    assert "Exchange" not in get_physical_plan(decoded_df)
    expected = [(doc_id, text or "") for doc_id, text in edge_case_documents()]
    assert_same_rows(decoded_df.select("doc_id", "text"), expected)
    assert encode_pieces(docs_df.limit(0), vocabulary).collect() == []


def test_decode_handles_empty_control_and_invalid_ids(spark, vocabulary):
    utf8_lead_byte_id = vocabulary.byte_ids[0xC3]
    rows = [(None,), ([],), ([1, 2],), ([None, -5, 10**6],), ([utf8_lead_byte_id],)]
    decoded_df = decode_pieces(
        create_documents_df(spark, rows, "piece_ids array<int>"), vocabulary
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "",
        "\ufffd\ufffd\ufffd",
        "\ufffd",
    ]


def test_query_encodes_all_documents(spark, data_dir):
    n_docs = read_table(spark, data_dir, "documents").count()
    assert (
        piece_encodings(spark, data_dir).filter("round_trip AND n_pieces > 0").count()
        == n_docs
    )
