"""SentencePiece encoding and decoding, using streaming Viterbi to find the most probable ids.

Both operations are row-wise and need no shuffle.
"""

from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wristflow.llm import batches
from wristflow.llm.pieces import Vocabulary

# Scores are fixed-point integers, so rounding never depends on the length of the preceding text.
_SCORE_SCALE = 2**24


class PieceCodec:
    """Encoder and decoder for a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.weights = [
            round(_SCORE_SCALE * log_prob) for log_prob in vocabulary.log_probabilities
        ]
        self._trie = vocabulary.trie(self.weights)
        self._surfaces = pa.array(
            [*vocabulary.surfaces, "\ufffd".encode()], pa.large_binary()
        )
        self._memo = batches.BoundedCache(
            lambda segments: [
                array("i", self.stream(segment.decode())).tobytes()
                for segment in segments
            ]
        )

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield the ids of the best segmentation as soon as later input cannot change them.

        The window holds the partial trie matches, one per start position, so its size is bounded
        by the longest piece. Each match stores the score and best path up to its start. A path is
        a bitset of piece boundaries relative to the last commit. Once all surviving paths share a
        later boundary, everything before it is emitted and dropped from the state. Ties go to the
        path with the longer last piece.
        """
        trie, window, last_pieces, score, path = self._trie, [], [()], 0, 1
        for character in characters:
            children, best_ids, weight = trie[character]
            best_score, best_path = score + weight, path
            survivors, shared_bits = (
                ([(children, score, path)], path) if children else ([], -1)
            )
            for node, start_score, start_path in window:
                if entry := node.get(character):
                    children, ids, weight = entry
                    if ids and start_score + weight >= best_score:
                        best_score = start_score + weight
                        best_path = start_path
                        best_ids = ids
                    if children:
                        survivors.append((children, start_score, start_path))
                        shared_bits &= start_path
            window, score, path = (
                survivors,
                best_score,
                best_path | 1 << len(last_pieces),
            )
            last_pieces.append(best_ids)
            if (shared_bits := shared_bits & path) > 1:
                commit_pos = shared_bits.bit_length() - 1
                for boundary in range(1, commit_pos + 1):
                    if shared_bits >> boundary & 1:
                        yield from last_pieces[boundary]
                del last_pieces[:commit_pos]
                path >>= commit_pos
                window = [
                    (node, start_score, bits >> commit_pos)
                    for node, start_score, bits in window
                ]
        for boundary in range(1, len(last_pieces)):
            if path >> boundary & 1:
                yield from last_pieces[boundary]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as ids. Segments are memoised, as paths always converge between them."""
        segments, text_offsets = self._vocabulary.segments(texts)
        data, byte_offsets = batches.get_bytes_and_offsets(self._memo(segments))
        return batches.to_list_array(
            data.view(np.int32), byte_offsets[text_offsets] // 4
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text."""
        unknown_id = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, byte_offsets = batches.get_bytes_and_offsets(
            self._surfaces.take(lookup_ids)
        )
        text_offsets = batches.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        byte_strings = batches.to_binary_array(
            data, byte_offsets[text_offsets]
        ).to_pylist()
        prefix = self._vocabulary.prefix
        texts = [
            raw.decode(errors="replace").removeprefix(prefix) for raw in byte_strings
        ]
        return pa.array(texts, pa.string())


def _shared_codec(df: DataFrame, vocabulary: Vocabulary) -> Callable[[], PieceCodec]:
    return batches.broadcast_with_worker_cache(
        df.sparkSession,
        astuple(vocabulary),
        lambda fields: PieceCodec(Vocabulary(*fields)),
    )


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Add ``piece_ids`` and, with ``verify``, ``round_trip`` (true if they decode to the text).

    Null or empty text produces no ids. Texts are never truncated, and out-of-vocabulary characters
    use byte fallback. Rows are encoded independently, so duplicates are kept, other columns may be
    null, and empty input returns no rows.
    """
    get_codec = _shared_codec(docs, vocabulary)

    def encode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        extra_fields = (
            {"round_trip": pc.equal(get_codec().decode(ids), texts)} if verify else {}
        )
        return batches.to_struct(piece_ids=ids, **extra_fields)

    fields = "piece_ids: array<int>" + (", round_trip: boolean" if verify else "")
    return batches.with_struct_fields(
        docs, batches.apply_text_udf(encode, f"struct<{fields}>")
    )


def decode_pieces(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``text``, decoded from ``piece_ids``.

    A null or empty list decodes to an empty string, and control symbols are omitted. Null ids,
    unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    get_codec = _shared_codec(df, vocabulary)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return get_codec().decode(id_lists)

    return df.withColumn("text", decode("piece_ids"))
