"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. The pieces are hashed into groups, Spark
sorts each group by descending length, and a tournament tree assigns each piece to the first
sequence with enough capacity. Groups are packed independently, and a task holds only one tree and
one batch in memory.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
)

from wristflow.functions.hashing import DEFAULT_SEED
from wristflow.llm import batches
from wristflow.llm.token_ids import ID_BYTES, make_text_encoder
from wristflow.operators.sizing import get_shuffle_partitions

_PIECE_DDL = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
_CHUNK_BYTES = 2 * 2**20


@dataclass(frozen=True)
class Tokenisation:
    """The path to a ``tokenizers`` file and the end-of-document token id.

    Set ``by_word`` for a tokenizer that drops whitespace and never merges across it. Each distinct
    word is then encoded once, which gives the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


@dataclass(frozen=True)
class PackingSettings:
    """Larger groups pack more efficiently; a few thousand pieces waste about 0.1% of capacity."""

    capacity: int = 4096
    group_pieces: int = 1024
    seed: int = DEFAULT_SEED


class TournamentTree:
    """Tracks free capacity in a growing list of bins. Inner nodes hold their subtree's maximum."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._room = [0, capacity]

    def _double(self) -> None:
        n_bins = len(self._room) // 2
        self._room = (
            [0] * (2 * n_bins) + self._room[n_bins:] + [self._capacity] * n_bins
        )
        for node in range(2 * n_bins - 1, 0, -1):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, and return the bin index and offset."""
        if self._room[1] < size:
            self._double()
        free_space = self._room
        n_bins = len(self._room) // 2
        node = 1
        while node < n_bins:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - n_bins, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement


def _split_documents(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split each document into pieces of ``capacity`` tokens plus any remainder."""
    doc_lengths = np.diff(offsets)
    n_pieces = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    starts = capacity * batches.concat_ranges(np.zeros_like(doc_lengths), n_pieces)
    bounds = np.append(offsets[doc_indices] + starts, offsets[-1])
    token_bytes = batches.to_binary_array(
        token_ids.astype("<u4", copy=False), ID_BYTES * bounds
    )
    columns = [
        doc_ids.take(doc_indices),
        starts,
        np.diff(bounds),
        doc_lengths[doc_indices],
        token_bytes.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def _hash_pieces(pieces: pa.RecordBatch, key_counts: Counter, seed: int) -> np.ndarray:
    """Hash each piece to a pseudo-random value that is stable across task retries.

    Duplicates are salted with their partition id and occurrence count, so a heavily repeated row
    does not skew one group. They are identical, so it does not matter which one gets which hash.
    """
    checksums = np.array(
        [zlib.crc32(ids.as_buffer(), seed) for ids in pieces["ids"]], np.uint64
    )
    keys = batches.splitmix64(pieces["doc_id"].fill_null(0).to_numpy()) + checksums
    salts = np.zeros(len(keys), np.uint64)
    for i, key in enumerate(keys.tolist()):
        salts[i] = (
            key_counts[key]
            and (TaskContext.get().partitionId() << 32) + key_counts[key]
        )
        key_counts[key] += 1
    return batches.splitmix64(keys + batches.splitmix64(salts))


def _build_grouped_pieces(
    docs: DataFrame, tokenisation: Tokenisation, settings: PackingSettings
) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), batches.sanitized_text()
    )
    n_docs, n_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    # Assume about four bytes per token; the estimate only affects the number of groups.
    estimated_pieces = n_docs + (n_bytes or 0) / (4 * settings.capacity)
    n_groups = np.uint64(max(1, math.ceil(estimated_pieces / settings.group_pieces)))
    get_encoder = batches.broadcast_with_worker_cache(
        docs.sparkSession,
        Path(tokenisation.path).read_text(encoding="utf-8"),
        lambda tokenizer_json: make_text_encoder(tokenizer_json, tokenisation.by_word),
    )

    def tokenise_and_split(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        key_counts = Counter()
        for batch in record_batches:
            for chunk in batches.chunks(batch["text"], _CHUNK_BYTES):
                token_ids, offsets = get_encoder()(batch["text"][chunk])
                ids_with_eos = np.insert(token_ids, offsets[1:], tokenisation.end_id)
                offsets = offsets + np.arange(len(offsets))
                pieces = _split_documents(
                    batch["doc_id"][chunk], ids_with_eos, offsets, settings.capacity
                )
                group_ids = _hash_pieces(pieces, key_counts, settings.seed) % n_groups
                yield pieces.append_column("group", pa.array(group_ids, pa.int32()))
            # Arrow's memory pool would otherwise retain freed pages for the life of the worker.
            pa.default_memory_pool().release_unused()

    return texts.mapInArrow(tokenise_and_split, f"{_PIECE_DDL}, group int")


def pack_documents(
    docs: DataFrame,
    tokenisation: Tokenisation,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Return one row per document piece, with its assigned sequence and offset.

    The columns are ``doc_id``, ``start`` (the piece's token offset in the document), ``length``,
    ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``.

    A null or empty text yields only the end token, and long texts are split into as many pieces as
    needed. Every row is packed, including duplicates and rows with a null id. Pieces of equal
    length are ordered by id and start. Empty input returns no rows.
    """

    def assign_sequences(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_group, tree = None, None
        for batch in record_batches:
            sequence_ids, offsets = [], []
            for group, length in zip(
                batch["group"].to_pylist(), batch["length"].to_pylist()
            ):
                if group != current_group:
                    current_group = group
                    tree = TournamentTree(settings.capacity)
                sequence_index, offset = tree.place(length)
                sequence_ids.append(group << 32 | sequence_index)
                offsets.append(offset)
            yield (
                batch.drop_columns("group")
                .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64()))
            )

    return (
        _build_grouped_pieces(docs, tokenisation, settings)
        .repartitionById(get_shuffle_partitions(docs.sparkSession), "group")
        .sortWithinPartitions(
            "group", desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
        .mapInArrow(
            assign_sequences, f"{_PIECE_DDL}, sequence_id bigint, offset bigint"
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return ``sequence_id``, ``input_ids``, ``n_tokens`` and ``pieces`` for each packed sequence.

    ``pieces`` lists the offset, length and ``doc_id`` of each piece, for attention masks. A
    sequence is padded to ``capacity`` unless its length is a power of two.
    """

    @arrow_udf("array<int>")
    def unpack_token_ids(packed: pa.Array) -> pa.Array:
        data, offsets = batches.get_bytes_and_offsets(packed)
        return batches.to_list_array(data.view("<i4"), offsets // ID_BYTES)

    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").cast("int").alias("n_tokens")
    )
    token_ids = unpack_token_ids(
        expr("aggregate(pieces, X'', (whole, piece) -> concat(whole, piece.ids))")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        concat(token_ids, array_repeat(lit(pad_id), pad_length)).alias("input_ids"),
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
