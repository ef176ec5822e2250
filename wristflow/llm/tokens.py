"""Vectorised tokenization and token hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wristflow.llm.batches import (
    splitmix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    get_bytes_and_offsets,
    segment_sums,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Maps each byte to a class. A token is a maximal run of bytes with the same non-zero class.
WORD_BYTE_CLASSES = bytes(byte not in WHITE_SPACE for byte in range(256))

_PREFIX_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the words with per-text offsets."""
    split_texts = pc.ascii_split_whitespace(texts)
    parts = split_texts.flatten()
    is_word = pc.greater(pc.binary_length(parts), 0)
    word_offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))
    return parts.filter(is_word), word_offsets[split_texts.offsets.to_numpy()]


def _span_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash variable-length spans by summing the hashes of their eight-byte blocks."""
    blocks = np.ndarray((len(data) + 1,), "<u8", data + bytes(8), strides=(1,))
    head_blocks = blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = splitmix64(head_blocks + lengths.view(np.uint64) * _HASH_MULTIPLIER)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    tail_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    block_lengths = np.minimum(
        np.repeat(lengths[long_spans], tail_counts) - tail_offsets, 8
    )
    tail_blocks = (
        blocks[np.repeat(starts[long_spans], tail_counts) + tail_offsets]
        & _PREFIX_BYTE_MASKS[block_lengths]
    )
    hashes[long_spans] += segment_sums(
        splitmix64(tail_blocks ^ splitmix64(tail_offsets)),
        lengths_to_offsets(tail_counts),
    )
    return hashes


def hash_tokens(
    texts: pa.Array, class_table: bytes = WORD_BYTE_CLASSES
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every token, with per-text offsets."""
    data, offsets = get_bytes_and_offsets(texts)
    content = data.tobytes()
    byte_classes = np.frombuffer(content.translate(class_table), np.uint8)
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[token_runs]
    return _span_hashes(
        content, starts, boundaries[token_runs + 1] - starts
    ), starts.searchsorted(offsets)


def hash_ngrams(
    token_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of every token n-gram in each text, with per-text offsets.

    A text with fewer than ``n`` tokens gets one hash of all its tokens, or none if it has none.
    """
    token_counts = np.diff(offsets)
    padding = n - 1
    padded = np.zeros(len(token_hashes) + padding * (len(token_counts) + 1), np.uint64)
    padded[np.arange(len(token_hashes)) + padding * offsets_to_segment_ids(offsets)] = (
        token_hashes
    )
    window_hashes = padded[: len(padded) - padding].copy()
    for shift in range(1, n):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[shift : shift + len(window_hashes)]
    ngram_counts = np.maximum(token_counts - padding, token_counts > 0)
    starts = offsets[:-1] + padding * np.arange(len(token_counts))
    return splitmix64(
        window_hashes[concat_ranges(starts, ngram_counts)]
    ), lengths_to_offsets(ngram_counts)
