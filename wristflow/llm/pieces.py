"""Load the pieces and scores of a SentencePiece model as a unigram distribution."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from wristflow.llm import batches

_SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """The surface form and natural log probability of each piece, indexed by id.

    ``text_ids`` are the pieces that match text. ``byte_ids`` are the 256 byte-fallback pieces for
    out-of-vocabulary characters. All other ids, such as control symbols, have an empty surface
    form. ``prefix`` is prepended to every non-empty text.
    """

    surfaces: list[bytes]
    log_probabilities: list[float]
    text_ids: list[int]
    byte_ids: list[int]
    prefix: str = " "

    def trie(self, weights: list) -> dict:
        """Build a trie of nested dicts that map a character to ``[children, ids, weight]``.

        ``ids`` is empty where no piece ends. The root has ids for every character, using byte
        fallback where needed.
        """
        byte_ids = self.byte_ids

        class TrieRoot(dict):
            def __missing__(self, character: str) -> list:
                ids = tuple(byte_ids[byte] for byte in character.encode())
                return self.setdefault(
                    character, [{}, ids, sum(weights[i] for i in ids)]
                )

        root = TrieRoot()
        for piece_id in self.text_ids:
            first, *rest = self.surfaces[piece_id].decode()
            node = root[first]
            for character in rest:
                node = node[0].setdefault(character, [{}, (), 0])
            node[1:] = (piece_id,), weights[piece_id]
        return root

    @cached_property
    def _is_boundary(self) -> np.ndarray:
        """Lookup table by byte pair (little-endian uint16): true if no piece spans the pair."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[0x80:0xC0] = False
        pairs = {
            pair
            for piece_id in self.text_ids
            for pair in pairwise(self.surfaces[piece_id])
        }
        for left, right in pairs:
            is_boundary[right, left] = False
        return is_boundary.ravel()

    def segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Prefix the texts and split them at boundaries that no piece can span.

        Returns the segments and per-text offsets. Every segmentation shares these boundaries, so
        segments can be processed independently.
        """
        data, offsets = batches.get_bytes_and_offsets(texts)
        if self.prefix:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(self.prefix))
            offsets = offsets + batches.lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_boundary.take(
            data[1:].astype(np.uint16) << 8 | data[:-1]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return batches.to_binary_array(data, boundaries), boundaries.searchsorted(
            offsets
        )


def _log_probabilities(
    scores: np.ndarray, text_ids: list[int], byte_ids: list[int]
) -> list[float]:
    """Normalise scores to log probabilities, giving byte pieces the lowest text piece score.

    Unigram model scores are already log probabilities. BPE model scores are negated merge ranks,
    which order the pieces by frequency, so they are converted with Zipf's law.
    """
    text_scores = scores[text_ids]
    if np.array_equal(text_scores, np.rint(text_scores)):
        text_scores = -np.log(1 + np.sort(-text_scores).searchsorted(-text_scores))
    log_probs = np.full(len(scores), text_scores.min())
    log_probs[text_ids] = text_scores
    return (log_probs - np.logaddexp.reduce(log_probs[text_ids + byte_ids])).tolist()


def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a ``sentencepiece`` model file.

    The model must be lossless, as language model tokenizers are: it must have byte fallback and
    must not normalise text. Raises ``ValueError`` otherwise.
    """
    model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
    prefix = " " if model.normalize("a").startswith(_SPACE_MARK) else ""
    probe = " ﬁ  Ａ\t\n"
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    preserves_text = model.normalize(probe).replace(_SPACE_MARK, " ") == prefix + probe
    if not preserves_text or not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{path} normalises text or lacks byte pieces")

    ids = range(model.vocab_size())
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    text_ids = [
        i for i in ids if not any(is_special(i) for is_special in special_checks)
    ]
    surfaces = [b""] * len(ids)
    for piece_id in text_ids:
        surfaces[piece_id] = (
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
        )
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    log_probs = _log_probabilities(
        np.array(list(map(model.get_score, ids))), text_ids, byte_ids
    )
    return Vocabulary(surfaces, log_probs, text_ids, byte_ids, prefix)
