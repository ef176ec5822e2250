"""A toy vocabulary small enough to enumerate every segmentation of a text."""

from wristflow.llm.pieces import Vocabulary

PIECES = {
    "a": -2.5,
    "b": -2.0,
    " ": -3.0,
    "ab": -3.1,
    "ba": -4.5,
    "aa": -5.0,
    "aba": -4.0,
    "abab": -6.2,
    "bbbba": -3.3,
    " a": -2.9,
    " ab": -6.5,
    "ca": -4.0,
    "b a": -5.5,
}
TOY_VOCABULARY = Vocabulary(
    surfaces=[bytes([byte]) for byte in range(256)]
    + [piece.encode() for piece in PIECES],
    log_probabilities=[-9.0] * 256 + list(PIECES.values()),
    text_ids=list(range(256, 256 + len(PIECES))),
    byte_ids=list(range(256)),
)


def enumerate_segmentations(text: str) -> list[list[int]]:
    """Return all ID sequences for the text. Only characters without a piece use byte fallback."""
    if not text:
        return [[]]
    prefixes = [
        ([256 + n], len(piece))
        for n, piece in enumerate(PIECES)
        if text.startswith(piece)
    ]
    if text[0] not in PIECES:
        prefixes.append((list(text[0].encode()), 1))
    return [
        ids + rest
        for ids, size in prefixes
        for rest in enumerate_segmentations(text[size:])
    ]
