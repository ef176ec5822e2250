"""Fold Unicode homoglyphs to their ASCII equivalents."""

import sys
import unicodedata
from collections.abc import Callable

import numpy as np

# Cyrillic, Greek and other homoglyphs, keyed by the ASCII character they resemble.
# Full-width, circled and mathematical forms are omitted because NFKC normalisation handles them.
_HOMOGLYPHS = {
    "A": "АΑ",
    "B": "ВΒ",
    "C": "СϹ",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "УΥ",
    "Z": "Ζ",
    "a": "аαɑ",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "һн",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "м",
    "n": "ηո",
    "o": "оοօ",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υս",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "-": "‐‑‒–−",
    ".": "。｡",
}
_HOMOGLYPH_TO_ASCII = {
    glyph: ascii_char for ascii_char, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

_UNMAPPED = sys.maxunicode + 1
_DELETED = sys.maxunicode + 2


def fold_homoglyph(character: str) -> str:
    """Return the ASCII equivalent of a character, or the character itself if there is none.

    Invisible format characters map to an empty string.
    """
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    folded = _HOMOGLYPH_TO_ASCII.get(character) or unicodedata.normalize(
        "NFKC", character
    )
    folded = _HOMOGLYPH_TO_ASCII.get(folded, folded)
    return folded if len(folded) == 1 and folded.isascii() else character


class CharacterMap:
    """Applies a rule that maps each character to a single character or deletes it.

    The rule is evaluated once per distinct character and the result is cached in a lookup table.
    """

    def __init__(self, rule: Callable[[str], str]):
        self._rule = rule
        self._table = np.full(sys.maxunicode + 1, _UNMAPPED, "<u4")

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """Return the mapped text and a boolean mask of the source characters that were retained."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        mapped = self._table.take(code_points)
        keep_mask = mapped < _UNMAPPED
        if not keep_mask.all():
            for code_point in np.unique(code_points[mapped == _UNMAPPED]).tolist():
                result = self._rule(chr(code_point))
                self._table[code_point] = ord(result) if result else _DELETED
            mapped = self._table.take(code_points)
            keep_mask = mapped != _DELETED
            mapped = mapped[keep_mask]
        return str(mapped, "utf-32-le"), keep_mask
