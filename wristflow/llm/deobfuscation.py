"""Transducers that deobfuscate PII while tracking each character's offsets in the source text.

They run in order: homoglyphs, spelled-out digits, then words for ``@``, ``.`` and ``+``.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from wristflow.llm.folding import CharacterMap, fold_homoglyph

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Common top-level domains. A bare "at" is treated as an ordinary word unless one of these follows.
_TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|mil|int|info|biz|name|io|co|me|eu|us|uk|de|fr|es|it|nl|be|ch|at|se|no|dk|"
    "fi|pl|cz|pt|ru|ca|au|nz|br|mx|ar|cn|jp|kr|in|za|app|dev|example|test|invalid"
)
_DIGITS = {
    name: str(n) for names in _DIGIT_NAMES for n, name in enumerate(names.split())
}
_DIGITS["oh"] = "0"
_DIGIT_WORD = f"(?:{'|'.join(sorted(_DIGITS, reverse=True))})"
_AT_WORD = "(?:at|arroba|arobase)"
_DOT_WORD = "(?:dot|punkt|punto|point)"


def _bracketed_pattern(content: str) -> str:
    return rf"[\[({{<] ?{content} ?[\])}}>]"


_MARKED_AT = f"(?:{_bracketed_pattern(f'(?:{_AT_WORD}|@)')}|_at_| -at- )"
_MARKED_DOT = f"(?:{_bracketed_pattern(f'(?:{_DOT_WORD}|[.])')}|_dot_| -dot- )"
_DOT = f"(?: {{0,3}}{_MARKED_DOT} {{0,3}}| {{1,3}}{_DOT_WORD} {{1,3}})"
_DOMAIN_LABEL = "[a-z0-9-]{1,63}+"

# Matches every text that contains plain or obfuscated PII and rejects most other texts.
PII_PREFILTER_PATTERN = (
    rf"[0-9@\xa0\xad]|[^\x00-\x{{24f}}]| AT |(?i:{_MARKED_AT}|{_MARKED_DOT}| {_DOT_WORD} "
    rf"|\b{_DIGIT_WORD}[ ,.()-]{{1,3}}{_DIGIT_WORD}\b)"
)

_NUMERAL = rf"(?:{_DIGIT_WORD}|[0-9]++)\b"
_SPELLED_RUN = re.compile(
    rf"\b{_NUMERAL}(?:(?:{_DOT}|[ ,.()-]{{1,3}}){_NUMERAL})++", re.I
)
_SPELLED_DIGIT = re.compile(
    rf"\b({_DIGIT_WORD})\b(?:[ ,-]{{1,3}}(?={_DIGIT_WORD}\b))?", re.I
)
_AT_SIGN = re.compile(
    rf"(?<=[a-z0-9])(?: {{0,3}}{_MARKED_AT} {{0,3}}| {{1,3}}@ {{1,3}}| {{1,3}}{_AT_WORD} {{1,3}}"
    rf"(?=(?:{_DOMAIN_LABEL}(?:\.|{_DOT})){{0,8}}{_DOMAIN_LABEL}{_DOT}(?:{_TOP_LEVEL_DOMAINS})\b))(?=[a-z0-9])",
    re.I,
)
_BARE_AT = re.compile(
    rf" at (?<=[a-z0-9] at )(?=((?:{_DOMAIN_LABEL}(?:\.|{_DOT})){{1,9}}(?:{_TOP_LEVEL_DOMAINS})\b))",
    re.I,
)
_UNAMBIGUOUS_DOT = re.compile(
    f"(?: {{0,3}}{_MARKED_DOT} {{0,3}}| {{1,3}}dot {{1,3}})", re.I
)
_DOTTED_MAILBOX = re.compile(
    rf"[a-z0-9]{_UNAMBIGUOUS_DOT.pattern}{_DOMAIN_LABEL}\Z", re.I
)
_DOT_SIGN = re.compile(rf"(?<=[a-z0-9]){_DOT}(?=[a-z0-9])", re.I)
_PLUS_SIGN = re.compile(r"\bplus {1,3}(?=[0-9])", re.I)


@dataclass(frozen=True)
class AlignedText:
    """Rewritten text in which character ``i`` maps back to ``source[starts[i]:ends[i]]``."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source offsets of a non-empty span."""
        return int(self.starts[start]), int(self.ends[end - 1])

    def collapse(self, spans: list[tuple[int, int, str]]) -> "AlignedText":
        """Replace each span with one character aligned to it. Spans must be sorted and disjoint."""
        if not spans:
            return self
        keep_mask = np.ones(len(self.text), bool)
        ends = self.ends.copy()
        parts = []
        cursor = 0
        for start, end, character in spans:
            keep_mask[start + 1 : end] = False
            ends[start] = self.ends[end - 1]
            parts += [self.text[cursor:start], character]
            cursor = end
        return AlignedText(
            "".join([*parts, self.text[cursor:]]),
            self.starts[keep_mask],
            ends[keep_mask],
        )


def _find_spelled_digits(text: str) -> list[tuple[int, int, str]]:
    """Find digit words within numbers, treating a lone leading or trailing one as prose."""
    spans = []
    for run in _SPELLED_RUN.finditer(text):
        words = list(_SPELLED_DIGIT.finditer(text, *run.span()))
        if len(words) == 1 and (
            words[0].start() == run.start() or words[0].end() == run.end()
        ):
            continue
        digits = ((word, _DIGITS.get(word[1].lower())) for word in words)
        spans += [(*word.span(), digit) for word, digit in digits if digit]
    return spans


def _find_obfuscated_at_signs(text: str) -> list[tuple[int, int, str]]:
    """Find a bare "at" before a domain with a plain suffix, given other evidence of obfuscation.

    The evidence is an uppercase "AT" in otherwise non-uppercase text, or an obfuscated dot on
    either side. "Look at example.com" has neither.
    """
    spans = []
    for match in _BARE_AT.finditer(text):
        prefix = text[max(0, match.start() - 80) : match.start()]
        domain = match[1]
        only_at_is_upper = match[0].isupper() and not (
            prefix[-1].isupper() or domain.isupper()
        )
        if (
            only_at_is_upper
            or _UNAMBIGUOUS_DOT.search(domain)
            or _DOTTED_MAILBOX.search(prefix)
        ):
            spans.append((*match.span(), "@"))
    return spans


def _make_symbol_rule(
    pattern: re.Pattern, symbol: str
) -> Callable[[str], list[tuple[int, int, str]]]:
    return lambda text: [(*match.span(), symbol) for match in pattern.finditer(text)]


class Deobfuscator:
    """Applies all transducers in sequence."""

    def __init__(self):
        self._characters = CharacterMap(fold_homoglyph)
        symbol_rules = (
            _make_symbol_rule(_AT_SIGN, "@"),
            _make_symbol_rule(_DOT_SIGN, "."),
            _make_symbol_rule(_PLUS_SIGN, "+"),
        )
        self._transducers = (
            _find_spelled_digits,
            _find_obfuscated_at_signs,
            *symbol_rules,
        )

    def __call__(self, source: str) -> AlignedText:
        folded, keep_mask = self._characters(source)
        starts = np.flatnonzero(keep_mask)
        aligned = AlignedText(folded, starts, starts + 1)
        for transducer in self._transducers:
            aligned = aligned.collapse(transducer(aligned.text))
        return aligned
