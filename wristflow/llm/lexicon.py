"""A weighted lexicon of abusive terms and an Aho-Corasick matcher for obfuscated text."""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick

from wristflow.llm.folding import CharacterMap, fold_homoglyph

# Common insults in English, German, French and Spanish, weighted by likelihood of abusive intent.
_INSULTS_BY_WEIGHT = {
    1.0: (
        "asshole*, bitch, bitches, cunt*, dickhead*, dumbass*, fuck*, idiot*, imbecile*, "
        "kill yourself, moron*, motherfuck*, piece of shit, scum, scumbag*, shithead*, "
        "arschloch*, dummkopf*, hurensohn*, vollidiot*, wichser*, abruti*, connard*, connasse*, "
        "salope*, cabron*, gilipollas, hijo de puta, pendejo*"
    ),
    0.7: (
        "bastard*, bullshit, cretin*, go to hell, i hate you, jackass*, loser, losers, shit, "
        "shut up, stupid*, worthless, scheisse, scheiße, merde, estupido*, mierda"
    ),
    0.5: "clown, clowns, disgusting, dumb, garbage, jerk, pathetic, trash",
}
# Allowlist of phrases in which one of those terms is harmless.
_EXCEPTIONS = (
    "bastard sword*, circus clown*, clown fish, dumb luck, garbage bag*, garbage can*, "
    "garbage collect*, garbage truck*, idiot proof, idiot savant*, knee jerk, pathetic fallacy, "
    "pond scum, soap scum, take out the trash, trash bag*, trash bin*, trash can*"
)

# Leetspeak substitutions. "1" can mean "i" or "l", so both letters are normalised to "i".
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!][0-9@$!]*")


def _default_weights() -> dict[str, float]:
    return {
        term: weight
        for weight, terms in _INSULTS_BY_WEIGHT.items()
        for term in terms.split(", ")
    }


@dataclass(frozen=True)
class Lexicon:
    """Terms weighted from 0 to 1, and exception phrases within which matches are ignored.

    Entries match whole words or phrases; a trailing ``*`` enables prefix matching.
    """

    weights: Mapping[str, float] = field(default_factory=_default_weights)
    exceptions: Sequence[str] = tuple(_EXCEPTIONS.split(", "))


def _normalise_character(character: str) -> str:
    decomposed = unicodedata.normalize("NFD", fold_homoglyph(character))
    base_chars = [char for char in decomposed if not unicodedata.combining(char)]
    if len(base_chars) != 1:
        return character if base_chars else ""
    folded = fold_homoglyph(fold_homoglyph(base_chars[0]).lower()).replace("l", "i")
    return (
        folded if unicodedata.category(folded)[0] in "LMN" or folded in "@$!" else " "
    )


def _decode_leetspeak(run: re.Match) -> str:
    """Decode leetspeak adjacent to a word, keeping standalone numbers and dropping punctuation."""
    symbols = run[0]
    starts_word = run.string[run.start() - 1] == " "
    ends_word = run.string[run.end()] == " "
    if len(symbols) > 2 and not symbols.strip("@$!"):
        return " "
    if starts_word and ends_word:
        return symbols.strip("@$!")
    return (symbols.rstrip("!") if ends_word else symbols).translate(_LEETSPEAK_TABLE)


class WordNormaliser:
    """Splits text into lower-case words, normalising accents, homoglyphs and leetspeak."""

    def __init__(self):
        self._characters = CharacterMap(_normalise_character)

    def __call__(self, text: str) -> list[str]:
        folded, _ = self._characters(f" {text} ")
        return _LEETSPEAK_PATTERN.sub(_decode_leetspeak, folded).split()

    def term(self, term: str) -> str:
        """Normalise a lexicon entry, preserving any trailing wildcard."""
        return " ".join(self(term)) + ("*" if term.endswith("*") else "")


class LexiconMatcher:
    """Finds all terms and exceptions of a lexicon in one pass over a text."""

    def __init__(self, lexicon: Lexicon):
        self.fold = WordNormaliser()
        self._weights = list(lexicon.weights.values())
        self._automaton = ahocorasick.Automaton()
        entries = sorted(
            enumerate(lexicon.weights), key=lambda entry: self._weights[entry[0]]
        )
        for term_id, term in [
            *entries,
            *((None, phrase) for phrase in lexicon.exceptions),
        ]:
            pattern = f" {self.fold.term(term)} ".removesuffix("* ")
            if pattern.strip():
                self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def matches(self, words: list[str]) -> list[tuple[int, int]]:
        """Return the position and term index of each match not covered by an exception."""
        if not len(self._automaton):
            return []
        hits = self._automaton.iter(f" {' '.join(words)} ")
        spans = sorted(
            (end - length, term_id is not None, end, term_id)
            for end, (term_id, length) in hits
        )
        matches, exception_end = [], -1
        for start, is_term, end, term_id in spans:
            if not is_term:
                exception_end = max(exception_end, end + 1)
            elif end > exception_end:
                matches.append((start, term_id))
        return matches

    def weigh(self, words: list[str]) -> tuple[int, float]:
        """Return the number of distinct match positions and the sum of their maximum weights."""
        max_weights: dict[int, float] = {}
        for start, term_id in self.matches(words):
            max_weights[start] = max(
                max_weights.get(start, 0.0), self._weights[term_id]
            )
        return len(max_weights), sum(max_weights.values(), 0.0)
