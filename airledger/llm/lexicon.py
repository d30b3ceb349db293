"""Weighted lexicon matching for text with potentially obfuscated spelling."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from ahocorasick import Automaton

# Maps each Latin letter to its lookalike digits, symbols and Cyrillic or Greek letters. A 1 can mean i or l,
# so both letters normalize to the same character.
_HOMOGLYPHS = {
    "a": "4@аα",
    "b": "8вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "3еε",
    "g": "9",
    "h": "нһΗ",
    "i": "1lіıι",
    "j": "ј",
    "k": "кκ",
    "m": "мΜ",
    "n": "ηΝ",
    "o": "0оο",
    "p": "рρ",
    "s": "5$ѕ",
    "t": "7тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уΥ",
}
_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_WORD_WITHOUT_LETTERS = re.compile(r"[0-9$@](?<![\w$@].)[0-9$@]*+(?!\w)")

STEM_WILDCARD = "*"
# Length normalization has little effect on texts up to about this many words.
SHORT_TEXT_WORDS = 100
# An exponent of 1 would score match density alone, making it too easy to hide a toxic passage with padding.
_LENGTH_POWER = 0.75


class Lexicon(NamedTuple):
    """Weighted words and phrases, plus allowlisted phrases inside which matches are ignored.

    Terms match whole words. A term ending in `STEM_WILDCARD` also matches as a word prefix.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()


class TextNormalizer(dict):
    """Normalizes text to plain lowercase letters, acting as a lazily populated `str.translate` table."""

    def __missing__(self, code_point: int) -> str:
        self[code_point] = "".join(
            map(self._plain, unicodedata.normalize("NFKD", chr(code_point)))
        )
        return self[code_point]

    @staticmethod
    def _plain(character: str) -> str:
        if unicodedata.category(character) in ("Mn", "Cf"):
            return ""
        lower = character.casefold()
        return _HOMOGLYPH_TO_LETTER.get(character) or _HOMOGLYPH_TO_LETTER.get(
            lower, lower if lower.isalnum() else " "
        )

    def fold(self, text: str) -> str:
        """Normalize case, homoglyphs and whitespace, and strip accents, invisible characters and standalone numbers."""
        return " ".join(_WORD_WITHOUT_LETTERS.sub(" ", text).translate(self).split())


def length_factor(n_words: int) -> float:
    """Return the length normalization factor for a match in a text of `n_words` words."""
    return (1 + n_words / SHORT_TEXT_WORDS) ** -_LENGTH_POWER


class Matcher:
    """Finds all terms and exceptions in one pass over normalized text, using an Aho-Corasick automaton."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]) -> None:
        normalizer = TextNormalizer()
        self._automaton = Automaton()
        for term_index, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if normalized := normalizer.fold(phrase):
                pattern = (
                    f" {normalized}"
                    if phrase.endswith(STEM_WILDCARD)
                    else f" {normalized} "
                )
                self._automaton.add_word(pattern, (term_index, len(pattern)))
        self._automaton.make_automaton()

    def find(self, normalized: str) -> list[int]:
        """Return the term index of each match that is not contained in an exception phrase."""
        if not len(self._automaton):
            return []
        matches = [
            (end - size, -end, term_index)
            for end, (term_index, size) in self._automaton.iter(f" {normalized} ")
        ]
        term_indices, exception_end = [], -1
        for _, negated_end, term_index in sorted(matches):
            if term_index is None:
                exception_end = max(exception_end, -negated_end)
            elif -negated_end > exception_end:
                term_indices.append(term_index)
        return term_indices
