"""Match a weighted lexicon against text that may contain obfuscated words."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, product

import ahocorasick

# Map Cyrillic and Greek homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = str.maketrans(
    "авсԁеһніјкмоԛрѕтԝхуαβεζηικμνορτυχ",
    "abcdehhijkmoqpstwxyabeznikmvoptux",
)
# Map leetspeak digits and symbols to the letters they replace.
_SUBSTITUTES = str.maketrans(
    "0134578@$!",
    "oieastbasi",
)
_SIGNS = "@$!"
_SUBSTITUTE_RUN = re.compile(r"[0-9@$!]+")
_MAX_AMBIGUOUS_LETTERS = 4


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, with `exceptions` that suppress matches. A trailing `*` matches any suffix.

    A text's score is the logistic function of `intercept + slope * sqrt(matched weight per word)`.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()
    intercept: float = -4.0
    slope: float = 20.0


class _NormalizationTable(dict):
    """A translation table that lazily computes and caches each character's normalized form."""

    def __missing__(self, code_point: int) -> str:
        decomposed = (
            unicodedata.normalize("NFKD", chr(code_point))
            .casefold()
            .translate(_HOMOGLYPHS)
        )
        base_chars = (
            char
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Mc", "Me", "Cf")
        )
        self[code_point] = "".join(
            char if char.isalnum() or char in _SIGNS else " " for char in base_chars
        )
        return self[code_point]


_NORMALIZATION_TABLE = _NormalizationTable()


def fold(text: str | None) -> str:
    """Normalize text to lowercase words separated by single spaces, without accents or invisible characters.

    Leetspeak digits are decoded only next to a letter, and symbols only within or at the start of a word, so numbers
    and trailing exclamation marks are not read as letters.
    """
    return " ".join(
        _SUBSTITUTE_RUN.sub(
            _decode_leetspeak, (text or "").translate(_NORMALIZATION_TABLE)
        ).split()
    )


def _decode_leetspeak(match: re.Match) -> str:
    run, text = match[0], match.string
    if text[match.end() : match.end() + 1].isalpha():
        return run.translate(_SUBSTITUTES)
    run = run.rstrip(_SIGNS)
    return (
        run.translate(_SUBSTITUTES)
        if text[match.start() - 1 : match.start()].isalpha()
        else run
    )


class LexiconMatcher:
    """Matches a lexicon's terms and exceptions with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._weights = lexicon.weights
        self._automaton = ahocorasick.Automaton()
        entries = [
            (term, term) for term in sorted(lexicon.weights, key=lexicon.weights.get)
        ]
        entries += [(phrase, None) for phrase in lexicon.exceptions]
        patterns = {
            _entry_to_pattern(entry): term for entry, term in entries if fold(entry)
        }
        variants = {
            spelling: term
            for pattern, term in patterns.items()
            for spelling in _spelling_variants(pattern)
        }
        for pattern, term in (variants | patterns).items():
            self._automaton.add_word(
                pattern, (len(pattern), len(pattern.strip()), term)
            )
        self._automaton.make_automaton()

    def hits(self, normalized_text: str) -> list[tuple[int, str]]:
        """Return the start offset and term of each match that is not contained in an exception phrase."""
        matches = (
            self._automaton.iter(f" {normalized_text} ") if len(self._automaton) else ()
        )
        spans = [
            (end_index + 1 - padded_length, length, term)
            for end_index, (padded_length, length, term) in matches
        ]
        exception_spans = sorted(
            (start, start + length) for start, length, term in spans if term is None
        )
        running_max_end = list(
            accumulate((end for _, end in exception_spans), max, initial=0)
        )
        return [
            (start, term)
            for start, length, term in spans
            if running_max_end[
                bisect_right(exception_spans, (start, len(normalized_text)))
            ]
            < start + length
        ]

    def weights(self, normalized_text: str) -> list[float]:
        """Return the maximum term weight at each offset where a match starts."""
        return list(
            dict(
                sorted(
                    (start, self._weights[term])
                    for start, term in self.hits(normalized_text)
                )
            ).values()
        )


def _entry_to_pattern(entry: str) -> str:
    return f" {fold(entry)}" if entry.endswith("*") else f" {fold(entry)} "


def _spelling_variants(pattern: str) -> Iterator[str]:
    """Yield every "l"/"i" variant of the first few "l" characters, since "1" can mean "l" but normalizes to "i"."""
    first, *rest = pattern.split("l", _MAX_AMBIGUOUS_LETTERS)
    for letters in product("li", repeat=len(rest)):
        yield first + "".join(
            letter + part for letter, part in zip(letters, rest, strict=True)
        )
