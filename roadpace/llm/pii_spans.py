"""Extract potential PII from text: validated regex matches, and candidate segments for the model."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import merge
from itertools import accumulate, chain, compress, groupby, repeat
from typing import NamedTuple

import numpy as np
import regex

from roadpace.llm.semi_crf import Segment, SemiCRF

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "name", "address", "birth_date", "national_id")
MAX_ENTITY_TOKENS = 8
# Anchors indicate a possible entity: a digit, a literal or spelled-out @, a title, or two different capitalised words.
ANCHOR_PATTERN = r"[0-9@]|[\[(]at[\])]|\b(?:Mrs?|Ms|Dr|Prof)\. \p{Lu}|\b(\p{Lu}\p{Ll}++) (?!\1\b)(?=\p{Lu})"

# The optional domain in `_EMAIL` and the redundant lookbehind in `_IP` prevent rescanning long runs of characters.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_ANCHOR = regex.compile(ANCHOR_PATTERN)
# A name needs no anchor if it is capitalised or, regardless of case, follows one of these cue phrases.
_CUE = re.compile(
    r"\W(?:(?:sur)?name(?:d| is| was)?|called|i am|i'm|patient|client|customer|author|signed|dear|hello|hi|by|contact"
    r"|regards|sincerely|mrs?|ms|dr|prof)(?=([\s,:.=\"']++))"
)
_TOKEN = re.compile(r"(\(\d+\)|\+?+\w++(?:[-.@/+%']\w++)*+)")
_SHAPE_RUN = re.compile(r"(\d+)|[^\W\d]+")
_CONTEXT_CHARACTERS = 100
# Matches a sequence of uppercase letters whose context windows are adjacent or overlap.
_CAPITALS = regex.compile(
    rf"\p{{Lu}}(?:\P{{Lu}}{{0,{2 * _CONTEXT_CHARACTERS}}}+\p{{Lu}}){{0,1000}}+"
)
_CONTEXT_TOKENS = 3
_GROUP_SEGMENTS = 10_000
_SCORING_BATCH_SIZE = 2_000
_REMEMBERED_SEGMENTS = 1 << 16
_REMEMBERED_CHARACTERS = 40

CandidateGroup = tuple[list[Segment], list[tuple[int, int]]]
# The first and last token index (inclusive) of each candidate.
_Bounds = list[tuple[int, int]]


class Span(NamedTuple):
    """An entity span with zero-based code point offsets. `end` is exclusive."""

    start: int
    end: int
    kind: str


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each of `PATTERN_KINDS` that pass validation."""
    spans = (
        [Span(*m.span(), "email") for m in _EMAIL.finditer(text) if m[1]]
        if "@" in text
        else []
    )
    if _DIGIT.search(text):
        spans += [
            Span(*m.span(), "ip")
            for m in _IP.finditer(text)
            if all(map(_is_octet, m[0].split(".")))
        ]
        spans += [
            Span(*m.span(), "card")
            for m in _CARD.finditer(text)
            if _is_card(_DIGIT.findall(m[0]))
        ]
        spans += [
            Span(*m.span(), "phone")
            for m in _PHONE.finditer(text)
            if 10 <= len(_DIGIT.findall(m[0])) <= 15
        ]
    return spans


def luhn_remainder(digits: str | list[str]) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _is_card(digits: list[str]) -> bool:
    return 14 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _is_octet(digits: str) -> bool:
    return int(digits.lstrip("0")[:4] or 0) <= 255


def generate_candidates(
    text: str, prefilter: "Screen | None" = None
) -> Iterator[CandidateGroup]:
    """Yield groups of candidate segments with their character offsets, ordered by start.

    A candidate spans at most `MAX_ENTITY_TOKENS` tokens on one line. It either contains an anchor and starts and ends
    with a salient token (title-cased, not purely alphabetic, or next to a bracket), or is a run of one or more words
    that follow a cue or are all capitalised. A group ends where no candidate overlaps or adjoins the next. Groups are
    also split at `_GROUP_SEGMENTS` candidates to bound memory on long numeric tables. If given, `prefilter` skips
    groups in which its model would predict no entities.
    """
    cue_ends = _find_cue_ends(text)
    for start, end in _context_windows(text, cue_ends):
        tokens = _Tokens(text, start, end)
        groups = _group_adjacent_bounds(tokens.bounds(cue_ends))
        for group in prefilter.promising(tokens, groups) if prefilter else groups:
            segments = [
                Segment(first, last + 1, tokens.features(first, last))
                for first, last in group
            ]
            yield segments, [
                (tokens.starts[first], tokens.ends[last]) for first, last in group
            ]


class Screen:
    """Prefilter that scores candidates without building their full feature lists.

    Most candidates are common sentence-initial words that the model would never select. A candidate's score is the
    sum of its segment feature weights, which is cached, and its context feature weights.
    """

    def __init__(self, model: SemiCRF) -> None:
        self._model = model
        # Append a row of zeros for unknown features, which map to index -1.
        self._weights = np.vstack([model.weights, np.zeros(len(model.transitions))])
        self._rows: dict[str, dict[str, int]] = defaultdict(dict)
        for feature, row in model.rows.items():
            name, _, value = feature.partition("=")
            self._rows[name][value] = row
        self._remembered = lru_cache(_REMEMBERED_SEGMENTS)(self._own_scores)

    def promising(
        self, tokens: "_Tokens", groups: Iterable[_Bounds]
    ) -> Iterator[_Bounds]:
        """Filter out groups whose best labelling is guaranteed to contain no entities."""
        pending, bounds = [], []
        for group in chain(groups, [None]):
            if group:
                pending.append(group)
                bounds += group
            if bounds and (group is None or len(bounds) >= _SCORING_BATCH_SIZE):
                yield from compress(
                    pending,
                    self._model.may_hold_entities(
                        pending, self._scores(tokens, bounds)
                    ),
                )
                pending, bounds = [], []

    def _scores(self, tokens: "_Tokens", bounds: _Bounds) -> np.ndarray:
        starts = tokens.starts
        ends = tokens.ends
        parts = tokens.parts
        segment_scores = []
        for first, last in bounds:
            score_fn = (
                self._remembered
                if ends[last] - starts[first] <= _REMEMBERED_CHARACTERS
                else self._own_scores
            )
            segment_scores.append(score_fn(*parts[2 * first + 1 : 2 * last + 2]))
        context_rows = (
            map(self._rows[name].get, values, repeat(-1))
            for name, values in tokens.neighbours(bounds)
        )
        rows = np.fromiter(chain.from_iterable(context_rows), np.intp).reshape(
            -1, len(bounds)
        )
        return np.frombuffer(b"".join(segment_scores)).reshape(
            len(bounds), -1
        ) + self._weights.take(rows, 0).sum(axis=0)

    def _own_scores(self, *parts: str) -> bytes:
        rows = list(
            map(
                self._model.rows.get,
                chain(*_extract_segment_features(*parts)),
                repeat(-1),
            )
        )
        return self._weights.take(rows, 0).sum(axis=0).tobytes()


def is_valid_candidate(kind: str, candidate: str) -> bool:
    """Return whether the candidate is valid for `kind`. Every kind except `name` requires an anchor."""
    return kind == "name" or _ANCHOR.search(candidate) is not None


def _find_cue_ends(text: str) -> set[int]:
    """Return the offset just after each cue phrase and its trailing separators.

    Lowercasing is much faster than case-insensitive matching. Only the three replaced letters would match differently.
    """
    lowered = text.replace("İ", "i").replace("ı", "i").replace("ſ", "s").lower()
    return {cue.end(1) - 1 for cue in _CUE.finditer(f" {lowered}")}


def _group_adjacent_bounds(bounds: Iterable[tuple[int, int]]) -> Iterator[_Bounds]:
    group, group_end = [], 0
    for first, last in bounds:
        if (group and first > group_end) or len(group) == _GROUP_SEGMENTS:
            yield group
            group = []
        group.append((first, last))
        if last >= group_end:
            group_end = last + 1
    if group:
        yield group


def _context_windows(text: str, cue_ends: set[int]) -> Iterator[tuple[int, int]]:
    start = end = None
    trigger_spans = (
        (match.span() for match in pattern.finditer(text))
        for pattern in (_ANCHOR, _CAPITALS)
    )
    for trigger_start, trigger_end in merge(
        *trigger_spans, ((offset, offset) for offset in sorted(cue_ends))
    ):
        if end is None or trigger_start - _CONTEXT_CHARACTERS > end:
            if end is not None:
                yield start, end
            start = max(0, trigger_start - _CONTEXT_CHARACTERS)
        end = max(end or 0, trigger_end + _CONTEXT_CHARACTERS)
    if end is not None:
        yield start, end


class _Tokens:
    """A tokenized window of text. Gap `i` is the separator before token `i`."""

    def __init__(self, text: str, start: int, end: int) -> None:
        self._text = text
        self.parts = _TOKEN.split(text[start:end])
        self._words, self._gaps = self.parts[1::2], self.parts[::2]
        offsets = list(accumulate(map(len, self.parts), initial=start))
        self.starts = offsets[1:-1:2]
        self.ends = offsets[2::2]
        self._anchored = _ANCHOR.search(text[start:end]) is not None

    def bounds(self, cue_ends: set[int]) -> Iterator[tuple[int, int]]:
        """Return each candidate's first and last token index, in order. `cue_ends` holds character offsets."""
        if not self._anchored:
            return self._name_bounds(cue_ends)
        return (
            pair
            for pair, _ in groupby(
                merge(self._anchored_bounds(), self._name_bounds(cue_ends))
            )
        )

    def _anchored_bounds(self) -> Iterator[tuple[int, int]]:
        salient_indices = self._standing_out()
        for position, first in enumerate(salient_indices):
            for last in salient_indices[position : position + MAX_ENTITY_TOKENS]:
                if last - first >= MAX_ENTITY_TOKENS or "\n" in (
                    span_text := self._covered(first, last)
                ):
                    break
                if _ANCHOR.search(span_text):
                    yield first, last

    def _name_bounds(self, cue_ends: set[int]) -> Iterator[tuple[int, int]]:
        text = self._text
        words = self._words
        gaps = self._gaps
        for first in [
            i
            for i, offset in enumerate(self.starts)
            if text[offset].isupper() or offset in cue_ends
        ]:
            is_valid_first_char = (
                str.isalpha if self.starts[first] in cue_ends else str.isupper
            )
            for last in range(first, min(first + MAX_ENTITY_TOKENS, len(words))):
                if not is_valid_first_char(words[last][0]):
                    break
                yield first, last
                is_initial = len(words[last].rpartition(".")[2]) == 1
                if gaps[last + 1] != " " and not (
                    is_initial and gaps[last + 1] == ". "
                ):
                    break

    def features(self, first: int, last: int) -> list[str]:
        """Return a candidate's segment-level, boundary, internal and context features."""
        segment, pattern, internal = _extract_segment_features(
            *self.parts[2 * first + 1 : 2 * last + 2]
        )
        context = (
            f"{name}={value}"
            for name, (value,) in self.neighbours([(first, last)])
            if value is not None
        )
        left, right, prev_word, next_word, *nearby_words = context
        return [
            *segment,
            left,
            right,
            prev_word,
            next_word,
            *pattern,
            *nearby_words,
            *internal,
        ]

    def neighbours(self, bounds: _Bounds) -> Iterator[tuple[str, list[str | None]]]:
        """Yield each context feature's name and its value per candidate, or None where it does not apply."""
        words = self._words
        gaps = self._gaps
        max_index = len(self._words) - 1
        left_context = [
            (words[first - 1] if first else "", gaps[first]) for first, _ in bounds
        ]
        right_context = [
            (words[last + 1] if last < max_index else "", gaps[last + 1])
            for _, last in bounds
        ]
        yield "left", [_word_shape(word) + gap[-3:] for word, gap in left_context]
        yield "right", [gap[:3] + _word_shape(word) for word, gap in right_context]
        yield "previous", [word.lower() for word, _ in left_context]
        yield "next", [word.lower() for word, _ in right_context]
        for distance in range(_CONTEXT_TOKENS, 0, -1):
            yield "near", [
                words[first - distance].lower() if first >= distance else None
                for first, _ in bounds
            ]

    def _covered(self, first: int, last: int) -> str:
        return self._text[self.starts[first] : self.ends[last]]

    def _standing_out(self) -> list[int]:
        salient_indices = {
            i
            for i, word in enumerate(self._words)
            if word.istitle() or not word.isalpha()
        }
        non_space_gaps = [(i, gap) for i, gap in enumerate(self._gaps) if gap != " "]
        salient_indices.update(
            i for i, gap in non_space_gaps if gap.startswith((")", "]"))
        )
        salient_indices.update(
            i - 1 for i, gap in non_space_gaps if gap.endswith(("(", "["))
        )
        return sorted(salient_indices - {-1, len(self._words)})


def _extract_segment_features(*parts: str) -> tuple[list[str], list[str], list[str]]:
    """Return the context-independent segment, pattern and internal features of alternating tokens and gaps."""
    span_text, gaps = "".join(parts), parts[1::2]
    words = [word.lower() for word in parts[::2]]
    shapes = [_word_shape(word) for word in parts[::2]]
    segment_features = [
        "any",
        f"shape={' '.join(shapes) if gaps.count(' ') == len(gaps) else _word_shape(span_text)}",
        f"tokens={len(words)}",
        f"digits={len(_DIGIT.findall(span_text))}",
        f"ends={shapes[0]}|{shapes[-1]}",
        f"first={words[0]}",
        f"last={words[-1]}",
    ]
    pattern_features = [
        f"checked={span.kind}"
        for span in find_pattern_spans(span_text)
        if span[:2] == (0, len(span_text))
    ]
    shape_bigrams = [
        f"joint={a}{gap[:3]}{b}"
        for a, gap, b in zip(shapes, gaps, shapes[1:], strict=False)
    ]
    return (
        segment_features,
        pattern_features,
        [f"word={word}" for word in words if word.isalpha()] + shape_bigrams,
    )


def _word_shape(text: str) -> str:
    """Replace each letter run with `A` or `a` by the case of its first letter, and each digit run with its length."""
    if text.isalpha():
        return "A" if text[0].isupper() else "a"
    return _SHAPE_RUN.sub(
        lambda run: str(len(run[0])) if run[1] else "A" if run[0][0].isupper() else "a",
        text,
    )
