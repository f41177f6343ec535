"""Generate weakly supervised training examples for the PII model when no labelled data is available.

Corpus excerpts provide background text, labelled by the regex patterns. Synthetic entities and hard negatives are
injected so that the model also learns formats that no pattern covers. All injected names and numbers are fictitious.
"""

import random
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    greatest,
    length,
    lit,
    nullif,
    pmod,
    regexp_instr,
    substring,
    xxhash64,
)

from roadpace.llm.corpus import text_or_empty
from roadpace.llm.pii_spans import ANCHOR_PATTERN, Span, find_pattern_spans

_EXCERPT_CHARACTERS = 200
# Values for the template placeholders. In a template, # is a random digit and {word} is a word from the excerpt.
# A placeholder may specify one of `_STYLES` after a colon.
_TEMPLATE_VALUES = {
    "given": "Ahmed Alice Ana Anna Carlos Chen Claire David Elena Emma Fatima Hans Ivan James Jane Jean John Jose "
    "Julia Laura Luis Maria Marie Mary Michael Olga Paul Peter Pierre Priya Robert Sarah Sofia Thomas Wei Yuki",
    "family": "Brown Dubois Fischer Garcia Ivanov Johnson Khan Kim Lopez Martin Miller Müller Nguyen Patel Rossi "
    "Schmidt Silva Smith Tanaka Wang {word} {word} {word} {word} {word} {word} {word} {word}",
    "title": "Dr Mr Mrs Ms Prof",
    "street": "Church Elm High Hill Lake Main Maple Mill Oak Park Station {word} {word} {word}",
    "way": "Ave Avenue Boulevard Court Drive Lane Place Rd Road St Street Way",
    "host": "example inbox mail post",
    "zone": "com de fr net org",
    "thing": "Act Bank City Company Edition Foundation Group License Museum Prize Project Report Server University",
    "sort": "Central Free General Grand National New Open Public Royal United {word} {word} {word} {word}",
}
_STYLES = {"upper": str.upper, "lower": str.lower, "initial": lambda word: word[0]}
_NAME_CUES = ("my name is ", "name: ", "signed, ", "patient ", "dear ")
# Each entry is (entity kind, context prefixes, value templates).
_ENTITY_TEMPLATES = (
    (
        "email",
        ("", "write to ", "email: "),
        ("{user}@{host}.{zone}", "{user}.##@{host}#.{host}.{zone}"),
    ),
    (
        "email",
        ("", "contact "),
        ("{user} [at] {host} [dot] {zone}", "{user}(at){host}(dot){zone}"),
    ),
    ("email", ("", "mail "), ("{user}[at]{host}.{zone}", "{user} (at) {host}.{zone}")),
    ("ip", ("", "from ", "host "), ("1##.##.#.1##", "##.1##.1##.##", "10.#.#.##")),
    (
        "card",
        ("card ", "card number: ", "Visa "),
        ("#### #### #### ####", "####-####-####-####", 16 * "#"),
    ),
    (
        "phone",
        ("", "call ", "tel: "),
        ("(###) ###-####", "###-###-####", "+1 (###) ###-####", "+## ## #### ####"),
    ),
    (
        "phone",
        ("call ", "phone: ", "call me at ", "fax "),
        ("0## #######", "0# ## ## ## ##", "###.###.####"),
    ),
    (
        "name",
        ("", "", "by ", "my name is ", "dear ", "contact "),
        ("{given} {family}",),
    ),
    ("name", ("", "with "), ("{title}. {family}", "{title}. {given} {family}")),
    ("name", ("my name is ", "name: ", "signed, ", "patient "), ("{word} {family}",)),
    (
        "name",
        _NAME_CUES,
        ("{given}", "{given:upper} {family:upper}", "{given:lower} {family:lower}"),
    ),
    ("name", ("", "by ", *_NAME_CUES), ("{given}", "{given:initial}. {family}")),
    (
        "address",
        ("", "lives at ", "ship to ", "address: "),
        ("## {street} {way}", "### {street} {way}"),
    ),
    (
        "address",
        ("", "at "),
        ("# {street} {way}", "#### {street} {street} {way}", "#### {street} {way}"),
    ),
    (
        "birth_date",
        ("born ", "born on ", "DOB: ", "date of birth: "),
        ("19##-0#-1#", "1#/0#/19##", "2#.0#.200#"),
    ),
    ("national_id", ("", "SSN ", "SSN: ", "social security number "), ("###-##-####",)),
    (
        "national_id",
        ("passport ", "passport number ", "tax id: "),
        ("#########", "X########"),
    ),
)
_HARD_NEGATIVE_TEMPLATES = (
    "version #.#",
    "{sort} {thing} #.#",
    "{sort} {sort} {thing}, version #",
    "the {sort} {thing}",
    "by {sort} {thing}",
    "{word} {word}",
    "is {word} {word}",
    "{sort:upper} {thing:upper}",
    "patient {word:lower} {word:lower}",
    "the name is {word:lower}",
    "signed {word:lower}",
    "dear {thing:lower}",
    "{word} ##",
    "## {word}",
    "in 19##",
    "on 20##-0#-1#",
    "since 19##-0#-2#",
    "due 1#/0#/20##",
    "at 1#:3#",
    "$###.##",
    "#,### items",
    "order #########",
    "ISBN 978-#-###-#####-#",
    "build 3##.#.4##.##",
    "pages ###-###",
    16 * "#",
)


class LabelledText(NamedTuple):
    """A short text annotated with all of its PII spans."""

    text: str
    spans: Sequence[Span]


def generate_weak_examples(
    docs: DataFrame, count: int = 3000, seed: int = 0
) -> list[LabelledText]:
    """Generate `count` examples, collecting at most `count` excerpts of 200 characters to the driver."""
    text = text_or_empty()
    sample_key = xxhash64(lit(seed), text)
    centre = coalesce(
        nullif(regexp_instr(text, lit(ANCHOR_PATTERN)), lit(0)),
        pmod(sample_key, length(text) + 1),
    )
    start = greatest(centre - _EXCERPT_CHARACTERS // 2, lit(1)).cast("int")
    candidates = docs.select(
        sample_key.alias("draw"),
        substring(text, start, _EXCERPT_CHARACTERS).alias("excerpt"),
    )
    excerpts = [
        row.excerpt for row in candidates.distinct().orderBy("draw").take(count)
    ] or [""]
    rng = random.Random(seed)
    return [
        _inject_synthetic_pii(excerpts[i % len(excerpts)], rng) for i in range(count)
    ]


def _inject_synthetic_pii(excerpt: str, rng: random.Random) -> LabelledText:
    words = excerpt.split(" ")
    insert_index = rng.randint(0, len(words))
    kind, prefixes, templates = (
        rng.choice(_ENTITY_TEMPLATES)
        if rng.random() < 0.6
        else (None, ("",), _HARD_NEGATIVE_TEMPLATES)
    )
    prefix = rng.choice(prefixes)
    left_context = " ".join(
        [
            *words[:insert_index],
            prefix[:1].upper() + prefix[1:] if rng.random() < 0.3 else prefix,
        ]
    )
    value = _fill_template(
        rng.choice(templates),
        [word for word in words if word.isalpha()] or ["lorem", "ipsum"],
        rng,
    )
    text = left_context + " ".join(
        [value + rng.choice(("", "", ",", ".")), *words[insert_index:]]
    )
    if kind is None:
        return LabelledText(text, find_pattern_spans(text))
    injected = Span(len(left_context), len(left_context) + len(value), kind)
    other_spans = [
        span
        for span in find_pattern_spans(text)
        if span.end <= injected.start or span.start >= injected.end
    ]
    return LabelledText(text, [injected, *other_spans])


def _fill_template(template: str, words: list[str], rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "#":
            return str(rng.randrange(10))
        if match[2]:
            return _STYLES[match[2]](_fill_template(f"{{{match[1]}}}", words, rng))
        if match[1] == "word":
            return rng.choice(words).capitalize()
        if match[1] == "user":
            return _fill_template(
                rng.choice(("{given}", "{given}.{given}")), words, rng
            ).lower()
        return _fill_template(
            rng.choice(_TEMPLATE_VALUES[match[1]].split()), words, rng
        )

    return re.sub(r"#|\{(\w+)(?::(\w+))?\}", fill_placeholder, template)
