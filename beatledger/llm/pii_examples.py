"""Generate annotated training examples for the PII tagger from unlabelled text.

Rules label the entities they can recognise in a passage. Synthetic entities of every kind are then
inserted into ordinary passages, as are hard negatives: numbers and titles that resemble PII.
"""

import re
import string
from collections.abc import Iterator
from random import Random

from beatledger.llm.pii_patterns import Span, base_spans, is_card
from beatledger.llm.pii_words import (
    CUE_WORDS,
    CUES,
    FAMILY_NAMES,
    GIVEN_NAMES,
    MONTHS,
    STREET_SUFFIXES,
)

Annotated = tuple[str, list[Span]]

# Templates for each entity kind. A # is a digit; see `_fill_template` for the other placeholders.
_ENTITY_TEMPLATES = {
    "email": (
        "{word}.{word}@{word}.com",
        "{word}##@{word}.org",
        "{word} at {word} dot com",
        "{word} [at] {word} [dot] org",
        "{word} (at) {word} (dot) net",
    ),
    "ip": ("1##.##.#.1##", "##.1##.1##.##", "1##.1##.##.#"),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
    ),
    "name": (
        "{given} {family}",
        "{given} {family}",
        "{given} {Word}",
        "{given} {A}. {family}",
    ),
    "address": (
        "{n} {Word} {street}",
        "{n}## {Word} {street}",
        "{n}# {Word} {family} {street}",
    ),
    "birth_date": (
        "{n}/{n}/19##",
        "19##-0#-1#",
        "{n} {month} 19##",
        "{month} {n}, 19##",
    ),
    "national_id": ("###-##-####",),
    "iban": ("{A}{A}## #### #### #### #### ##", "{A}{A}####################"),
    "secret": ("{hex}", "{hex}{hex}", "{Word}##{word}", "{word}{word}", "AKIA{key}"),
}
_HARD_NEGATIVE_TEMPLATES = (
    "{n}",
    "20##",
    "####",
    "order #######",
    "############",
    "version #.#.##",
    "3##.##.9##.##",
    "$##.##",
    "#,###,###",
    "##%",
    "1#:##",
    "pages ##-###",
    "20##-0#-1#",
    "{n}/{n}/19##",
    "on {n} {month} 19##",
    "{month} {n}, 20##",
    "ISBN 978-#-##-######-#",
    "{Word} {Word}",
    "{Word} {Word} {Word}",
    "{n} {Word} {Word}",
    "{word}#",
    "{Word} {street} {Word}",
    "{street} {street} {street} {street}",
    "{cue} {word} {word}",
    "{secret_cue} {word} {word}",
)
_KINDS_REQUIRING_CUE = ("birth_date", "secret")
_SECRET_PATTERN = re.compile(
    r"""\b(?:(AKIA[0-9A-Z]{16})|(?i:password|token|secret|api_key) ?[:=] ?["']?(\w{6,}))"""
)
# Entities and hard negatives are rare in prose, so one example is sampled near a likely candidate.
_PII_HINT_PATTERN = re.compile(
    r"[0-9@=]+|[A-ZÀ-Þ][a-zß-ÿ]++ [A-ZÀ-Þ]|" + _SECRET_PATTERN.pattern
)
_CONTEXT_CHARACTERS = 48
_PASSAGE_CHARACTERS = 300


def generate_examples(text: str, seed: int) -> Iterator[Annotated]:
    """Yield up to four examples: two excerpts of `text`, a synthetic entity and a hard negative."""
    rng = Random(seed)
    for positions in (
        [match.start() for match in _PII_HINT_PATTERN.finditer(text)],
        range(len(text)),
    ):
        if positions:
            passage = _passage_around(text, rng.choice(positions))
            yield passage, _find_rule_spans(passage)
    words = [
        word for word in text.split() if word.rstrip(".,").isalpha() and len(word) < 20
    ]
    if not words:
        return

    kind = rng.choice(list(_ENTITY_TEMPLATES))
    cue = (
        rng.choice(CUES[kind])
        if kind in _KINDS_REQUIRING_CUE or rng.random() < 0.4
        else ""
    )
    template = rng.choice(_ENTITY_TEMPLATES[kind])
    if kind == "name" and cue and rng.random() < 0.6:
        template = rng.choice(("{Word} {Word}", "{Word} {Word}", "{Word}"))
    entity = _fill_template(template, words, rng)
    if kind == "card":
        entity = max((entity[:-1] + digit for digit in string.digits), key=is_card)
    before, after = _sample_context(words, rng)
    before = before + cue
    after = '"' * cue.endswith('"') + after
    yield before + entity + after, [Span(kind, len(before), len(before) + len(entity))]

    before, after = _sample_context(words, rng)
    hard_negative = (
        before
        + _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), words, rng)
        + after
    )
    yield hard_negative, _find_rule_spans(hard_negative)


def _passage_around(text: str, position: int) -> str:
    start = text.rfind(" ", 0, max(position - _CONTEXT_CHARACTERS, 0)) + 1
    end = text.find(" ", position + _CONTEXT_CHARACTERS)
    return text[start : end if end >= 0 else None][:_PASSAGE_CHARACTERS]


def _find_rule_spans(passage: str) -> list[Span]:
    secrets = (
        Span("secret", *match.span(match.lastindex))
        for match in _SECRET_PATTERN.finditer(passage)
    )
    return [*secrets, *base_spans(passage)]


def _sample_context(words: list[str], rng: Random) -> tuple[str, str]:
    position = rng.randrange(len(words))
    before = words[max(position - rng.randint(0, 6), 0) : position]
    after = words[position : position + rng.randint(0, 4)]
    return " ".join([*before, ""]), " ".join([rng.choice(("", "", ".", ",")), *after])


def _fill_template(template: str, words: list[str], rng: Random) -> str:
    def sample_word() -> str:
        return rng.choice(words).rstrip(".,").lower()

    generators = {
        "#": lambda: rng.choice(string.digits),
        "{n}": lambda: str(rng.randint(1, 28)),
        "{A}": lambda: rng.choice(string.ascii_uppercase),
        "{hex}": lambda: rng.randbytes(rng.randint(8, 10)).hex(),
        "{key}": lambda: "".join(rng.choices(string.ascii_uppercase + "234567", k=16)),
        "{word}": sample_word,
        "{Word}": lambda: sample_word().capitalize(),
        "{given}": lambda: rng.choice(GIVEN_NAMES),
        "{family}": lambda: rng.choice(FAMILY_NAMES),
        "{street}": lambda: rng.choice(STREET_SUFFIXES),
        "{month}": lambda: rng.choice(MONTHS),
        "{cue}": lambda: rng.choice(rng.choice(list(CUE_WORDS.values()))),
        "{secret_cue}": lambda: rng.choice(CUE_WORDS["secret"]),
    }
    return re.sub(r"#|\{\w+\}", lambda match: generators[match[0]](), template)
