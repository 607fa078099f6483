"""Labelled sentences for the standard tagger. All people, places and numbers are synthetic.

In a template, ``#`` expands to a random digit and ``{slot}`` to a random word of that type.
"""

import random
import re
import string
from collections.abc import Iterator

from debtdrift.llm.pii.patterns import Span
from debtdrift.llm.pii.segments import MASK_CHAR, CUE_WORDS, GAZETTEERS

# (entity type, value templates, prefix templates). Alternatives are separated by "|".
ENTITY_TEMPLATES = (
    (
        "name",
        "{Given} {Word}|{Given} {Letter}. {Word}|{Given} {Word}-{Word}",
        "|by|with|{naming}",
    ),
    (
        "name",
        "{Word} {Word}|{Given} {Word}",
        "my name is|Name:|Signed,|Regards,|Dear|Author:",
    ),
    ("name", "{Word}|{Word} {Word}|{Given} {Word}", "{Title}|{Title}."),
    (
        "address",
        "{count} {Word} {Street}|{count} {Word} {Word} {Street}|{count} {street} {Word}"
        "|{count} {Word} {Street}, {Word}, {Letter}{Letter} #####|{Street} {Word} {count}"
        "|{Word} {Street} {count}, ##### {Word}",
        "|at|to|Address:",
    ),
    (
        "mailbox",
        "{word} at {word} dot {domain}|{word} dot {word} at {word} dot {domain}"
        "|{word} [at] {word} [dot] {domain}|{word}(at){word}.{domain}|{word} @ {word}.{domain}"
        "|{word}.{word} [at] {word}.{domain}|{given} at {word} dot {domain}"
        "|{given}.{word} [at] {word} [dot] {domain}|{word} AT {word} DOT {domain}",
        "|write to|Email:|at|contact",
    ),
    (
        "telephone",
        "(###) ###-####|###-###-####|###.###.####",
        "|{calling}|{Calling}:|call me at",
    ),
    (
        "telephone",
        "0## #### ####|0# ## ## ## ##|###-####|##########|0###/#######|### ### ###",
        "{calling}|{Calling}:|call me at|{calling} number is",
    ),
    (
        "account",
        "################|#### #### #### ####|####-####-####-####|#### ###### #####"
        "|{Letter}{Letter}## #### #### #### #### ##|{Letter}{Letter}####################",
        "||{paying}|{Paying}:|{paying} number",
    ),
    (
        "account",
        "########|##########|############",
        "{paying}|{Paying}:|{paying} number is",
    ),
    ("ssn", "###-##-####", "|SSN|SSN:|social security number"),
    ("ssn", "#########|### ## ####", "SSN|SSN:|social security number is"),
    (
        "birthdate",
        "19##-0#-1#|1#/0#/19##|1#.0#.19##|{day} {Month} 19##|{Month} {day}, 19##",
        "{birth}|born on|Date of birth:|DOB:",
    ),
)
# Hard negatives: values that resemble PII but are not.
NON_PII_TEMPLATES = (
    (
        "20##-0#-1#|1#/0#/20##|1#.0#.20##|{day} {Month} 20##|{Month} {day}, 20##",
        "|on|Updated:",
    ),
    (
        "#|##|###|####|#####|######|#.#|#.#.#|##%|$#,###.##|##:##|19##-20##|(20##)",
        "|{reference}",
    ),
    (
        "########|#########|##########|############|#############|###-####|### ### ###",
        "|of",
    ),
    ("###.###.###.###|## ## ## ##|# # # # # #|######################|+#|+## ##", ""),
    (
        "################|###-###-####|###-#-##-######-#",
        "{reference}|{Reference} number|{Reference}:",
    ),
    (
        "{Word}|{Word} {Word}|{Word} {Word} {Word}|{Word} {Word}, {Word} #.#",
        "|the|in|by|under the",
    ),
    (
        "{WORD} {Word}|{WORD} {WORD}-{WORD} #.#|{WORD} {Word} {Word}, {reference} #",
        "|the",
    ),
    (
        '{hex}|{word} = "{hex}"|{word}_{word}={hex}|{word}.{domain}|www.{word}.{domain}|@{word}',
        "|at",
    ),
    (
        "{Given}|{Month}|{street}|{Word} {Street}|at {word}|dot|{count} {word}|{count} {Word}",
        "",
    ),
    (
        "{word}|{word} {word}|the {Word}|{count}",
        "{naming}|{calling}|{birth}|{paying}|{insurance}",
    ),
)

_WORDS_BY_ROLE = {
    role: words.split() for role, words in (CUE_WORDS | GAZETTEERS).items()
}
_STOP_WORDS = "the a of and to in is for on with at by it as".split()


def generate_labelled_sentences(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield (text, spans) pairs with filler around an entity, a hard negative, or one of each."""
    rng = random.Random(seed)
    for _ in range(count):
        text = _generate_filler(rng, 0).capitalize()
        spans = []
        templates = [
            rng.choice(ENTITY_TEMPLATES),
            (None, *rng.choice(NON_PII_TEMPLATES)),
        ]
        selected = rng.sample(templates, rng.choice((1, 2, 2)))
        for i, (entity_type, value_templates, prefixes) in enumerate(selected):
            parts = (
                text,
                _generate_filler(rng, 2) if i else "",
                _fill_template(prefixes, rng),
            )
            text = "".join(f"{part} " for part in parts if part)
            value = _fill_template(value_templates, rng)
            if entity_type:
                spans.append(Span(entity_type, len(text), len(text) + len(value)))
            text += value + rng.choice(
                ("", "", "", ",", ".", "!", f". {_word(rng).title()}")
            )
        yield f"{text} {_generate_filler(rng, 0)}".rstrip(), spans


def _fill_template(templates: str, rng: random.Random) -> str:
    template = re.sub(
        "#", lambda _: rng.choice(string.digits), rng.choice(templates.split("|"))
    )
    return re.sub(r"\{(\w+)\}", lambda slot: _sample_slot_value(slot[1], rng), template)


def _sample_slot_value(slot: str, rng: random.Random) -> str:
    """Return a random value for the slot type, matching the capitalization of the slot name."""
    match slot.lower():
        case "word":
            word = _word(rng)
        case "letter":
            word = rng.choice(string.ascii_lowercase)
        case "count":
            word = str(int(10 ** rng.uniform(0, 4)))
        case "day":
            word = str(rng.randint(1, 28))
        case "hex":
            word = rng.randbytes(rng.choice((4, 8, 16))).hex()
        case role:
            word = rng.choice(_WORDS_BY_ROLE[role])
    return word.upper() if slot.isupper() else word.title() if slot.istitle() else word


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))


def _generate_filler(rng: random.Random, min_words: int) -> str:
    words = []
    for _ in range(rng.randint(min_words, 5)):
        word = _word(rng)
        punct = rng.choice(string.punctuation)
        stop_word = rng.choice(_STOP_WORDS)
        sentence_break = f"{word}. {_word(rng).title()} {word}"
        options = (
            word,
            stop_word,
            f"{word},",
            sentence_break,
            word.upper(),
            word + punct,
            punct,
            MASK_CHAR,
        )
        words += rng.choices(options, weights=(12, 5, 2, 2, 1, 2, 1, 1))
    return " ".join(words)
