"""Synthetic annotated training lines for the PII tagger, for corpora that have no annotations.

All values are synthetic. Entities and hard negatives (non-PII that resembles PII) are embedded in words from the
corpus itself, so the tagger learns what ordinary text looks like in that corpus.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from sunward.llm.spans import Span

# Each kind maps to its formats and the cue words that may precede it, both separated by "|". In a format, "#" is
# any digit, "N" is a digit from 2 to 9, and {name} is a value from the `_EntityGenerator` method of that name.
_ENTITY_TEMPLATES = {
    "email": (
        "{user}@{host}.{tld}|{user}@{host}.{tld}|{user}@{host}.{word}.{tld}|{user}@{host}.{host}.{tld}"
        "|{user}@{host}.{tld}.{tld}|{user} at {host} dot {tld}|{word} dot {word} at {host} dot {tld}"
        "|{user} [at] {host} [dot] {tld}|{user}[at]{host}.{tld}|{user} (at) {host}.{tld}|{user}(at){host}(dot){tld}",
        "email|Email:|mail|contact|write to|courriel|correo",
    ),
    "ip": (
        "{octet}.{octet}.{octet}.{octet}|{octet}.{octet}.{octet}.{octet}|{octet}[.]{octet}[.]{octet}[.]{octet}"
        "|2001:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}|2001:{hex}::{hex}:{hex}|fe80::{hex}:{hex}:{hex}:{hex}",
        "IP|ip:|host|from|server|address",
    ),
    "card": ("{card}", "card|Card:|Visa|card number|Karte|carte|tarjeta"),
    "phone": (
        "+1 (###) ###-####|+1-N##-###-####|+N# ## #### ####|+N# ### #######|+N# # ## ## ## ##|+N###########"
        "|(N##) ###-####|(N##) ###-####|N##-###-####|N##-###-####|N##.###.####|1-N##-###-####"
        "|0# ## ## ## ##|0## #### ####|0##/#######|(0##) #######|00N# ### ### ###",
        "call|Phone:|tel|Tel.|mobile|fax|Telefon|teléfono",
    ),
    "ssn": ("###-##-####", "SSN|ssn:|social security number"),
    "iban": (
        "DE## #### #### #### #### ##|ES## #### #### #### #### ####|FR## #### #### #### #### #### ###"
        "|GB## {code}{code} #### #### #### ##|DE####################|ES######################"
        "|GB##{code}{code}##############",
        "IBAN|iban:|account|Konto",
    ),
    "address": (
        "{house} {name} {street}|{house} {name} {name} {street}|{house} {name} {street}, {name}, {code} #####"
        "|{house} rue {name}|Calle {name} {house}|{name} Straße {house}",
        "at|lives at|Address:|to",
    ),
}
# These kinds count as PII only when preceded by one of their cues.
_CUED_ENTITY_TEMPLATES = {
    "birth_date": (
        "{date}",
        "born|born on|DOB|DOB:|date of birth|date of birth:|geboren am|né le|nacido el",
    ),
    "person": (
        "{name} {name}|{name} {name}|{name}|{name} {name}-{name}|{name} {name} {name}",
        "Mr|Mr.|Mrs.|Ms.|Dr|Dr.|Prof.|Herr|Frau|Mme|Sr.|Sra.|my name is|Name:",
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "#|##|###|19##|20##|#.#|#.#.|#.|#.#.#|v#.##.#|##.##|$#,###.##|#,###,###|#.###.###|# ### ###|##%|##:##|##:##:##"
    "|19##-20##|###-###|##-##|#####|#######|##########|{code}-####|{code} {code}-{code} #.#.|978-#-###-#####-#"
    "|{date}|{date}|{date}|{date}|{date} ##:##|{mistyped_card}|{mistyped_card}|N###.{octet}.{octet}.{octet}"
    "|{octet}.9##.{octet}.{octet}|#.#.#.#.#.#|## ## ##|# # # # # #|### ### ## ####|[##]|(19##)|@{word}|{host}.{tld}"
    "|{word} @ ##|{word} dot {word}|{name} {name} #|## {name} {name}|{name} {name}|{name} {name}, 20##|{hex}{hex}"
    "|{serial}|{serial}|{serial}|{heading}|{heading}|{heading}",
    "version|Version|page|order|on|in|at|from|to|since|No.|ISBN|total|Figure",
)
_MONTHS = "January February March April May June July August September October November December".split()
_STREET_SUFFIXES = "Street St Avenue Ave Road Rd Lane Drive Boulevard Way Court".split()
_TOP_LEVEL_DOMAINS = "com org net edu de fr es io example".split()
_TRAILING_PUNCTUATION = ["", "", "", "", "", ".", ".", ",", ";", "!", "?", ")"]
_PLACEHOLDER_PATTERN = re.compile(r"[#N]|\{(\w+)\}")


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of 10 for a valid card number."""
    return sum(
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )


class _EntityGenerator:
    def __init__(self, words: Sequence[str], seed: int):
        self.random = Random(seed)
        self._words = words or [self.word() for _ in range(500)]

    def fill(self, formats: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            return (
                getattr(self, match[1])()
                if match[1]
                else str(self.random.randint(2 * (match[0] == "N"), 9))
            )

        return _PLACEHOLDER_PATTERN.sub(
            expand_placeholder, self.random.choice(formats.split("|"))
        )

    def cue(self, cues: str, probability: float) -> str:
        return (
            self.random.choice(cues.split("|")) + " "
            if self.random.random() < probability
            else ""
        )

    def context(self) -> str:
        start = self.random.randrange(len(self._words))
        return "".join(
            f"{word} "
            for word in self._words[start : start + self.random.randint(0, 5)]
        )

    def ending(self) -> str:
        if self.random.random() < 0.2:
            return self.random.choice(string.punctuation) * self.random.randint(2, 3)
        return self.random.choice(_TRAILING_PUNCTUATION)

    def word(self) -> str:
        return "".join(
            self.random.choices(string.ascii_lowercase, k=self.random.randint(2, 9))
        )

    def name(self) -> str:
        return self.word().title()

    def heading(self) -> str:
        return " ".join(self.name() for _ in range(self.random.randint(3, 8)))

    def code(self) -> str:
        return "".join(self.random.choices(string.ascii_uppercase, k=2))

    def user(self) -> str:
        return self.fill(
            "{word}|{word}|{word}.{word}|{word}##|{word}.##|{word}.#|{word}_{word}|{word}-{word}"
        )

    def host(self) -> str:
        return self.fill("{word}|{word}|{word}#|{word}-{word}")

    def tld(self) -> str:
        return self.random.choice(_TOP_LEVEL_DOMAINS)

    def street(self) -> str:
        return self.random.choice(_STREET_SUFFIXES)

    def house(self) -> str:
        return self.fill("N|1#|N#|1##|N##|1###")

    def octet(self) -> str:
        return str(self.random.randint(0, self.random.choice([9, 99, 255, 255])))

    def hex(self) -> str:
        return f"{self.random.getrandbits(self.random.choice([12, 16, 16])):x}"

    def serial(self) -> str:
        return "".join(
            self.random.choices(
                string.ascii_uppercase + string.digits, k=self.random.randint(12, 32)
            )
        )

    def date(self) -> str:
        year = self.random.randint(1930, 2030)
        month = self.random.randint(1, 12)
        day = self.random.randint(1, 28)
        name = _MONTHS[month - 1]
        numeric = [
            f"{year}-{month:02}-{day:02}",
            f"{month:02}/{day:02}/{year}",
            f"{day:02}.{month:02}.{year}",
        ]
        return self.random.choice(
            [
                *numeric,
                f"{month}/{day}/{year}",
                f"{day} {name} {year}",
                f"{name} {day}, {year}",
            ]
        )

    def card(self, error: int = 0) -> str:
        payload = self.fill(
            "4##############|5### #### #### ###|4###-####-####-###|4###.####.####.###|37## ###### ####"
        )
        return payload + str((error - luhn_sum(re.sub(r"\D", "", payload) + "0")) % 10)

    def mistyped_card(self) -> str:
        return self.card(error=self.random.randint(1, 9))


def generate_synthetic_lines(
    words: Sequence[str], n_lines: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield (line, spans) pairs. Each line has two entities or hard negatives, with context taken from `words`."""
    generator = _EntityGenerator(words, seed)
    templates = _ENTITY_TEMPLATES | _CUED_ENTITY_TEMPLATES
    kinds = [*templates, "email", "phone", "phone", *[None] * 12]
    for _ in range(n_lines):
        line, spans = generator.context(), []
        for kind in generator.random.choices(kinds, k=2):
            formats, cues = templates.get(kind, _HARD_NEGATIVE_TEMPLATES)
            line += generator.cue(cues, 1 if kind in _CUED_ENTITY_TEMPLATES else 0.3)
            value = generator.fill(formats)
            if kind:
                spans.append(Span(kind, len(line), len(line) + len(value)))
            line += (
                f"{value}{generator.ending()} {generator.word()} {generator.context()}"
            )
        yield (
            line
            if generator.random.random() < 0.8
            else line[: line.rindex(value) + len(value)]
        ), spans
