"""Generate a small labelled training set for the PII model. All names, streets and numbers are synthetic.

Each person is introduced with a cue word and may be mentioned again without one. Other capitalized words recur in
the same sentence templates, so the model can only distinguish the two through its skip edges.
"""

import re
from random import Random

from arrbook.llm.pii_features import CUE_WORDS

# Sentence templates by role. Uppercase slots are PII; a slot named after a cue class is filled with one of its words.
_INTRO_TEMPLATES = (
    "{Prose} {Title}. {SURNAME} {prose}.",
    "{Title} {NAME} {prose}.",
    "{Prose} {Title} {SURNAME}.",
    "{Prose} {Title}. {NAME}, {prose}.",
    "\n{Greeting} {NAME},\n",
    "\n{Greeting} {NAME}, {prose}.",
    "\n{Greeting} {Title}. {SURNAME}, {prose}.",
    "\n{Closing},\n{NAME}\n",
    "\n{Word} {closing},\n{NAME}\n",
    "\n{Byline} {agent} {NAME}\n",
    "{Prose} {byline} {agent} {NAME} {prose}.",
    "{Prose} {naming} {copula} {NAME} {prose}.",
    "{Prose} {naming} {copula} {NAME}.",
    "\n{Naming}: {NAME}\n",
    "{Prose} {naming} {NAME} {prose}.",
    "{Prose} {MAILBOX}@{word}.example {prose}.",
)
_DETAIL_TEMPLATES = (
    "{Prose} {residence} {function} {ADDRESS} {prose}.",
    "\n{Residence}: {ADDRESS}\n",
    "{Prose} {ADDRESS}.",
    "{Prose} {ADDRESS}, {Word} {prose}.",
    "{Prose} {birth} {function} {BIRTH_DATE} {prose}.",
    "{Prose} {copula} {birth} {function} {BIRTH_DATE}.",
    "{Prose} {birth}: {BIRTH_DATE}, {prose}.",
    "{Prose} {document} {number} {IDENTIFIER} {prose}.",
    "{Prose} {document} {number} {copula} {IDENTIFIER}. {Prose} {IDENTIFIER} {prose}.",
    "{Document}: {IDENTIFIER}. {Prose} {IDENTIFIER}.",
)
_MENTION_TEMPLATES = (
    "{0} {{prose}}.",
    "{0}, {{prose}}.",
    "{{Prose}} {0} {{prose}}.",
    "{{Prose}} {0}.",
    "{{Prose}}, {0}, {{prose}}.",
)
# Boilerplate and noise, which repeat words far more often than ordinary prose repeats names.
_REPEATED_TERM_TEMPLATES = (
    "{thing}.",
    "{thing}.\n",
    "\n{thing} {prose}.",
    "{thing}",
    "{thing}, {prose}.",
    "{thing} {prose}.",
)
_DISTRACTOR_TEMPLATES = (
    "{Prose}.",
    "{Prose}, {prose}.\n",
    "{Word}.",
    "{Letter}. {Word} {prose}.",
    "{Letter} {prose} {letter}.\n",
    "\n{code} {Word}.",
    "{Prose} {Word} {Word} {prose}.",
    "{Prose} {function} {Word} {Word} {Word}, {prose}.",
    "{Prose} {function} {Word} {Word}.",
    "{Prose} {copula} {Word} {prose}.",
    "{Prose} {date} {prose}.",
    "{Prose} {code} {prose} {code}.",
    "{Prose} {number} {count} {prose}.",
    "{Prose} {count} {Word} {prose}.",
    "{Prose} {word}.{count}@{word}.example {prose}.",
    "{Prose} {word}@{word}.example.",
    "{Prose} www.{word}.example {count}.{count}.{count} {prose}.",
    "{Prose} {cue} {prose} {cue}.",
    "{Prose} {copula} {code} {prose}.",
    "{Copula} {code} {prose}.",
    "{Prose} {agent} {Word} {prose}.",
    "\n{Naming} {Function} {Word}\n",
    "\n{menu}\n",
    "{stutter} {prose}.",
    "{shout}",
    "{shout}! {code}!! {shout}",
)
_SLOT_LABELS = {"NAME": "person", "SURNAME": "person", "MAILBOX": "person"}
_SYLLABLES = "ba ko ri mel tan su vor len di gra pol ne wi zu ché lö".split()


def generate_labelled_texts(
    count: int = 600, seed: int = 0
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Return ``(text, spans)`` pairs, where each PII span is ``(kind, start, end)``."""
    rng = Random(seed)
    return [_TextGenerator(rng).text() for _ in range(count)]


class _TextGenerator:
    """Generates a labelled text from one synthetic person and one non-PII distractor term."""

    def __init__(self, rng: Random) -> None:
        self._random = rng
        self._first, self._last, self._thing = (self._word().title() for _ in range(3))
        self._first += rng.choice([""] * 7 + [f"-{self._word().title()}"])
        self._last = (
            rng.choice([""] * 12 + ["O'", f"{self._word().title()}-"]) + self._last
        )
        self._identifier, self._code = self._number(), self._number()

    def text(self) -> tuple[str, list[tuple[str, int, int]]]:
        choices = self._random.choices
        choice = self._random.choice
        sentences = choices(_DISTRACTOR_TEMPLATES, k=5) + choices(
            _DETAIL_TEMPLATES, k=choice([0, 1, 2])
        )
        sentences += [
            template.format("{thing}")
            for template in choices(_MENTION_TEMPLATES, k=choice([0, 1, 2, 3, 4, 16]))
        ]
        sentences.append(
            " ".join([choice(_REPEATED_TERM_TEMPLATES)] * choice([0, 0, 0, 2, 4, 30]))
        )
        if self._random.random() < 0.8:
            mentions = choices(_MENTION_TEMPLATES, k=choice([0, 0, 0, 1, 1, 2, 3, 6]))
            sentences += [
                choice(_INTRO_TEMPLATES),
                *(template.format("{SURNAME}") for template in mentions),
            ]
        self._random.shuffle(sentences)
        text, spans = "", []
        for index, part in enumerate(re.split(r"\{(\w+)\}", " ".join(sentences))):
            rendered = self._fill(part) if index % 2 else part
            if index % 2 and part.isupper():
                spans.append(
                    (
                        _SLOT_LABELS.get(part, part.lower()),
                        len(text),
                        len(text) + len(rendered),
                    )
                )
            text += rendered
        return text, spans

    def _fill(self, slot: str) -> str:
        choice = self._random.choice
        randint = self._random.randint
        if slot.istitle():
            return self._fill(slot.lower()).capitalize()
        if slot in CUE_WORDS:
            return choice(CUE_WORDS[slot].split())
        first, last = self._first, self._last
        slot_generators = {
            "NAME": lambda: choice(
                [f"{first} {last}"] * 4 + [f"{first} {first[0]}. {last}", last]
            ),
            "SURNAME": lambda: choice([last] * 5 + [last.upper()]),
            "MAILBOX": lambda: f"{first}.{last}".lower(),
            "ADDRESS": self._address,
            "BIRTH_DATE": self._date,
            "IDENTIFIER": lambda: self._identifier,
            "thing": lambda: choice([self._thing] * 5 + [self._thing.upper()]),
            "code": lambda: self._code,
            "date": self._date,
            "count": lambda: str(randint(1, 10 ** randint(1, 4))),
            "cue": lambda: self._fill(choice(list(CUE_WORDS)[1:])),
            "word": self._word,
            "letter": lambda: self._word()[0],
            "prose": lambda: " ".join(
                self._fill(choice(["word", "word", "function"]))
                for _ in range(randint(1, 4))
            ),
            "menu": lambda: " | ".join(
                self._fill(choice(["word", "Word", "thing"]))
                for _ in range(randint(2, 6))
            ),
            "stutter": lambda: " ".join(
                [self._fill(choice(["Word", "Function", "Copula"]))] * randint(2, 20)
            ),
            "shout": lambda: choice([" ", "!! "]).join(
                [self._fill("prose").upper(), self._word().upper()] * 2
            )
            + "!",
        }
        return slot_generators[slot]()

    def _word(self) -> str:
        return "".join(self._random.choices(_SYLLABLES, k=3))

    def _number(self) -> str:
        digits = str(self._random.randrange(10**8, 10**9))
        return self._random.choice(
            [digits, f"X{digits[:7]}", f"{digits[:3]}-{digits[3:5]}-{digits[5:]}"]
        )

    def _address(self) -> str:
        house_number = self._fill("count") + self._random.choice(["", "", "", "", "B"])
        street_name = self._fill("Word")
        street_type = self._fill("Street")
        variants = [
            f"{street_name} {street_type} {house_number}",
            f"{house_number} {self._fill('street_first')} {street_name}",
        ]
        return self._random.choice(
            [f"{house_number} {street_name} {street_type}"] * 3 + variants
        )

    def _date(self) -> str:
        day, month, year = (
            self._random.randint(*bounds) for bounds in ((1, 28), (1, 12), (1930, 2020))
        )
        month_name = self._fill("Month")
        variants = (
            f"{day} {month_name} {year}",
            f"{month_name} {day}, {year}",
            f"{year}-{month:02}-{day:02}",
            f"{day}/{month}/{year}",
        )
        return self._random.choice(variants)
