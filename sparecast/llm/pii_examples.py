"""Generate labeled training data for the PII model by inserting synthetic values into real passages.

No manual annotation is needed. All values are randomly generated from the templates below, not taken from real people.
"""

from __future__ import annotations

import random
import string
from collections.abc import Sequence
from typing import NamedTuple

from sparecast.llm.pii_candidates import Candidate, iban_remainder, luhn_sum

# Template placeholders, each replaced by a random character from its alphabet; ~ is replaced by a random word.
ALPHABETS = {
    "#": string.digits,
    "%": "2345678",
    "^": string.ascii_uppercase,
    "&": "0123456789abcdef",
}

# Formats that count as PII even without a cue prefix.
DISTINCTIVE_FORMATS = {
    "email": (
        *(
            "~@~.com",
            "~.~##@~.~.org",
            "~é~@~.fr",
            "~@~ü.de",
            "~'~@~.ie",
            "~ @ ~.net",
            "~ [at] ~ [dot] com",
        ),
        *(
            "~.~(at)~.org",
            "~ at ~ dot net",
            "~[at]~[dot]de",
            "~_# (at) ~ (dot) co (dot) uk",
            "~ AT ~ DOT com",
        ),
    ),
    "ip": (
        "2001:db8::&&&",
        "fe80::&&&&:&&&&:&&&:&&&&",
        "2a0#:&&&&:&&&&:&:&&&&:&&&&:&&&&:&&&&",
        "2&&&:&&&:&&::&",
    ),
    "card": (
        "4### #### #### ###",
        "5###-####-####-###",
        "4###.####.####.###",
        "37## ###### ####",
    ),
    "phone": (
        *(
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "1-8##-%##-####",
            "+1 (%##) %##-####",
            "(%##)%##-####",
        ),
        *(
            "0% ## ## ## ##",
            "0%.##.##.##.##",
            "0%# #### ####",
            "(0%#) #### ####",
            "0%##/#######",
            "00%# %# ########",
        ),
        *("+%# %# #### ####", "+%#/%##/#######", "+%## %####"),
    ),
    "ssn": ("%0%-%#-%###", "0%#-#%-###%", "1##-%#-#%##"),
    "iban": (
        "DE##################",
        "GB^^^^##############",
        "FR#######################",
        "NL^^^^##########",
    ),
}
# Formats that count as PII only when preceded by a cue prefix.
PLAIN_FORMATS = {
    "card": ("4##############", "5##############"),
    "phone": (
        "%#########",
        "%## %## ####",
        "%##-####",
        "0%#########",
        "%## ## ## ##",
        "0%# #######",
    ),
    "ssn": ("%0%%#%###", "1## %# %###"),
}
CUE_PREFIXES = {
    "email": ("Email: ", "write to ", "contact "),
    "ip": ("IP ", "from host ", "address: "),
    "card": ("Card number: ", "Visa ", "tarjeta "),
    "phone": ("Phone: ", "Tel. ", "call me on ", "fax ", "Mobil: ", "téléphone "),
    "ssn": ("SSN: ", "social security number "),
    "iban": ("IBAN: ", "account ", "Konto "),
}
# Hard negatives: non-PII formats that resemble PII, and their cue prefixes.
NEGATIVE_FORMATS = (
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/1#/20##",
        "20##-0%-1# 1#:%#:%#",
        "0%.0%.20## 1#:3#",
        "19##-20##",
        "% ### ###",
    ),
    *(
        "%#.###.###",
        "%## ### ###",
        "%.###.###.###",
        "#.########",
        "0.##########",
        "%####.##",
        "978-#-###-#####-#",
    ),
    *(
        "#.#.####.###",
        "%#.1##.1#.1##",
        "1##.1##.1##.2##",
        "# ## ### # ## ##",
        "%# %# %# %# %# %#",
    ),
    *(
        "%##-###-###-#",
        "%#####-#",
        "%####-####",
        "%######",
        "1#########",
        "%############",
        "%#################",
    ),
    *(
        "^^########",
        "&&&&########&&&&",
        "^^## #### ^^^^ ####",
        "^^################",
        "&&:&&:&&:&&:&&:&&",
        "a::b",
        "::",
    ),
    *(
        "~@~",
        "~@#.#.#",
        "## @ #.##",
        "~ @~",
        "~ (at) ~",
        "%## %## %## %##",
        "(19##) %##-%##",
        "%#.#### -%#.####",
    ),
    "19## 19## 20## 20##",
)
NEGATIVE_CUE_PREFIXES = (
    "Order ",
    "invoice no. ",
    "ISBN ",
    "serial: ",
    "version ",
    "ref ",
    "total ",
    "P/N ",
    "id=",
)
# Phone number formats that are not PII after a negative cue prefix, and the fraction of negatives that use them.
AMBIGUOUS_FORMATS = ("%##-%##-####", "%##.%##.####", "0%##/#######")
RENAMED_SHARE = 0.08
# Delimiters between two values in the same record.
FIELD_SEPARATORS = (" ", " ", " ", " ", ", ", "\t", "\n", " | ")
PAIR_PROBABILITY = 0.3


class Example(NamedTuple):
    """A labeled text. ``spans`` lists all PII between ``start`` and ``end``; the rest is unlabeled context."""

    text: str
    start: int
    end: int
    spans: tuple[Candidate, ...]


def generate_examples(
    passages: Sequence[str], n_examples: int, seed: int = 0
) -> list[Example]:
    """Cycle through the passages, inserting a synthetic value at a random word boundary; about half the values are PII.

    Some examples have two adjacent values, as in a record or log line, where a strict pattern could match across both.
    """
    rng, examples = random.Random(seed), []
    for i in range(n_examples):
        words = passages[i % len(passages)].split(" ") if passages else []
        insert_index = rng.randint(0, len(words))
        text, value_spans = " ".join([*words[:insert_index], ""]), []
        for separator in (
            ("", rng.choice(FIELD_SEPARATORS))
            if rng.random() < PAIR_PROBABILITY
            else ("",)
        ):
            kind, cue_prefix, value = (
                _generate_positive(rng)
                if rng.random() < 0.5
                else _generate_negative(rng)
            )
            text += separator + cue_prefix + value
            value_spans.append(Candidate(kind, len(text) - len(value), len(text)))
        suffix = " ".join([rng.choice(("", "", "", ".", ",")), *words[insert_index:]])
        examples.append(
            Example(
                text + suffix,
                value_spans[0].start,
                len(text),
                tuple(span for span in value_spans if span.kind),
            )
        )
    return examples


def _generate_positive(rng: random.Random) -> tuple[str, str, str]:
    formats = PLAIN_FORMATS if rng.random() < 0.25 else DISTINCTIVE_FORMATS
    kind, template = rng.choice(
        [
            (kind, template)
            for kind, templates in formats.items()
            for template in templates
        ]
    )
    has_cue = formats is PLAIN_FORMATS or rng.random() < 0.4
    value = _fill_template(template, rng)
    if kind == "card":
        value += str(-luhn_sum("".join(filter(str.isdigit, value)) + "0") % 10)
    elif kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{value[2:]}'):02}{value[2:]}"
        value = rng.choice(("", " ")).join(
            value[start : start + 4] for start in range(0, len(value), 4)
        )
    return kind, rng.choice(CUE_PREFIXES[kind]) if has_cue else "", value


def _generate_negative(rng: random.Random) -> tuple[None, str, str]:
    if rng.random() < RENAMED_SHARE:
        return (
            None,
            rng.choice(NEGATIVE_CUE_PREFIXES),
            _fill_template(rng.choice(AMBIGUOUS_FORMATS), rng),
        )
    plain_formats = (*PLAIN_FORMATS["phone"], *PLAIN_FORMATS["ssn"])
    template = rng.choice(plain_formats if rng.random() < 0.25 else NEGATIVE_FORMATS)
    return (
        None,
        rng.choice(NEGATIVE_CUE_PREFIXES) if rng.random() < 0.4 else "",
        _fill_template(template, rng),
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        return rng.choice(ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))
