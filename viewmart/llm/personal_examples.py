"""Synthetic training examples for the built-in PII tagger. All values are randomly generated."""

import re
from random import Random

from viewmart.llm.char_tagger import Span
from viewmart.llm.filler import word

# PII format templates. Placeholders: 9 = digit, N = number up to 255, H = up to four hex digits,
# W = word, U = username, D = domain suffix.
PII_TEMPLATES = {
    "email": [
        "U@W.D",
        "U@W9.W.D",
        "U@W-W.D",
        "U [at] W [dot] D",
        "U(at)W.D",
        "U[at]W[dot]D",
    ],
    "ip": ["N.N.N.N", "N.N.N.N", "H:H:H:H:H:H:H:H", "H:H::H:H", "H:H:H::H"],
    "card": [
        "9" * 16,
        "9" * 15,
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999.9999.9999.9999",
    ],
    "phone": [
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "+99999999999",
        "+9-999-999-9999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "999 9999 9999",
    ],
    "ssn": ["999-99-9999"],
}
# Hard negatives that resemble PII: dates, times, amounts, versions, URLs and hashes.
NON_PII_TEMPLATES = """
    9 99 N 9999 99999 9999999 9.9 9.9.9 v9.N.9 99.99 9,999 9,999,999.99 $N.99 99% (9999) [N]
    9999-9999 9999-99-99 99/99/9999 99.99.9999 99:99 99:99:99 N-N #99999 W99 W_W W-W W.W @W W.D
    www.W.D (W) https://W.D/W/9999 W=N "HHHHHHHHHH" HHHH | - = + W:
""".split()

_DOMAIN_SUFFIXES = ["com", "org", "net", "de", "edu", "co.uk", "io"]
_TRAILING_PUNCTUATION = (
    [""] * 30
    + [",", "."] * 5
    + ["!!", "?", ";", ":", "###", "***", "$$$", "%%%", "&&&"]
)


def generate_labelled_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate short texts mixing prose, PII and hard negatives, each paired with its PII spans."""
    random = Random(seed)
    return [_generate_example(random) for _ in range(count)]


def _generate_example(random: Random) -> tuple[str, list[Span]]:
    text = ""
    spans = []
    is_uppercase = random.random() < 0.08
    for _ in range(random.randint(8, 24)):
        draw, kind = random.random(), None
        if draw < 0.1:
            kind = random.choices(list(PII_TEMPLATES), (3, 3, 2, 3, 1))[0]
            token = _fill_template(random.choice(PII_TEMPLATES[kind]), random)
        elif draw < 0.22:
            token = _fill_template(random.choice(NON_PII_TEMPLATES), random)
        else:
            token = word(random).capitalize() if draw < 0.35 else word(random)
        token = token.upper() if is_uppercase else token
        opening, closing = (
            random.choice(("()", "<>", '""')) if random.random() < 0.04 else ("", "")
        )
        text += opening
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(token)))
        text += f"{token}{closing}{random.choice(_TRAILING_PUNCTUATION)} "
    return text[:-1], spans


def _fill_template(template: str, random: Random) -> str:
    generators = {
        "9": lambda: str(random.randrange(10)),
        "N": lambda: str(random.randrange(random.choice((10, 256, 256, 256)))),
        "H": lambda: f"{random.randrange(1 << random.choice((8, 16, 16))):x}",
        "W": lambda: re.sub("[^a-z]", "e", word(random)),
        "U": lambda: _fill_template(
            random.choice(("W", "W.W", "W.99", "W99", "W_W")), random
        ),
        "D": lambda: random.choice(_DOMAIN_SUFFIXES),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
