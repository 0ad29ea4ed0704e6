"""Synthetic labelled English examples to bootstrap the PII tagger for users who have no labels of their own yet.

The tagger sees only word shapes and cue words, so all values and filler words are randomly generated and none describes
a real person. In a template, ``#`` is a digit, ``N`` a capitalised word, ``w`` a lowercase word, ``U`` an uppercase
letter, ``K`` a random key, and ``{cue}`` any word for that cue. In a context template, ``*`` is the value placeholder.
"""

import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from airledger.llm.word_shapes import CUES
from airledger.session import create_small_dataframe

SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"

# Maps each PII kind to its (context templates, value templates). The None key holds hard negatives that resemble PII.
CONTEXT_AND_VALUE_TEMPLATES = {
    "name": (
        (
            "{Title}. *",
            "{Title} *",
            "{Greeting} *,",
            "{Greeting}, *",
            "my {name} {copula} *",
            "{Name}: *",
        ),
        ("N N", "N N", "N", "N U. N", "N N-N"),
    ),
    "address": (
        ("*", "{home} at *", "{Home}: *", "{home} to *"),
        ("## N {Street}", "### N {Street}", "# N N {Street}", "#### N {Street}"),
    ),
    "email": (
        ("*", "w w *", "N: *"),
        (
            *("w@w.{domain}", "w.##@w#.w.{domain}"),
            *(
                "w [at] w [dot] {domain}",
                "w (at) w (dot) {domain}",
                "w at w dot {domain}",
            ),
        ),
    ),
    "phone": (
        ("*", "{call} *", "{Call}: *", "{call} me at *"),
        (
            "(###) ###-####",
            "###-###-####",
            "+# (###) ###-####",
            "+## ## #### ####",
            "###.###.####",
        ),
    ),
    "id_number": (
        (
            "{DOCUMENT} *",
            "{Document}: *",
            "{document} number *",
            "{document} {copula} *",
        ),
        ("###-##-####", "U########", "UU## #### #### #### #### ##", "##########"),
    ),
    "birth_date": (
        ("{birth} on *", "{Birth}: *", "{BIRTH} *", "{birth} {copula} *"),
        (
            "####-##-##",
            "##/##/####",
            "## {Month} ####",
            "# {Month} ####",
            "{Month} ##, ####",
        ),
    ),
    "secret": (
        (
            '{secret} = "*"',
            "{SECRET}=*",
            "{Secret}: *",
            'w_{secret} = "*"',
            "{secret} {copula} *",
        ),
        ("K",),
    ),
    None: (
        ("*", "N *", "w *,", "N: *"),
        (
            *(
                "#",
                "##",
                "###",
                "####",
                "#.#",
                "#.#.##",
                "##:##",
                "#,###",
                "####-####",
                "################",
            ),
            *(
                "####-##-##",
                "##/##/####",
                "## {Month} ####",
                "#### #### #### ####",
                "###.###.###.###",
                "##.#.###.##",
            ),
            *(
                "N N",
                "N N N",
                "UUU N N N",
                "K",
                "w.w.{domain}/w",
                "{secret} = w",
                "N {Street}",
                "{Street} w",
                "# N w",
            ),
        ),
    ),
}
_SEPARATORS = (" ",) * 12 + (" | ", "! ", "; ", " - ", "... ")
_FILLER_CUES = [
    CUES[cue].split()
    for cue in (*CUES, "copula", "copula", "at")
    if cue not in ("title", "greeting")
]


def generate_starter_examples(
    spark: SparkSession, count: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` with labelled ``spans``. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return create_small_dataframe(
        spark, (_generate_example(rng) for _ in range(count)), SCHEMA
    )


def _generate_example(rng: random.Random) -> tuple[str, list[dict]]:
    kind = rng.choice([*CONTEXT_AND_VALUE_TEMPLATES, None, None, None])
    context_template, value_template = map(
        rng.choice, CONTEXT_AND_VALUE_TEMPLATES[kind]
    )
    prefix, suffix = (_fill_template(part, rng) for part in context_template.split("*"))
    separator = rng.choice(_SEPARATORS)
    before = separator.join([*_generate_filler(rng), prefix])
    value = _fill_template(value_template, rng)
    after = separator.join(
        [suffix or rng.choice(("", "", ".", ",")), *_generate_filler(rng)]
    )
    spans = (
        [{"kind": kind, "start": len(before), "end": len(before + value)}]
        if kind
        else []
    )
    return before + value + after, spans


def _generate_filler(rng: random.Random) -> list[str]:
    """Generate filler words, occasionally uppercased or repeated, including cue words that do not signal PII."""
    words, all_caps = [], rng.random() < 0.05
    for _ in range(rng.choice((0, 1, 3, 5, 8))):
        word = (
            rng.choice(rng.choice(_FILLER_CUES))
            if rng.random() < 0.25
            else _random_word(rng, shortest=1)
        )
        is_capitalised = rng.random() < 0.1 or bool(words) and words[-1].endswith(".")
        word = word.upper() if all_caps else word.title() if is_capitalised else word
        words += [word + rng.choice(("", "", "", ".", ","))] * (
            9 if rng.random() < 0.04 else 1
        )
    return words


def _random_word(rng: random.Random, shortest: int = 3) -> str:
    return "".join(rng.choices(ascii_lowercase, k=rng.randint(shortest, 9)))


def _fill_template(template: str, rng: random.Random) -> str:
    def replace_placeholder(match: re.Match) -> str:
        if cue := match[1]:
            word = rng.choice(CUES[cue.lower()].split())
            return (
                word.upper()
                if cue.isupper()
                else word.title() if cue.istitle() else word
            )
        if match[0] == "K":
            return "".join(
                rng.choices(ascii_letters + digits, k=rng.randint(7, 47))
            ) + rng.choice(digits)
        word = _random_word(rng)
        return {
            "#": rng.choice(digits),
            "U": rng.choice(ascii_uppercase),
            "w": word,
            "N": word.title(),
        }[match[0]]

    return re.sub(r"\{(\w+)\}|[#NwUK]", replace_placeholder, template)
