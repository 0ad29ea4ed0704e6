"""URL filtering with host and path rules, falling back to a weighted keyword vocabulary."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from airledger.llm.tasks import ship_library, sanitize_utf8

# Keywords for pornography, gambling, pill shops, piracy and spam. A single strict term blocks a URL. Soft terms
# also occur in harmless URLs and are grouped by weight.
STRICT_TERMS = "camgirl camgirls casino casinos cialis hentai keygen porn porno pornography viagra warez xxx"
SOFT_TERMS = {
    4: "adult bet bets betting erotic escort escorts gambling jackpot nude pills poker roulette sex slots spam",
    3: "ads cheap crack dating payday pharmacy replica torrent webcam",
    2: "bonus click free girls hot loans track tracker win",
    1: "buy farm live online x",
}

_HITS_SCHEMA = (
    "strict_terms array<string>, soft_terms array<string>, soft_weight double"
)


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Vocabulary:
    """Keywords and thresholds for blocking URLs.

    A URL is blocked by any strict term, or by at least ``min_soft_terms`` distinct soft terms whose total weight
    reaches ``min_soft_weight``.
    """

    strict: Sequence[str] = tuple(STRICT_TERMS.split())
    soft: Mapping[str, float] = field(
        default_factory=lambda: {
            term: weight
            for weight, terms in SOFT_TERMS.items()
            for term in terms.split()
        }
    )
    min_soft_terms: int = 2
    min_soft_weight: float = 5


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``hits`` without a shuffle.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from there to
    ``?`` or ``#``. The longest matching rule sets the verdict, and block rules win ties. If no rule matches, ``rule``
    is null and the vocabulary sets the verdict. Terms are matched against the full percent-decoded, lowercased URL,
    regardless of its length, and must not be adjacent to a letter. ``hits`` lists the distinct matched terms.

    A null URL, or one without ``://``, has an empty host and path. Rows are classified independently, including
    duplicates, and empty input returns no rows. Existing columns are preserved unless an added column of the same
    name overwrites them.
    """
    ship_library(pages.sparkSession)
    url = coalesce(sanitize_utf8("url"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    parsed = pages.withColumns(
        {"host": host, "path": path, "hits": _make_term_search_udf(vocabulary)(url)}
    )

    weight_met = col("hits.soft_weight") >= vocabulary.min_soft_weight
    blocked = (size("hits.strict_terms") > 0) | weight_met & (
        size("hits.soft_terms") >= vocabulary.min_soft_terms
    )
    verdict = coalesce("rule.verdict", when(blocked, "block").otherwise("allow"))
    return parsed.withColumn("rule", _longest_matching_rule(rules)).withColumns(
        {"rule": col("rule.name"), "verdict": verdict}
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    outcomes = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    ):
        host = rule.host.lower()
        is_match = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(rule.path)
        outcome = struct(
            lit(host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        outcomes.append(when(is_match, outcome))
    return coalesce(*outcomes, lit(None).cast("struct<name string, verdict string>"))


def _make_term_search_udf(vocabulary: Vocabulary):
    strict = {term.lower() for term in vocabulary.strict}
    soft = {term.lower(): weight for term, weight in vocabulary.soft.items()}
    arrow_type = to_arrow_type(StructType.fromDDL(_HITS_SCHEMA))

    def match_terms(
        automaton: ahocorasick.Automaton, url: str
    ) -> tuple[list[str], list[str], float]:
        text = f" {unquote(url).lower()} "
        matches = automaton.iter(text) if len(automaton) else ()
        terms = {
            term
            for last, term in matches
            if not (text[last - len(term)].isalpha() or text[last + 1].isalpha())
        }
        soft_terms = sorted(terms & soft.keys())
        return sorted(terms & strict), soft_terms, float(sum(map(soft.get, soft_terms)))

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in strict | soft.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            yield pa.array(
                [match_terms(automaton, url) for url in urls.to_pylist()], arrow_type
            )

    return arrow_udf(search, _HITS_SCHEMA)
