"""URL-based web page filtering: site rules take precedence, with keyword matching as the fallback."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Terms for which a single match identifies an adult, gambling, pharma spam or piracy site.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "cheapviagra",
    "freeporn",
    "hentai",
    "livesex",
    "onlinecasino",
    "porn",
    "porno",
    "sexcam",
    "sexcams",
    "warez",
)

# Weights for terms that are common on such sites but also have legitimate uses.
SOFT_TERMS = {
    "adult": 1.0,
    "bet": 0.5,
    "betting": 1.0,
    "bonus": 0.5,
    "cams": 1.0,
    "casino": 1.5,
    "cheap": 0.5,
    "crack": 1.0,
    "dating": 0.5,
    "erotic": 1.5,
    "escort": 1.0,
    "fetish": 1.5,
    "free": 0.5,
    "gambling": 1.0,
    "hookup": 1.0,
    "hot": 0.5,
    "jackpot": 1.0,
    "keygen": 1.0,
    "naked": 1.0,
    "nude": 1.5,
    "pills": 1.0,
    "poker": 1.0,
    "roulette": 1.0,
    "sex": 1.0,
    "sexy": 1.0,
    "slots": 1.0,
    "torrent": 1.0,
    "viagra": 1.5,
    "xxx": 1.5,
}

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class SiteRule(NamedTuple):
    """An allow or block ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms that block a URL: any ``strict`` term, or multiple distinct ``soft`` terms reaching ``soft_limit`` in total."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    soft_limit: float = 2.0


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``strict_hits``, ``soft_hits``, ``soft_weight`` and ``verdict`` to each row.

    Existing columns with these names are replaced. The host is parsed after the first ``://`` in ``url`` and
    ASCII-lowercased. Host and path are empty if the URL is null or has no ``://``. The longest matching rule applies,
    with ties resolved in favor of block. If no rule matches, ``rule`` is null and the vocabulary sets the verdict.

    Terms are matched case-insensitively against the full percent-decoded URL and counted once each. A match must not
    be adjacent to another letter, so "sex" does not match "essex". Rules and terms are serialized with the tasks,
    so no shuffle is needed.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    parsed_df = pages.select(
        F.struct("*").alias("page"),
        host.alias("host"),
        path.alias("path"),
        _count_term_hits(url, vocabulary).alias("hits"),
    )
    rule, hits = F.col("fitting"), F.col("hits")
    blocked_by_terms = (hits.strict_hits > 0) | (
        (hits.soft_hits > 1) & (hits.soft_weight >= vocabulary.soft_limit)
    )
    added_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.concat(rule.host, rule.path),
        **{name: hits[name] for name in ("strict_hits", "soft_hits", "soft_weight")},
        "verdict": F.coalesce(
            rule.verdict, F.when(blocked_by_terms, "block").otherwise("allow")
        ),
    }
    output_cols = {
        name: F.col("page")[name]
        for name in pages.columns
        if name.lower() not in added_cols
    } | added_cols
    with_rule_df = parsed_df.withColumn("fitting", _match_site_rule(rules))
    return with_rule_df.select(
        [value.alias(name) for name, value in output_cols.items()]
    )


def _match_site_rule(rules: Sequence[SiteRule]) -> Column:
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is allow or block.")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != "block",
            rule.host,
        ),
    )
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in sorted_rules))
    dotted_host = F.concat(F.lit("."), "host")

    def matches_rule(rule: Column) -> Column:
        return dotted_host.endswith(F.concat(F.lit("."), rule.host)) & F.col(
            "path"
        ).startswith(rule.path)

    return F.get(
        F.filter(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            ),
            matches_rule,
        ),
        0,
    )


def _count_term_hits(url: Column, vocabulary: UrlVocabulary) -> Column:
    schema = StructType.fromDDL("strict_hits int, soft_hits int, soft_weight double")
    strict_terms = {term.lower() for term in vocabulary.strict}
    weights = {term.lower(): weight for term, weight in vocabulary.soft.items()}

    def score_terms(terms: set[str]) -> tuple[int, int, float]:
        soft_matches = sorted(terms - strict_terms)
        return (
            len(terms) - len(soft_matches),
            len(soft_matches),
            float(sum(map(weights.get, soft_matches))),
        )

    @F.arrow_udf(schema)
    def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in (*strict_terms, *weights):
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            yield pa.array(
                [score_terms(_find_terms(url, automaton)) for url in urls.to_pylist()],
                to_arrow_type(schema),
            )

    return count_terms(F.make_valid_utf8(url))


def _find_terms(url: str, automaton: ahocorasick.Automaton) -> set[str]:
    if not len(automaton):
        return set()
    text = f" {unquote(url).lower()} "
    return {
        term
        for end, term in automaton.iter(text)
        if not (text[end - len(term)].isalpha() or text[end + 1].isalpha())
    }
