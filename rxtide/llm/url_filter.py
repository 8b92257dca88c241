"""Allow or block URLs using host and path rules, falling back to keyword matching when no rule matches."""

import string
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.functions.core import fill_null, record
from rxtide.llm.blocks import sanitize_text, with_kernel_columns
from rxtide.llm.text import as_strings
from rxtide.operators.joins import Lookup
from rxtide.session import MAX_BROADCAST_BYTES
from rxtide.workspace import stage

# Adult, gambling and piracy keywords. One strict term blocks a URL; soft terms only block in combination, by weight.
STRICT_TERMS = (
    "porn",
    "porno",
    "pornography",
    "xxx",
    "hentai",
    "camgirl",
    "camgirls",
    "warez",
    "keygen",
)
SOFT_TERMS = {
    "sex": 2,
    "nude": 2,
    "nudes": 2,
    "erotic": 2,
    "escort": 2,
    "adult": 1,
    "webcam": 1,
    "dating": 1,
    "casino": 2,
    "betting": 2,
    "jackpot": 2,
    "poker": 1,
    "slots": 1,
    "bonus": 1,
    "torrent": 2,
    "cracked": 2,
    "crack": 1,
    "free": 1,
}
MIN_SOFT_TERMS = 2
MIN_SOFT_WEIGHT = 3

ALLOW, BLOCK = "allow", "block"
# Estimated memory overhead per rule, excluding its host and path.
RULE_BYTES = 64
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
TERM_HITS_SCHEMA = "strict_hits bigint, soft_hits bigint, soft_weight bigint, terms array<string>, terms_block boolean"


class Rule(NamedTuple):
    """Matches URLs on a lowercase ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


class RuleIndex:
    """Rules indexed by host, so that a URL is only checked against the rules for its host and parent domains."""

    def __init__(self, rules: Sequence[Rule]):
        self._by_host = defaultdict(list)
        for precedence, rule in enumerate(
            sorted(rules, key=lambda rule: -len(rule.name))
        ):
            self._by_host[rule.host].append((precedence, rule))
        self._most_labels = max(
            (host.count(".") + 1 for host in self._by_host), default=0
        )

    def longest_fit(self, host: str, path: str) -> Rule | None:
        """Return the longest matching rule, if any. Ties go to the rule listed first."""
        labels = host.rsplit(".", self._most_labels)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        candidates = (
            entry for domain in domains for entry in self._by_host.get(domain, ())
        )
        matches = [
            (precedence, rule)
            for precedence, rule in candidates
            if path.startswith(rule.path)
        ]
        return min(matches)[1] if matches else None

    def judge(self, hosts: pa.Array, paths: pa.Array) -> dict[str, list]:
        rules = list(map(self.longest_fit, as_strings(hosts), as_strings(paths)))
        return {
            "rule": [rule and rule.name for rule in rules],
            "verdict": [rule and rule.verdict for rule in rules],
        }


class UrlVocabulary:
    """Lowercase strict terms and weighted soft terms, matched in a single pass by an Aho-Corasick automaton."""

    def __init__(
        self,
        strict: Collection[str] = STRICT_TERMS,
        soft: Mapping[str, int] = SOFT_TERMS,
        min_soft_terms: int = MIN_SOFT_TERMS,
        min_soft_weight: int = MIN_SOFT_WEIGHT,
    ):
        self._strict, self._soft = set(strict), dict(soft)
        self._min_soft_terms = min_soft_terms
        self._min_soft_weight = min_soft_weight
        self._automaton = ahocorasick.Automaton()
        for term in {*strict, *soft}:
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def count(self, url: str) -> Counter:
        """Count each term's occurrences in the decoded, lowercased URL, ignoring matches adjacent to a letter."""
        padded = f" {unquote(url).lower()} "
        matches = self._automaton.iter(padded) if len(self._automaton) else ()
        neighbours = (
            (term, padded[end - len(term)], padded[end + 1]) for end, term in matches
        )
        return Counter(
            term
            for term, before, after in neighbours
            if not (before.isalpha() or after.isalpha())
        )

    def judge(self, urls: pa.Array) -> dict[str, tuple]:
        rows = []
        for counts in map(self.count, as_strings(urls)):
            strict_hits = sum(counts[term] for term in counts.keys() & self._strict)
            weights = [self._soft[term] for term in counts.keys() - self._strict]
            meets_thresholds = (
                len(weights) >= self._min_soft_terms
                and sum(weights) >= self._min_soft_weight
            )
            rows.append(
                (
                    strict_hits,
                    len(weights),
                    sum(weights),
                    sorted(counts),
                    strict_hits > 0 or meets_thresholds,
                )
            )
        return dict(
            zip(
                ("strict_hits", "soft_hits", "soft_weight", "terms", "terms_block"),
                zip(*rows),
            )
        )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame = (),
    vocabulary: UrlVocabulary | None = None,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the term match columns and the ``verdict`` (allow or block).

    The host follows the first ``://`` and is ASCII-lowercased; the path follows it up to ``?`` or ``#``. Both are empty
    if the URL is null or has no ``://``. The longest matching rule sets the verdict, with ties going to the first.
    If no rule matches, ``terms_block`` sets it: true when the full URL has ``strict_hits``, or enough distinct
    ``soft_hits`` with enough ``soft_weight``. ``terms`` lists the matched terms. Rows are processed independently, so
    duplicates are preserved and an empty input gives an empty output. Existing columns of the same names are replaced.

    ``rules`` may also be a DataFrame of any size with the columns of ``Rule``. In that case a null path is treated as
    empty, a null host or invalid verdict raises an error, and ties go to the longer host and then to block. Small rule
    sets are shipped with the tasks and large ones are joined; the result is the same.
    """
    rules, vocabulary = (
        _build_rule_index_or_lookup(pages.sparkSession, rules),
        vocabulary or UrlVocabulary(),
    )
    index = rules if isinstance(rules, RuleIndex) else RuleIndex(())

    def kernel(block: pa.StructArray) -> dict:
        urls, hosts, paths = block.flatten()
        return (
            vocabulary.judge(urls)
            | {"host": hosts, "path": paths}
            | index.judge(hosts, paths)
        )

    url_col = sanitize_text(url)
    host = _lower_ascii(F.regexp_extract(url_col, HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url_col, HOST_AND_PATH_PATTERN, 2)
    schema = (
        f"{TERM_HITS_SCHEMA}, host string, path string, rule string, verdict string"
    )
    result = with_kernel_columns(pages, F.struct(url_col, host, path), kernel, schema)
    if isinstance(rules, Lookup):
        result = _with_joined_rules(
            result,
            _find_longest_matches(
                pages.select(host.alias("host"), path.alias("path")), rules
            ),
        )
    return result.withColumn(
        "verdict",
        fill_null("verdict", F.when(F.col("terms_block"), BLOCK).otherwise(ALLOW)),
    )


def _build_rule_index_or_lookup(
    spark: SparkSession, rules: Sequence[Rule] | DataFrame
) -> RuleIndex | Lookup:
    """Build an index if the rules can be broadcast, otherwise a lookup of ``winner`` by ``domain`` and ``prefix``."""
    if isinstance(rules, DataFrame):
        rules = _validate_rules(rules).withColumn(
            "place", (F.col("verdict") == ALLOW).cast("int") - 2 * F.length("host")
        )
    elif sum(
        len(rule.name.encode()) + RULE_BYTES for rule in rules
    ) <= MAX_BROADCAST_BYTES.of(spark):
        return RuleIndex(rules)
    else:
        rules = spark.createDataFrame(
            pa.table(
                [*map(list, zip(*rules)), range(len(rules))], [*Rule._fields, "place"]
            )
        )
    deduplicated = rules.groupBy("host", "path").agg(
        F.min("place"), F.min_by("verdict", "place")
    )
    lookup = Lookup.of(
        deduplicated.toDF("domain", "prefix", "place", "winner"), ["domain", "prefix"]
    )
    if not lookup.is_small:
        return lookup
    return RuleIndex(
        [
            Rule(row.winner, row.domain, row.prefix)
            for row in lookup.table.orderBy("place").collect()
        ]
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    is_valid = F.col("verdict").isin(ALLOW, BLOCK) & F.col("host").isNotNull()
    message = F.concat(
        F.lit(f"A rule needs a host and must {ALLOW} or {BLOCK}: "),
        F.to_json(F.struct(*Rule._fields)),
    )
    verdict = F.when(is_valid, F.col("verdict")).otherwise(F.raise_error(message))
    return rules.select(
        verdict, _lower_ascii(sanitize_text("host")), sanitize_text("path")
    ).toDF(*Rule._fields)


def _find_longest_matches(host_paths: DataFrame, rules: Lookup) -> Lookup:
    """Find the ``rule`` and ``verdict`` for each distinct ``host`` and ``path`` with a match, using only equi-joins.

    Each path is truncated only to the prefix lengths used by its domains' rules. It is never paired with every rule of
    a domain, so the join does not blow up when both pages and rules are skewed towards one domain.
    """
    lengths = F.collect_set(F.length("prefix")).alias("lengths")
    lengths_by_domain = Lookup.of(
        rules.table.groupBy("domain").agg(lengths), ["domain"]
    )
    max_labels = lengths_by_domain.table.agg(
        F.max(_count_host_labels("domain"))
    ).first()[0]
    depths = F.sequence(
        F.lit(1), F.least(_count_host_labels("host"), F.lit(max_labels))
    )
    domains = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    candidates = lengths_by_domain.attach(
        stage(host_paths.distinct()).withColumn("domain", F.explode(domains))
    )
    length = F.explode(
        F.filter("lengths", lambda length: length <= F.length("path"))
    ).alias("length")
    keys = candidates.select("host", "path", "domain", length).withColumn(
        "prefix", F.left("path", "length")
    )
    rule_name = F.concat("domain", "prefix")
    best = F.min(
        record(
            shortness=-F.length(rule_name),
            place=F.col("place"),
            rule=rule_name,
            verdict=F.col("winner"),
        )
    )
    hits = (
        rules.attach(stage(keys))
        .filter(F.col("winner").isNotNull())
        .groupBy("host", "path")
        .agg(best.alias("best"))
    )
    return Lookup.of(
        hits.select("host", "path", "best.rule", "best.verdict"), ["host", "path"]
    )


def _with_joined_rules(pages: DataFrame, matches: Lookup) -> DataFrame:
    """Join the matched rules onto the pages, packing the page columns into a struct to avoid name collisions."""
    packed = pages.drop("rule", "verdict").select(
        F.struct("*").alias("page"), *matches.keys
    )
    return matches.attach(packed).select("page.*", "rule", "verdict")


def _count_host_labels(host: str) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
