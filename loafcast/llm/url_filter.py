"""URL filtering with allow/block rules and host reputation propagated from them over the link graph.

Trust propagates from trusted hosts to the hosts they link to, using personalised PageRank as in TrustRank
(Gyöngyi, Garcia-Molina and Pedersen, 2004). Distrust propagates in reverse, from blocked hosts to those
that link to them (Krishnan and Raj, 2006). Only built-in Spark SQL functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loafcast.llm.corpus import store
from loafcast.operators.joins import join_dimension
from loafcast.session import releases_scratch

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationSettings:
    """Reputation propagation parameters and thresholds for blocking a host.

    Each hop scales the propagated score by `damping`. A seed without links scores its own weight, at most 1.
    A host is blocked if its distrust is at least `min_distrust` and exceeds `distrust_ratio` times its trust.
    """

    damping: float = 0.85
    hops: int = 20
    min_distrust: float = 0.1
    distrust_ratio: float = 2.0


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    propagation: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Allow or block each page's `url` by the longest matching rule, falling back to its host's reputation.

    A host's trust and distrust seed weights are the fractions of its pages that the rules allow and
    block. Block rules win ties in length. A null URL, or one without `://`, has an empty host and
    path and is allowed. Null `html` has no links, and long `html` is not truncated.

    Returns one row per input row, including duplicates: `page_id`, `host`, `path`, `rule` (null if none
    matches), `verdict`, and the host's `trust` and `distrust`. Other input columns are ignored.
    """
    parsed_urls = pages.select(
        "page_id", _host().alias("host"), _url_part(2).alias("path")
    )
    urls_with_rule = parsed_urls.withColumn("fit", _longest_matching_rule(rules))
    verdict_fractions = {
        verdict: F.count_if(F.col("fit.verdict") == verdict) / F.count("*")
        for verdict in (ALLOW, BLOCK)
    }
    seeds = urls_with_rule.groupBy("host").agg(
        verdict_fractions[ALLOW].alias("trust"),
        verdict_fractions[BLOCK].alias("distrust"),
    )
    reputation = host_reputation(host_links(pages), seeds, propagation)

    scored_urls = join_dimension(
        urls_with_rule, reputation, ["host"], "left", spread_by=["page_id", "path"]
    )
    trust = F.coalesce("trust", F.lit(0.0))
    distrust = F.coalesce("distrust", F.lit(0.0))
    is_distrusted = (distrust >= propagation.min_distrust) & (
        distrust > propagation.distrust_ratio * trust
    )
    verdict = F.coalesce("fit.verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    result_columns = [
        verdict.alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    ]
    return scored_urls.select("page_id", "host", "path", "fit.rule", *result_columns)


def host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (`source`, `target`) edges of the host link graph, excluding self-links."""
    targets = F.explode(
        F.array_distinct(
            F.regexp_extract_all(
                F.col("html").cast("string"), F.lit(_LINKED_HOST_PATTERN)
            )
        )
    )
    links = pages.select(_host().alias("source"), targets.alias("target"))
    return (
        links.withColumn("target", _ascii_lower(F.col("target")))
        .where("source NOT IN ('', target)")
        .distinct()
    )


@releases_scratch
def host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Propagate `trust` and `distrust` from each seed `host` over the links, and sum the scores per host.

    The totals are proportional to personalised PageRank. They are not normalised to sum to 1, so
    thresholds are independent of graph size.
    """

    def build_edge(signal: str, sender_col: str, receiver_col: str) -> Column:
        return F.struct(
            F.lit(signal).alias("signal"),
            F.col(sender_col).alias("host"),
            F.col(receiver_col).alias("receiver"),
        )

    edge_pair = F.array(
        build_edge("trust", "source", "target"),
        build_edge("distrust", "target", "source"),
    )
    edges = store(links.select(F.inline(edge_pair)))
    out_degrees = store(
        edges.groupBy("signal", "host").agg(F.count("*").alias("receivers"))
    )

    mass_by_hop = [
        store(
            seeds.unpivot("host", ["trust", "distrust"], "signal", "mass").where(
                "mass > 0"
            )
        )
    ]
    for _ in range(propagation.hops):
        mass_per_edge = (
            F.col("mass") * propagation.damping / F.col("receivers")
        ).alias("mass")
        contributions = store(
            mass_by_hop[-1]
            .join(out_degrees, ["signal", "host"])
            .select("signal", "host", mass_per_edge)
        )
        if contributions.isEmpty():
            break
        grouped_by_receiver = edges.join(contributions, ["signal", "host"]).groupBy(
            F.col("receiver").alias("host"), "signal"
        )
        mass_by_hop.append(store(grouped_by_receiver.agg(F.sum("mass").alias("mass"))))

    # Round so that floating-point summation order does not affect a verdict.
    totals = [
        F.round(
            F.sum(F.when(F.col("signal") == signal, F.col("mass")).otherwise(0.0)), 12
        ).alias(signal)
        for signal in ("trust", "distrust")
    ]
    return reduce(DataFrame.unionByName, mass_by_hop).groupBy("host").agg(*totals)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _url_part(group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(F.col("url").cast("string"), F.lit("")),
        _HOST_AND_PATH_PATTERN,
        group,
    )


def _host() -> Column:
    return _ascii_lower(_url_part(1))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest `rule` matching the `host` and `path` columns with its `verdict`, or null if none matches."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A verdict is '{ALLOW}' or '{BLOCK}', not {sorted(invalid_verdicts)}."
        )
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
