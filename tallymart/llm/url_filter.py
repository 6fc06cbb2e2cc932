"""Classify URLs by rules, falling back to link-based host reputation. Only built-in functions are used.

Trust propagates along links from trusted hosts, as a personalised PageRank (Gyöngyi et al., 2004). Distrust
propagates in reverse from blocked hosts (Krishnan and Raj, 2006), so a host is penalised for its outbound links but
not its inbound links. A host is blocked if the distrust share of its reputation exceeds a threshold.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    startswith,
    struct,
    substring_index,
    translate,
    when,
)

from tallymart.operators.frames import union_by_name, coalesce_by_row_count
from tallymart.operators.joins import broadcast_if_small, lookup_join
from tallymart.session import stash

ALLOW, BLOCK = "allow", "block"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)
_PARENT_DOMAIN_PATTERN = r"^[^.]+\.([^.]+\..*[a-z].*)$"


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for reputation propagation.

    Each iteration propagates ``damping`` times the score a host last received. Iteration stops once the residual is
    at most ``tolerance`` times the seed trust and distrust, or after ``rounds`` if set. A host is blocked if distrust
    is more than ``max_distrust`` of its reputation. ``domain_links`` adds edges in both directions between a host and
    its parent domain; leave it disabled where unrelated sites share a domain.
    """

    damping: float = 0.85
    rounds: int | None = None
    tolerance: float = 1e-4
    max_distrust: float = 0.6
    domain_links: bool = False

    def __post_init__(self):
        if self.rounds is None and not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "Expected a damping in [0, 1) and a positive tolerance, or else a number of rounds."
            )

    @property
    def most_rounds(self) -> int:
        """The iteration limit: ``rounds`` if set, otherwise the worst-case number needed to reach ``tolerance``."""
        if self.rounds is not None:
            return self.rounds
        return math.ceil(math.log(self.tolerance, self.damping)) if self.damping else 0


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    settings: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule wins, and block wins a tie. Rules also seed the
    propagation: a host's initial trust and distrust are the fractions of its pages that they allow and block.

    The result has ``page_id``, ``host``, ``path``, ``rule`` (null if none matches), ``verdict`` (the rule's, falling
    back to the host's) and the host's ``trust`` and ``distrust``. A host with no reputation is allowed.

    A URL that is null or lacks ``://`` gets an empty host and path and is excluded from the graph. Null HTML has no
    links, and long HTML is not truncated. Null ids and duplicate rows are preserved. A rule with a null path matches
    all paths, and one without a host or a known verdict is ignored. Empty input gives an empty result.
    """
    urls = pages.select(
        "page_id", _extract_host().alias("host"), _extract_url_part(2).alias("path")
    )
    rule_results = stash(_apply_rules(urls, rules), "ruled-urls")
    verdict_rates = [
        avg(col("verdict").eqNullSafe(verdict).cast("double"))
        for verdict in (ALLOW, BLOCK)
    ]
    seeds = (
        rule_results.groupBy("host")
        .agg(*verdict_rates)
        .toDF("host", "trust", "distrust")
    )
    edges = host_links(pages)
    if settings.domain_links:
        edges = edges.union(_build_domain_edges(seeds.select("host")))

    scored = rule_results.join(
        broadcast_if_small(reputation(edges, seeds, settings)), "host", "left"
    )
    scored = scored.fillna(0.0, ["trust", "distrust"])
    is_distrusted = col("distrust") > settings.max_distrust * (
        col("trust") + col("distrust")
    )
    verdict = coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW)).alias(
        "verdict"
    )
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Extract an edge from each page's ``host`` to every ``target`` host in its anchor tags."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1))
    # explode_outer keeps Spark from running the regex a second time to filter out pages without links.
    links = pages.select(
        _extract_host().alias("host"), explode_outer(targets).alias("target")
    )
    return links.select("host", _ascii_lower(col("target")).alias("target")).where(
        "host != '' AND target IS NOT NULL"
    )


def reputation(
    edges: DataFrame,
    seeds: DataFrame,
    settings: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from ``seeds``, which has the same columns.

    ``edges`` has ``host`` and ``target``; duplicate edges and self-loops are dropped. Scores at dangling hosts are
    not redistributed. Only hosts that received a score in one iteration are active in the next.
    """
    edges = stash(
        edges.select("host", "target").where("host != target").distinct(), "host-links"
    )
    forward_edges = edges.select(
        "host", "target", lit(1.0).alias("along"), lit(0.0).alias("against")
    )
    all_edges = forward_edges.union(
        forward_edges.select("target", "host", "against", "along")
    )
    degrees = all_edges.groupBy("host").agg(
        F.sum("along").alias("links_out"), F.sum("against").alias("links_in")
    )
    transitions = lookup_join(all_edges, degrees, "host").select(
        "host",
        "target",
        (settings.damping * col("along") / greatest("links_out", lit(1.0))).alias(
            "along"
        ),
        (settings.damping * col("against") / greatest("links_in", lit(1.0))).alias(
            "against"
        ),
    )
    transitions = stash(transitions, "host-routes")
    deltas = [stash(_sum_by_host(seeds), "reputation-seeds")]
    max_rows = transitions.count() + deltas[0].count()
    transitions = coalesce_by_row_count(transitions, max_rows)

    seed_mass = _sum_reputation(deltas[0])
    contributions = col("trust") * col("along"), col("distrust") * col("against")
    for _ in range(settings.most_rounds):
        messages = (
            coalesce_by_row_count(deltas[-1], max_rows)
            .join(transitions, "host")
            .select("target", *contributions)
        )
        deltas.append(
            stash(
                _sum_by_host(messages.toDF("host", "trust", "distrust")),
                "reputation-wave",
            )
        )
        residual_mass = _sum_reputation(coalesce_by_row_count(deltas[-1], max_rows))
        if all(
            residual <= settings.tolerance * initial
            for residual, initial in zip(residual_mass, seed_mass)
        ):
            break
    final_scores = {
        name: (1 - settings.damping) * col(name) for name in ("trust", "distrust")
    }
    return stash(
        _sum_by_host(union_by_name(deltas)).withColumns(final_scores), "reputation"
    )


def _sum_by_host(scores: DataFrame) -> DataFrame:
    totals = scores.groupBy("host").agg(
        F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")
    )
    return totals.fillna(0.0).where("trust > 0 OR distrust > 0")


def _sum_reputation(scores: DataFrame) -> list[float]:
    return [
        total or 0.0 for total in scores.agg(F.sum("trust"), F.sum("distrust")).first()
    ]


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _extract_url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))


def _extract_host() -> Column:
    return _ascii_lower(_extract_url_part(1))


def _build_domain_edges(hosts: DataFrame) -> DataFrame:
    edges = hosts.select(
        "host", regexp_extract("host", _PARENT_DOMAIN_PATTERN, 1).alias("target")
    ).where("target != ''")
    return edges.union(edges.select("target", "host"))


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best-matching ``rule`` and its ``verdict``. Rules are looked up once per host, by domain suffix."""
    rules = rules.where((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    domain = _ascii_lower(col("host"))
    prefix = coalesce("path", lit(""))
    rule_name = concat(domain, prefix)
    entry = struct(
        length(rule_name).alias("length"),
        "verdict",
        rule_name.alias("rule"),
        prefix.alias("prefix"),
    )
    entries = rules.select(domain.alias("domain"), entry.alias("entry"))

    max_depth = entries.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    suffixes = array_distinct(
        array(
            *[substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)]
        )
    )
    domains = urls.select("host").distinct().withColumn("domain", explode(suffixes))
    host_rules = domains.join(broadcast_if_small(entries), "domain").groupBy("host")
    host_rules = stash(
        host_rules.agg(collect_set("entry").alias("entries")), "host-rules"
    )
    best_match = array_max(
        F.filter("entries", lambda rule: startswith(col("path"), rule["prefix"]))
    )
    rule_results = urls.join(broadcast_if_small(host_rules), "host", "left").withColumn(
        "best", best_match
    )
    return rule_results.select(*urls.columns, "best.rule", "best.verdict")
