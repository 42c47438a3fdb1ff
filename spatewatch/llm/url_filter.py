"""Classify URLs with allow and block rules, falling back to host reputation from the link graph.

Trust propagates forward along links from trusted hosts (Gyongyi et al., 2004), and distrust propagates
backward from blocked hosts (Krishnan and Raj, 2006), so a host is penalized for its outbound links but
not its inbound links. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
    when,
    xxhash64,
)

from spatewatch.llm.columns import text_or_empty
from spatewatch.llm.tables import join_groups, store
from spatewatch.operators.joins import fits_broadcast, estimated_bytes_agg
from spatewatch.workspace import materialize, materialize_with_metrics

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# Adjacency lists are split into chunks of about this size so that no single task gets all of a hub's links.
LINKS_PER_ROW = 10_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_COMMENT_OR_SCRIPT = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script\s*>|\z))"
_LINK_AUTHORITY = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if (
            self.verdict not in VERDICTS
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                f"A rule needs the verdict {ALLOW} or {BLOCK} and a host in lower case"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for reputation propagation, on a scale where each seed starts with a score of 1.

    ``damping`` is the fraction of its score that a host propagates. Iteration stops once the remaining
    iterations could add at most ``tolerance`` across all hosts, regardless of the number of seeds. A host
    is blocked if its distrust exceeds its trust by more than ``threshold``.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    threshold: float = 0.1

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                "The damping must lie from 0 to below 1, and the tolerance above 0"
            )


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Extract distinct ``host`` to ``linked`` edges from anchor tags, excluding links within the same host."""
    cleaned_html = regexp_replace(html, _COMMENT_OR_SCRIPT, " ")
    linked_hosts = array_distinct(
        regexp_extract_all(cleaned_html, lit(_LINK_AUTHORITY))
    )
    edges = pages.select(
        url_host(url).alias("host"), explode(linked_hosts).alias("linked")
    )
    return (
        edges.withColumn("linked", _ascii_lower(col("linked")))
        .filter("host NOT IN ('', linked)")
        .distinct()
    )


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from the seeds.

    ``seeds`` has a ``verdict`` per ``host``. Each score solves x = seeds + damping * P^T x, which is
    personalized PageRank up to a constant factor. For trust, P follows links forward from allowed seeds;
    for distrust, it follows them backward from blocked seeds. Both scores share the same joins, and every
    iteration is checkpointed. Only the previous iteration's delta (``added``) is propagated, so seeds
    without links do not affect convergence.
    """
    forward_edges = links.select(
        lit(ALLOW).alias("verdict"), "host", col("linked").alias("heir")
    )
    edges = forward_edges.union(links.select(lit(BLOCK), "linked", "host"))
    edges = store(
        edges.select(struct("verdict", "host").alias("node"), "heir"), "host-links"
    )
    out_degrees = edges.groupBy("node").agg(count("*").alias("members"))
    salt = pmod(xxhash64("heir"), ceil(col("members") / LINKS_PER_ROW)).alias("part")
    grouped_edges = join_groups(edges, out_degrees, "node", "inner").groupBy(
        "node", "members", salt
    )
    adjacency = materialize(
        grouped_edges.agg(collect_list("heir").alias("heirs")).repartition(
            "node", "part"
        )
    )

    def sum_by_verdict(column: str) -> dict[str, Column]:
        return {
            name: expr(f"coalesce(sum(if(node.verdict = '{name}', {column}, 0)), 0)")
            for name in VERDICTS
        }

    score_aggs = sum_by_verdict("mass")
    delta_aggs = sum_by_verdict("added")
    seed_nodes = seeds.select(struct("verdict", "host").alias("node")).distinct()
    scores = seed_nodes.withColumns({"mass": lit(1.0), "added": lit(1.0)})
    scores, metrics = materialize_with_metrics(scores, size=estimated_bytes_agg(scores))
    while True:
        active_nodes = scores.filter("added > 0").drop("mass")
        if fits_broadcast(scores, metrics["size"]):
            active_edges = adjacency.join(broadcast(active_nodes), "node")
        else:
            active_edges = adjacency.join(
                adjacency.select("node", "part").join(active_nodes, "node"),
                ["node", "part"],
            )
        contribution = (col("added") / col("members") * config.damping).alias("share")
        messages = active_edges.select(
            "node.verdict", explode("heirs").alias("host"), contribution
        )
        deltas = messages.select(struct("verdict", "host"), "share", "share")
        by_node = scores.withColumn("added", lit(0.0)).union(deltas).groupBy("node")
        updated_scores = by_node.agg(
            F.sum("mass").alias("mass"), F.sum("added").alias("added")
        )
        scores, metrics = materialize_with_metrics(
            updated_scores, size=estimated_bytes_agg(updated_scores), **delta_aggs
        )
        # Each delta is at most ``damping`` times the previous one, so a geometric series bounds the remaining error.
        error_bound = (
            max(metrics[verdict] for verdict in VERDICTS)
            * config.damping
            / (1 - config.damping)
        )
        if error_bound <= config.tolerance:
            return scores.groupBy("node.host").agg(
                score_aggs[ALLOW].alias("trust"), score_aggs[BLOCK].alias("distrust")
            )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
    identifier: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return the ID, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for each input row.

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches, host
    reputation determines the verdict. A host becomes a seed if the rules allow, or block, more than half
    of its pages. Keep the rule list short: pass long host lists in ``seeds``, a DataFrame with ``host``
    and ``verdict`` columns.

    A URL that is null or lacks ``://`` has an empty host and path, no rule and zero scores. It is allowed
    by default, as is any host unreachable from the seeds. Null HTML has no links, and repeated links count
    once. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    match_exprs = [
        when(rule.fits(host, path), lit([rule.name, rule.verdict]))
        for rule in sorted_rules
    ]
    parsed_urls = pages.select(
        col(identifier).alias("id"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    matched = parsed_urls.withColumn(
        "match", coalesce(*match_exprs, lit(None).cast("array<string>"))
    )
    rule_results = matched.selectExpr(
        "id", "host", "path", "match[0] AS rule", "match[1] AS ruling"
    )

    majority_exprs = [
        when(2 * count_if(col("ruling") == verdict) > count("*"), verdict)
        for verdict in VERDICTS
    ]
    hosts = rule_results.groupBy("host").agg(
        count("*").alias("members"), coalesce(*majority_exprs).alias("verdict")
    )
    hosts = materialize(hosts)
    all_seeds = hosts.select("host", "verdict")
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("host", "verdict"))
    reputation = compute_host_reputation(
        host_links(pages, url, html), all_seeds.dropna(), config
    )

    scored = join_groups(
        rule_results, hosts.drop("verdict").join(reputation, "host"), "host"
    ).fillna(0.0, ["trust", "distrust"])
    reputation_verdict = when(
        col("distrust") - col("trust") > config.threshold, BLOCK
    ).otherwise(ALLOW)
    verdict = coalesce("ruling", reputation_verdict).alias("verdict")
    return scored.select(
        col("id").alias(identifier),
        "host",
        "path",
        "rule",
        verdict,
        "trust",
        "distrust",
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
