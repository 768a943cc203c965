"""URL filtering using explicit rules and a tree of path templates learned from labelled pages.

Each host's paths form a tree with one level per segment. From the root down,

1. numbers and identifiers in a segment are masked as ``{n}`` and ``{id}``;
2. sibling branches with too few labels to be scored separately collapse into the wildcard ``*``;
3. siblings whose bad-page rates do not differ significantly are merged, along with their subtrees.

The leaves are the templates. A node's *purity* is its bad-page rate, smoothed toward its parent's
(or toward the global rate, for a host). Templates with high purity are blocked.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.labels import resolve_labels
from tickerloom.operators.partitioning import lookup_join
from tickerloom.workspace import materialize, create_local_df

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"
# A standalone run of 8 to 64 hex characters and hyphens containing both digits and letters.
_IDENTIFIER_PATTERN = (
    r"(?<!\p{Alnum})(?=[A-Fa-f-]{0,63}\d)(?=[\d-]{0,63}[A-Fa-f])"
    r"\p{XDigit}[\p{XDigit}-]{7,63}(?!\p{Alnum})"
)
_PARENT_KEY = ["host", "template"]
_BRANCH_KEY = [*_PARENT_KEY, "branch"]


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Extract the host (ASCII-lowercased) and path. Both are empty if null or missing ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, uppercase, uppercase.lower()).alias("host"), path.alias(
        "path"
    )


def apply_rules(urls: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the longest ``rule`` matching each ``host`` and ``path``, and its ``verdict``.

    A rule is a host and a path prefix, like ``example.org/en/``, and also matches subdomains.
    Among rules of equal length, ``block`` takes precedence. If none match, both columns are null.
    """
    if set(rules.values()) - {ALLOW, BLOCK} or not all("/" in rule for rule in rules):
        raise ValueError(
            "rules map a host, a slash and the start of a path to allow or block"
        )
    rule_rows = [
        (rule.partition("/")[0], rule, verdict) for rule, verdict in rules.items()
    ]
    rules_df = create_local_df(
        urls.sparkSession, rule_rows, "domain string, rule string, verdict string"
    )
    max_depth = max((domain.count(".") + 1 for domain, _, _ in rule_rows), default=1)
    domains = [
        F.substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)
    ]
    domain = F.explode(F.array_distinct(F.array(*domains)))
    hosts = urls.select("host").distinct().withColumn("domain", domain)
    prefix = F.substr("rule", F.length("domain") + 1).alias("prefix")
    rules_by_host = lookup_join(hosts, rules_df, ["domain"], "inner", ["host"]).groupBy(
        "host"
    )
    rules_by_host = rules_by_host.agg(
        F.collect_list(F.struct(F.length("rule"), "verdict", "rule", prefix)).alias(
            "rules"
        )
    )
    best_match = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["prefix"]))
    )
    joined = lookup_join(
        urls, materialize(rules_by_host), ["host"], "left", urls.columns
    )
    return joined.select(
        *urls.columns,
        best_match["rule"].alias("rule"),
        best_match["verdict"].alias("verdict")
    )


@dataclass(frozen=True)
class TemplateFilter:
    """Classifies URLs using path templates learned from labelled pages.

    A branch needs ``min_labelled`` labels to be scored separately. Two branches differ if their
    bad-page rates are more than both ``tolerance`` and ``z`` standard errors apart. The parent's
    purity is a prior with pseudocount ``prior_labels``. Segments beyond ``depth`` are treated as one.
    """

    min_labelled: int = 5
    tolerance: float = 0.1
    z: float = 2.58
    prior_labels: float = 4.0
    block_from: float = 0.7
    depth: int = 6

    def judge(
        self,
        pages: DataFrame,
        labels: DataFrame,
        rules: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Classify each row of ``pages`` (``page_id``, ``url``) as allowed or blocked.

        Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (from the matching rule,
        falling back to the tree), ``template`` and ``purity``.

        ``labels`` has ``page_id`` and ``bad`` (0 or 1) for any subset of the pages; with no labels,
        the tree blocks nothing. Null and malformed URLs share the empty host. Rows are not
        deduplicated, and those without an id are unlabelled. Among siblings with equal label
        counts, the last by name becomes the leader. Empty input gives empty output, and URLs may
        have any length.
        """
        urls = pages.select("page_id", *split_url("url")).withColumn(
            "shape", self._shape()
        )
        resolved_labels = materialize(resolve_labels(labels, "page_id", "bad"))
        shapes = (
            lookup_join(urls, resolved_labels, ["page_id"], "left")
            .groupBy("host", "shape")
            .agg(
                F.count("label").alias("n"),
                F.count_if(F.col("label") == 1).alias("bad"),
            )
        )
        with_rules = apply_rules(urls, rules or {})
        templates = self._grow(materialize(shapes))
        joined = lookup_join(
            with_rules, templates, ["host", "shape"], "inner", ["page_id"]
        )
        tree_verdict = F.when(F.col("purity") >= self.block_from, BLOCK).otherwise(
            ALLOW
        )
        verdict = F.coalesce("verdict", tree_verdict).alias("verdict")
        return joined.select(
            "page_id", "host", "path", "rule", verdict, "template", "purity"
        )

    def _shape(self) -> Column:
        """Split the path into segments, masking identifiers and numbers."""
        masked = F.regexp_replace(
            F.regexp_replace("path", _IDENTIFIER_PATTERN, "{id}"), r"\d+", "{n}"
        )
        return F.slice(F.split(masked, "/", self.depth + 1), 2, self.depth)

    def _smoothed(self, prior: Column) -> Column:
        return (F.sum("bad") + self.prior_labels * prior) / (
            F.sum("n") + self.prior_labels
        )

    def _grow(self, shapes: DataFrame) -> DataFrame:
        """Compute ``template`` and ``purity`` per ``host`` and ``shape``, one level at a time."""
        bad_rate = F.try_divide(F.sum("bad"), F.sum("n"))
        n_levels, global_rate = shapes.agg(F.max(F.size("shape")), bad_rate).first()
        hosts = shapes.groupBy("host").agg(
            self._smoothed(F.lit(global_rate or 0.0)).alias("purity")
        )
        shapes = lookup_join(shapes, materialize(hosts), ["host"], "inner", ["shape"])
        shapes = shapes.withColumn("template", F.lit(""))
        for level in range(n_levels or 0):
            shapes = shapes.withColumn("segment", F.get("shape", level))
            edges = self._steps(shapes.filter(F.col("segment").isNotNull()))
            shapes = materialize(
                lookup_join(shapes, edges, [*_PARENT_KEY, "segment"], "left", ["shape"])
                .withColumn("template", F.concat_ws("/", "template", "name"))
                .withColumn("purity", F.coalesce("next_purity", "purity"))
                .drop("segment", "name", "next_purity")
            )
        return shapes.select("host", "shape", "template", "purity")

    def _steps(self, shapes: DataFrame) -> DataFrame:
        """Map each parent and ``segment`` to the ``name`` and ``next_purity`` of its child node."""
        aggregates = [
            F.sum("n").alias("n"),
            F.sum("bad").alias("bad"),
            F.max("purity").alias("purity"),
        ]
        branch = F.when(F.col("n") >= self.min_labelled, F.col("segment")).otherwise(
            WILDCARD
        )
        segments = materialize(
            shapes.groupBy(*_PARENT_KEY, "segment")
            .agg(*aggregates)
            .withColumn("branch", branch)
        )
        clustered = self._with_leaders(segments.groupBy(*_BRANCH_KEY).agg(*aggregates))
        name = (
            F.when(F.bool_or(F.col("branch") == WILDCARD), WILDCARD)
            .when(
                F.count("*") > 1, F.format_string("{%s+%d}", "leader", F.count("*") - 1)
            )
            .otherwise(F.col("leader"))
        )
        children = clustered.groupBy(*_PARENT_KEY, "leader").agg(
            name.alias("name"), self._smoothed(F.max("purity")).alias("next_purity")
        )
        branch_nodes = lookup_join(
            clustered,
            materialize(children),
            [*_PARENT_KEY, "leader"],
            "inner",
            ["branch"],
        )
        branch_nodes = branch_nodes.select(*_BRANCH_KEY, "name", "next_purity")
        edges = lookup_join(segments, branch_nodes, _BRANCH_KEY, "inner", ["segment"])
        return materialize(edges.select(*_PARENT_KEY, "segment", "name", "next_purity"))

    def _with_leaders(self, branches: DataFrame) -> DataFrame:
        """Add each branch's cluster ``leader``: the most-labelled sibling with a similar bad rate.

        Leaders' rates are more than ``tolerance`` apart, which bounds the recursion depth.
        """
        n, bad, leader_n, leader_bad = map(F.col, ("n", "bad", "best.n", "best.bad"))
        rate_diff = F.abs(F.try_divide(bad, n) - F.try_divide(leader_bad, leader_n))
        pooled_rate = F.try_divide(bad + leader_bad, n + leader_n)
        std_error = F.sqrt(
            pooled_rate
            * (1 - pooled_rate)
            * (F.try_divide(F.lit(1), n) + F.try_divide(F.lit(1), leader_n))
        )
        differs = F.coalesce(
            (rate_diff > self.tolerance) & (rate_diff > self.z * std_error),
            F.lit(False),
        )
        best = F.max(F.struct("n", "bad", "branch")).alias("best")
        leaders = materialize(branches.groupBy(*_PARENT_KEY).agg(best))
        compared = materialize(
            lookup_join(branches, leaders, _PARENT_KEY, "inner", ["branch"])
            .withColumn("differs", differs)
            .withColumn("leader", F.col("best.branch"))
        )
        assigned = compared.filter(~F.col("differs")).select(
            *branches.columns, "leader"
        )
        unassigned = compared.filter("differs").select(branches.columns)
        return (
            assigned
            if unassigned.isEmpty()
            else assigned.union(self._with_leaders(unassigned))
        )
