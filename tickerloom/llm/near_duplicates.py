"""Near-duplicate document detection with b-bit MinHash.

Documents that share an LSH band are candidates. Pairs are prefiltered by the similarity estimated
from their packed signatures, then verified against their full shingle sets before being linked.

A skewed bucket may hold a third of the corpus, so its pairs are never enumerated. Instead, members
are compared with one *pivot*, the most central member, which resolves most buckets. The remaining
buckets hold pairs just below the threshold or documents with shared boilerplate. Their members are
rebucketed by their rarest shingles, an exact prefix filter (Xiao et al., 2008) that few of them
pass. Each subsequent round compares more pivots with the members outside their component and then
removes those pivots, until no bucket spans multiple components. No candidate is skipped.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.components import connected_components
from tickerloom.llm.minhash import SKETCH_DDL, MinHash
from tickerloom.llm.tasks import map_texts
from tickerloom.operators.partitioning import (
    top_n_per_group,
    lookup_join,
    salted_join,
    adaptive_skew_join,
)
from tickerloom.workspace import (
    Materializer,
    materialize,
    materialize_with_stats,
    materialize_coalesced,
    scratch_tables,
)

_PIVOT_GROWTH, _MAX_PIVOTS = 16, 512


def find_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Documents are linked if the Jaccard similarity of their shingles is at least ``threshold``. The
    smallest id in each connected component is its ``component_id`` and the document kept. Null and
    blank texts are never linked. Neither are rows with a null id, which have no component and are
    kept. Rows with the same id form one document with the links of all their texts. Empty input
    produces no groups. Long texts are compared in full, using memory proportional to their size.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = docs.select(F.col("doc_id").alias("node"), "text")
    with scratch_tables(docs.sparkSession) as store:
        sketch = map_texts(minhash.sketches, "text", SKETCH_DDL).alias("sketch")
        sketches = store(texts.select("node", sketch).select("node", "sketch.*"))
        groups = _ComponentSearch(
            minhash, Fraction(threshold).limit_denominator(10_000), store
        ).run(
            texts,
            sketches.filter((F.col("n_shingles") > 0) & F.col("node").isNotNull()),
        )
        assigned = _with_component(sketches.select("node", "n_shingles"), groups)
    result = assigned.withColumn("kept", F.col("node").eqNullSafe(F.col("component")))
    return result.toDF("doc_id", "n_shingles", "component_id", "kept")


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows kept by ``find_duplicate_groups``, taking the first in text order per id."""
    id_counts = groups.dropna().groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1)).drop("count")
    )
    keyed = docs.select("doc_id", F.struct("*").alias("row"))
    unique_rows = lookup_join(
        keyed, duplicate_ids, ["doc_id"], "left_anti", ["row.text"]
    )
    duplicate_rows = lookup_join(
        keyed, duplicate_ids.filter("kept"), ["doc_id"], "left_semi", ["row.text"]
    )
    first_per_id = top_n_per_group(
        duplicate_rows, ["doc_id"], [F.asc_nulls_last("row.text")], 1, "rank"
    )
    return unique_rows.select("row.*").union(first_per_id.select("row.*"))


def _with_component(df: DataFrame, groups: DataFrame) -> DataFrame:
    joined = adaptive_skew_join(df.drop("component"), groups, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _has_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("is_mixed")


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    mixed_buckets = (
        members.groupBy("bucket").agg(_has_multiple_components()).filter("is_mixed")
    )
    return adaptive_skew_join(members, mixed_buckets, "bucket", "left_semi")


class _ComponentSearch:
    """Iterative pivot-based search for connected components.

    A *member* is a ``node`` in a ``bucket``, with its current ``component``, its ``signature``, its
    ``size`` in shingles, and ``shared``, an upper bound on its overlap with a match in that bucket.
    """

    def __init__(self, scheme: MinHash, threshold: Fraction, store: Materializer):
        self.scheme = scheme
        self.threshold = threshold
        self.store = store
        self.as_pivot = F.struct("node", "component", "signature", "size", "shared")

    def run(self, texts: DataFrame, sketches: DataFrame) -> DataFrame:
        unique_sketches, duplicate_edges = self._collapse_copies(sketches)
        candidates = self._candidates(unique_sketches)
        shingles = map_texts(self.scheme.shingle_sets, "text", "array<bigint>").alias(
            "shingles"
        )
        texts = lookup_join(texts, candidates.select("node"), ["node"], "left_semi")
        shingle_sets = self.store(texts.select("node", shingles).distinct())

        members = candidates.withColumn("bucket", F.explode("buckets")).drop("buckets")
        central_pivot = F.max_by(self.as_pivot, F.struct("company", "node"))
        pivots = members.groupBy("bucket").agg(F.array(central_pivot).alias("pivots"))
        groups, members = self._round(
            duplicate_edges, members.drop("company"), pivots, shingle_sets
        )
        if members.isEmpty():
            return groups

        nodes = materialize_coalesced(members.drop("bucket", "shared").distinct())
        shingle_sets = self.store(
            lookup_join(
                shingle_sets, nodes.select("node", "component"), ["node"], "inner"
            )
        )
        members = self._by_rare_shingles(nodes, shingle_sets)
        n_pivots = 1
        while not members.isEmpty():
            members = self._still_hopeful(members)
            if members.filter("is_outsider").isEmpty():
                break
            n_pivots = min(n_pivots * _PIVOT_GROWTH, _MAX_PIVOTS)
            eligible = members.filter("is_outsider OR is_smallest")
            order_by = [F.col("size"), F.col("node")]
            selected = top_n_per_group(eligible, ["bucket"], order_by, n_pivots, "rank")
            pivots = selected.groupBy("bucket").agg(
                F.collect_list(self.as_pivot).alias("pivots")
            )
            groups, members = self._round(groups, members, pivots, shingle_sets)
        return groups

    def _round(
        self,
        groups: DataFrame,
        members: DataFrame,
        pivots: DataFrame,
        shingle_sets: DataFrame,
    ) -> tuple[DataFrame, DataFrame]:
        """Compare members with their ``pivots``; return updated groups and unresolved members."""
        with_pivots = adaptive_skew_join(members, pivots, "bucket")
        groups = connected_components(
            groups.union(self._confirm(self._likely_pairs(with_pivots), shingle_sets))
        )
        non_pivots = with_pivots.filter(
            ~F.array_contains("pivots", self.as_pivot)
        ).drop("pivots")
        return groups, materialize_with_stats(
            _filter_multi_component_buckets(_with_component(non_pivots, groups))
        )

    def _candidates(self, unique_sketches: DataFrame) -> DataFrame:
        """Return nodes that share ``buckets`` with others; ``company`` sums those bucket sizes."""
        node, size = F.col("node"), F.col("n_shingles")
        exploded = unique_sketches.select(node, F.explode("buckets").alias("bucket"))
        shared_buckets = exploded.groupBy("bucket").count().filter(F.col("count") > 1)
        member_cols = {"component": node, "size": size, "shared": size}
        return self.store(
            adaptive_skew_join(exploded, shared_buckets, "bucket")
            .groupBy(node)
            .agg(
                F.collect_list("bucket").alias("buckets"),
                F.sum("count").alias("company"),
            )
            .join(
                unique_sketches.withColumns(member_cols).select(
                    node, *member_cols, "signature"
                ),
                "node",
            )
        )

    def _enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets with the given sizes and ``overlap`` meet the Jaccard threshold."""
        union_size = size + other_size - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def _collapse_copies(self, sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Deduplicate by digest; return each lowest-id sketch and edges from its duplicates."""
        sketch_aggs = [
            F.first(name).alias(name) for name in ("n_shingles", "buckets", "signature")
        ]
        unique_sketches = self.store(
            sketches.groupBy("digest").agg(
                F.min("node").alias("node"), F.max("node").alias("last"), *sketch_aggs
            )
        )
        duplicated = unique_sketches.filter(F.col("node") < F.col("last")).select(
            "digest", "node"
        )
        node_digests = sketches.select("digest", F.col("node").alias("copy"))
        return unique_sketches, adaptive_skew_join(
            node_digests, duplicated, "digest"
        ).drop("digest")

    def _likely_pairs(self, with_pivots: DataFrame) -> DataFrame:
        """Return cross-component member-pivot pairs that pass the size and signature filters."""

        def is_candidate(pivot: Column) -> Column:
            can_match = self._enough(
                F.least("shared", pivot["shared"]), F.col("size"), pivot["size"]
            )
            return (pivot["component"] != F.col("component")) & can_match

        estimate = self.scheme.estimate(F.col("signature"), F.col("pivot.signature"))
        return materialize_coalesced(
            with_pivots.withColumn("pivot", F.explode(F.filter("pivots", is_candidate)))
            .filter(estimate >= self.scheme.lowest_estimate(float(self.threshold)))
            .select("node", F.col("pivot.node").alias("pivot"))
            .distinct()
        )

    def _confirm(self, pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        shingle_sets = shingle_sets.select("node", "shingles")
        with_node_set = pairs.join(
            shingle_sets.toDF("node", "own").hint("merge"), "node"
        )
        with_both_sets = salted_join(
            with_node_set,
            shingle_sets.toDF("pivot", "other"),
            ["pivot"],
            "inner",
            ["node"],
        )
        sizes = [
            F.size(shingles).cast("bigint")
            for shingles in (F.array_intersect("own", "other"), "own", "other")
        ]
        return with_both_sets.filter(self._enough(*sizes)).select("node", "pivot")

    def _by_rare_shingles(self, nodes: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Bucket nodes by each shingle that could be the rarest shared with a match (prefix filter).

        The overlap is then bounded by that shingle and the node's more frequent ones. Shingles that
        occur in only one component are ignored.
        """
        size, max_overlap = F.col("size"), F.col("shared")
        postings = shingle_sets.select(
            "node",
            "component",
            F.size("shingles").alias("size"),
            F.explode("shingles").alias("bucket"),
        )
        doc_freqs = postings.groupBy("bucket").agg(
            F.count("*").alias("holders"), _has_multiple_components()
        )
        frequency_window = Window.partitionBy("node", size).orderBy(
            F.desc("holders"), "bucket"
        )
        return materialize_coalesced(
            adaptive_skew_join(postings, doc_freqs.filter("is_mixed"), "bucket")
            .select(
                "node",
                size,
                "bucket",
                F.row_number().over(frequency_window).cast("bigint").alias("shared"),
            )
            .filter(self._enough(max_overlap, size, max_overlap))
            .join(nodes, ["node", "size"])
        )

    def _still_hopeful(self, members: DataFrame) -> DataFrame:
        """Prune members that cannot meet the threshold even with their bucket's smallest member.

        Every unresolved pair has a member outside the bucket's largest component (``is_outsider``),
        so only those need to be pivots. The smallest member (``is_smallest``) is also a useful
        pivot because it needs the least overlap.
        """
        component_stats = members.groupBy("bucket", "component").agg(
            F.count("*").alias("n"), F.min(F.struct("size", "node")).alias("smallest")
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            F.max_by("component", "n").alias("largest"),
            F.min("smallest").alias("smallest"),
        )
        return (
            adaptive_skew_join(members, bucket_stats, "bucket")
            .filter(
                self._enough(F.col("shared"), F.col("size"), F.col("smallest.size"))
            )
            .withColumn("is_outsider", F.col("component") != F.col("largest"))
            .withColumn("is_smallest", F.col("node") == F.col("smallest.node"))
            .drop("largest", "smallest")
        )
