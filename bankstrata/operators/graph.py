"""Graph algorithms on edge DataFrames with `source` and `target` columns.

Every step is either an aggregation with a map-side combine or a join to a table with one row per
node, where hub rows are broadcast to avoid shuffling their edges. Intermediate results are written
to the shared checkpoint directory. Loops run to convergence, with no depth limit.
"""

from collections.abc import Collection
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.operators.joins import (
    MAX_BROADCAST_KEYS,
    join_lookup,
    skew_join,
    key_hashes,
    rows_for_keys,
    prepare_for_aqe_skew_join,
)
from bankstrata.operators.keys import HOT_ROWS, hot_keys
from bankstrata.scratch import materialise, materialise_counted, materialise_observed

# A search that has not converged after this many steps is traversing long chains.
_MAX_BFS_STEPS = 16
_STEPS_PER_CHECKPOINT = 5
# Up to this many edges, a full scan is cheaper than sorting.
FEW_EDGES = 1_000_000
_SOURCE_BUCKETS = 16_384


class EdgesBySource:
    """Edges materialised for traversal, sorted by source bucket when the graph is large.

    Parquet statistics then let each step skip buckets outside its frontier. The sort key also
    includes the target, so a hub's edges are spread across many files.
    """

    def __init__(self, edges: DataFrame) -> None:
        self.all, edge_count = materialise_counted(edges)
        self._bucketed, self._hubs = None, []
        if edge_count > FEW_EDGES:
            bucketed = self.all.withColumn("bucket", node_bucket("source"))
            self._bucketed = materialise(bucketed.sort("bucket", "source", "target"))
            self._hubs = key_hashes(hot_keys(self.all, ["source"]), ["source"])

    def in_buckets(self, buckets: Collection[int]) -> DataFrame:
        """Return the edges with a source in `buckets`, or all edges if pruning would not help."""
        if self._bucketed is None or 2 * len(buckets) > _SOURCE_BUCKETS:
            return self.all
        buckets_sql = ", ".join(map(str, buckets)) or "NULL"
        return self._bucketed.filter(f"bucket IN ({buckets_sql})").drop("bucket")

    def leaving(
        self, frontier: DataFrame, size: int, buckets: Collection[int]
    ) -> DataFrame:
        """Join a frontier of `size` rows, whose nodes are in `buckets`, to its outgoing edges."""
        edges = self.in_buckets(buckets)
        sources = frontier.withColumnRenamed("node", "source")
        if size <= MAX_BROADCAST_KEYS:
            return edges.join(F.broadcast(sources), "source")
        return skew_join(edges, sources, ["source"], "inner", self._hubs)


def node_bucket(node_col: str) -> Column:
    """Return a node's bucket. IDs are hashed as strings so that integer width does not matter."""
    return F.pmod(F.hash(F.col(node_col).cast("string")), F.lit(_SOURCE_BUCKETS))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component` (smallest node ID) and its `size`."""
    labels = component_roots(edges)
    components = materialise(
        labels.groupBy("root").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
    )
    hot_roots = hot_keys(components, ["root"], "size")
    return join_lookup(labels, components, ["root"], "inner", hot_roots).drop("root")


def component_roots(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with a `root` node shared by its whole component.

    Each iteration contracts nodes into nearby roots chosen by hash, shrinking both chains and
    stars by a constant factor. This takes O(log n) iterations on progressively smaller graphs.
    """
    edges, remaining_count = materialise_counted(_simplify_edges(edges))
    contractions = []
    while remaining_count:
        roots, hub_hashes = _find_local_roots(edges, seed=len(contractions))
        contractions.append((roots, remaining_count))
        for endpoint in ("source", "target"):
            edges = skew_join(
                edges, roots.toDF(endpoint, "root"), [endpoint], "inner", hub_hashes
            )
            edges = edges.withColumn(endpoint, F.col("root")).drop("root")
        edges, remaining_count = materialise_counted(_simplify_edges(edges))
    if not contractions:
        return edges.toDF("node", "root")
    labels, _ = contractions.pop()
    for roots, edge_count in reversed(contractions):
        hot_hashes = (
            key_hashes(hot_keys(roots, ["root"]), ["root"])
            if edge_count >= HOT_ROWS
            else []
        )
        final_roots = (materialise(labels) if hot_hashes else labels).toDF(
            "root", "final"
        )
        joined = skew_join(roots, final_roots, ["root"], "left", hot_hashes)
        labels = joined.select("node", F.coalesce("final", "root").alias("root"))
    return materialise(labels) if contractions else labels


def shortest_hops(
    edges: DataFrame, origins: DataFrame, max_bfs_steps: int = _MAX_BFS_STEPS
) -> DataFrame:
    """Return the minimum `hops` from `origins` to each reachable `node`, and the nearest `origin`.

    Ties go to the smallest origin. The breadth-first search advances one edge per step. If it has
    not converged after `max_bfs_steps`, chains in the rest of the graph are compressed into single
    edges, so each takes one step regardless of its length.
    """
    graph = EdgesBySource(
        edges.select("source", "target", F.lit(1).alias("length")).distinct()
    )
    seeds = origins.select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("origin")
    )
    visited, frontier = _relax_edges(graph, seeds.distinct(), max_bfs_steps)
    if frontier is None:
        return visited
    unexplored = graph.all.join(
        visited.select(F.col("node").alias("target")), "target", "left_anti"
    )
    remaining_hops, _ = _relax_edges(
        EdgesBySource(_compress_chains(materialise(unexplored))), frontier
    )
    return _min_hops_per_node(visited.unionByName(remaining_hops))


def propagate_scores(
    edges: DataFrame, nodes: DataFrame, steps: int, own_share: float
) -> DataFrame:
    """Add a `score` column by propagating each node's `own` value along weighted edges.

    Scores start at `own`. Each step sets them to `own_share * own` plus `1 - own_share` times the
    mean of their sources' scores, weighted by `weight`. Both inputs are read multiple times.
    """
    in_weights = edges.groupBy("target").agg(F.sum("weight").alias("inflow"))
    share = (1 - own_share) * F.col("weight") / F.col("inflow")
    edge_shares = materialise(
        edges.join(prepare_for_aqe_skew_join(in_weights), "target").select(
            "source", "target", share.alias("share")
        )
    )
    # Zero scores contribute nothing, so each step only processes nodes that a score has reached.
    seeds = nodes.filter("own != 0")
    base_scores = seeds.select("node", (own_share * F.col("own")).alias("score"))
    scores = seeds.select("node", F.col("own").cast("double").alias("score"))
    for step in range(1, steps + 1):
        active_edges = edge_shares.join(
            prepare_for_aqe_skew_join(scores.toDF("source", "score")), "source"
        )
        contributions = active_edges.select("target", F.col("share") * F.col("score"))
        scores = (
            base_scores.union(contributions)
            .groupBy("node")
            .agg(F.sum("score").alias("score"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialise(scores)
    return nodes.join(scores, "node", "left").fillna({"score": 0})


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("source", "target"), F.greatest("source", "target")
    return (
        edges.filter("source != target")
        .select(*endpoints)
        .toDF("source", "target")
        .distinct()
    )


def _find_local_roots(edges: DataFrame, seed: int) -> tuple[DataFrame, list[int]]:
    """Map each node to a root in its component; also return the hub key hashes for `skew_join`.

    Every node points to its neighbour with the lowest hash. These pointers lead to a two-node
    cycle; after three hops, the lower-ranked of the last two nodes becomes the root.
    """

    def hash_rank(name: str) -> Column:
        return F.struct(
            F.xxhash64(name, F.lit(seed)).alias("rank"), F.col(name).alias("node")
        )

    undirected = edges.select("source", "target").union(
        edges.select("target", "source")
    )
    min_neighbour = F.min(hash_rank("target"))["node"].alias("target")
    nodes, metrics = materialise_observed(
        undirected.groupBy("source").agg(min_neighbour, F.count("*").alias("degree")),
        most=F.max("degree"),
    )
    hub_hashes = []
    if metrics["most"] > HOT_ROWS:
        hub_hashes = key_hashes(hot_keys(nodes, ["source"], "degree"), ["source"])
    # Join the last hops first, so the row count per join key is bounded by the node's degree.
    pointers = nodes.drop("degree")
    second_hop = pointers.toDF("first", "second")
    third_hop = pointers.toDF("second", "third")
    root = F.least(hash_rank("second"), hash_rank("third"))["node"].alias("root")
    root_lookup = skew_join(
        second_hop, third_hop, ["second"], "inner", hub_hashes
    ).select("first", root)
    roots = skew_join(
        pointers.toDF("node", "first"), root_lookup, ["first"], "inner", hub_hashes
    )
    return materialise(roots.select("node", "root")), hub_hashes


def _min_hops_per_node(candidates: DataFrame) -> DataFrame:
    best = F.min(F.struct("hops", "origin")).alias("best")
    return candidates.groupBy("node").agg(best).select("node", "best.*")


def _relax_edges(
    edges: EdgesBySource, seeds: DataFrame, max_steps: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Relax the outgoing edges of newly improved nodes until convergence or `max_steps`.

    Return the visited nodes and the remaining frontier, which is None if the search converged.
    """
    metric_exprs = {"size": F.count("*"), "buckets": F.collect_set(node_bucket("node"))}
    frontier, metrics = materialise_observed(seeds, **metric_exprs)
    visited_dfs = [frontier]
    visited_count = metrics["size"]
    for step in count(1):
        visited = reduce(DataFrame.unionByName, visited_dfs)
        out_edges = edges.leaving(frontier, **metrics)
        hops = (F.col("hops") + F.col("length")).alias("hops")
        candidates = out_edges.select(F.col("target").alias("node"), hops, "origin")
        existing = visited
        if visited_count > MAX_BROADCAST_KEYS:
            # With a large visited set, only compare the labels of nodes that have a candidate.
            candidates, candidate_count = materialise_counted(
                _min_hops_per_node(candidates)
            )
            existing = rows_for_keys(visited, candidates, "node", candidate_count)
        # The existing label sorts first on a tie, so only strict improvements are marked new.
        labels = existing.withColumn("new", F.lit(False)).union(
            candidates.withColumn("new", F.lit(True))
        )
        best = labels.groupBy("node").agg(
            F.min(F.struct("hops", "origin", "new")).alias("best")
        )
        improved = best.filter("best.new").select("node", "best.hops", "best.origin")
        frontier, metrics = materialise_observed(improved, **metric_exprs)
        visited_count += metrics["size"]
        if not metrics["size"]:
            return _min_hops_per_node(visited), None
        if step == max_steps:
            return (
                materialise(_min_hops_per_node(visited.unionByName(frontier))),
                frontier,
            )
        if len(visited_dfs) > _MAX_BFS_STEPS:
            visited_dfs = [materialise(_min_hops_per_node(visited))]
        visited_dfs.append(frontier)


def _compress_chains(edges: DataFrame) -> DataFrame:
    """Move each edge's source to the head of its chain by pointer jumping, keeping path lengths.

    A node with in-degree 1 is only reachable through that edge. Each iteration doubles the
    distance skipped; edges that never converge lie on a cycle that is unreachable from outside.
    """
    chain_nodes = materialise(
        edges.groupBy("target").count().filter("count = 1").select("target")
    )
    previous_moved_count = None
    while True:
        in_edges = edges.join(chain_nodes, "target").select(
            F.col("target").alias("source"),
            F.struct("source", "length").alias("way_in"),
        )
        edges = materialise(
            edges.join(prepare_for_aqe_skew_join(in_edges), "source", "left").select(
                F.coalesce("way_in.source", "source").alias("source"),
                "target",
                (F.col("length") + F.zeroifnull("way_in.length")).alias("length"),
                F.col("way_in").isNotNull().alias("moved"),
            )
        )
        moved_count = edges.filter("moved").count()
        if moved_count in (0, previous_moved_count):
            return edges.drop("moved")
        previous_moved_count = moved_count
