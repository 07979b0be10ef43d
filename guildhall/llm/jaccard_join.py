"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

Identical texts are collapsed into one node. Nodes with enough shared shingles to have a possible
match are indexed in bounded-size shards. Each node is then routed to the shards that pass the
prefix filter, where it probes the index using DivideSkip. Each task returns a spanning forest of
its matches rather than every matching pair.

A large cluster of near-duplicates would still require pairwise comparisons. To avoid this, nodes
on hot posting lists are first compared with one representative each, and nodes clustered in that
pass are not compared with each other again.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    try_element_at,
    xxhash64,
)

from guildhall.llm import arrays
from guildhall.llm.columns import digest, sanitize_text
from guildhall.llm.divide_skip import InvertedIndex
from guildhall.llm.shingle_lists import (
    TEXT_BYTES_PER_BUCKET,
    build_shared_posting_lists,
)
from guildhall.operators.components import connected_components
from guildhall.operators.joins import salt, with_group_aggregates
from guildhall.storage.scratch import materialize, materialize_with_metrics

NO_CLUSTER = -1


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. ``width`` and ``percent`` define a match; the rest only tune performance."""

    width: int = 5
    percent: int = 80
    shard_nodes: int = 256
    probes_per_task: int = 512
    crowded_holders: int = 256
    bucket_bytes: int = TEXT_BYTES_PER_BUCKET

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity lies above 0 up to 100"
            )


def find_similarity_components(
    docs: DataFrame,
    text: str = "text",
    settings: JoinSettings = JoinSettings(),
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected ID).

    Text is split on ASCII whitespace, with A-Z lowercased, and represented as a set of
    ``width``-word shingles. A shorter text forms a single shingle. Two documents match when their
    Jaccard similarity is at least ``percent`` percent. Null texts and texts without words never
    match. Each row is counted separately, even if it is a duplicate or shares an ID. Rows with a
    null ID match normally but never supply the component ID. Other columns are ignored.

    ``count_links`` adds ``n_links``, the number of other rows each row matches. This requires
    comparing every pair in a cluster of distinct near-duplicates, which is otherwise avoided.
    """
    members = _members(docs, text, settings, count_links)
    return members.select(
        "doc_id", "n_shingles", "component_id", *count_links * ["n_links"]
    )


def drop_near_duplicates(
    docs: DataFrame, text: str = "text", settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one unchanged row with the smallest ID per ``find_similarity_components`` component.

    Documents without words are deduplicated only on ID and text.
    """
    members = _members(docs, text, settings, count_links=False)
    representatives = members.filter(
        col("doc_id").eqNullSafe(col("component_id")) & col("leads")
    )
    row_struct = struct("*").alias("row")
    join_key = struct("doc_id", digest(sanitize_text(text)).alias("digest")).alias(
        "key"
    )
    return (
        docs.select(join_key, row_struct)
        .join(
            representatives.select(struct("doc_id", "digest").alias("key")),
            "key",
            "semi",
        )
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _members(
    docs: DataFrame, text: str, settings: JoinSettings, count_links: bool
) -> DataFrame:
    texts = docs.select("doc_id", sanitize_text(text).alias("text"))
    texts = texts.withColumn("digest", digest(col("text")))
    rows, metrics = materialize_with_metrics(
        texts.select(
            "doc_id",
            "digest",
            salt("doc_id").alias("salt"),
            octet_length("text").alias("bytes"),
        ),
        size=F.sum("bytes"),
    )
    digest_groups = rows.groupBy("digest").agg(
        F.min("doc_id").alias("least_id"),
        count("*").alias("copies"),
        collect_set("salt").alias("salts"),
    )
    posting_lists = build_shared_posting_lists(
        texts, settings.width, (metrics["size"] or 0) // settings.bucket_bytes + 1
    )
    nodes, metrics = materialize_with_metrics(
        _with_prefixes(digest_groups.join(posting_lists, "digest"), settings.percent),
        most_holders=F.max(try_element_at("probing", lit(-1)).holders),
    )

    candidates = nodes.filter(F.size("probing") > 0).drop("digest", "salts", "least_id")
    clusters = None
    if not count_links and (metrics["most_holders"] or 0) > settings.crowded_holders:
        clusters = materialize(
            connected_components(_find_leader_edges(candidates, settings))
        )
    links = materialize(_find_all_edges(candidates, clusters, settings))

    edges = links.select("left", "right").filter(col("left") != col("right"))
    components = connected_components(
        edges if clusters is None else edges.union(clusters)
    )
    leader_sort_key = struct(col("least_id").isNull(), "least_id", "digest")
    labeled_components = with_group_aggregates(
        materialize(
            components.join(nodes.select("node", "least_id", "digest"), "node")
        ),
        "component",
        "node",
        leader=F.min(leader_sort_key),
    )
    labeled_nodes = nodes.join(
        labeled_components.select("node", "leader"), "node", "left"
    )
    if count_links:
        link_counts = links.groupBy(col("left").alias("node")).agg(
            F.sum("links").alias("links")
        )
        labeled_nodes = labeled_nodes.join(link_counts, "node", "left")
    near_duplicate_count = coalesce("links", lit(0)) if count_links else lit(None)
    salted_nodes = labeled_nodes.withColumn("salt", explode("salts"))
    return rows.join(salted_nodes, ["digest", "salt"], "left").select(
        "doc_id",
        "digest",
        coalesce("size", lit(0)).alias("n_shingles"),
        coalesce("leader.least_id", "least_id", "doc_id").alias("component_id"),
        (coalesce("leader.digest", "digest") == col("digest")).alias("leads"),
        (coalesce("copies", lit(1)) - 1 + near_duplicate_count).alias("n_links"),
    )


def _with_prefixes(nodes: DataFrame, percent: int) -> DataFrame:
    """Add node IDs and prefixes: the rarest posting lists, one of which any match must share.

    ``probing`` covers matches of any size; the shorter ``indexed`` prefix covers larger nodes.
    """

    def build_prefix(numerator: int, denominator: int) -> Column:
        def extend_prefix(acc: Column, entry: Column) -> Column:
            in_prefix = acc.rest * denominator >= col("size") * numerator
            remaining = acc.rest - entry.weight
            length = acc.length + in_prefix.cast("int")
            return struct(remaining.alias("rest"), length.alias("length"))

        shared_weight = aggregate(
            "lists.weight", lit(0).cast("long"), lambda acc, x: acc + x
        )
        initial = struct(shared_weight.alias("rest"), lit(0).alias("length"))
        return F.slice("lists", 1, aggregate("lists", initial, extend_prefix).length)

    return nodes.withColumns(
        {
            "probing": build_prefix(percent, 100),
            "indexed": build_prefix(2 * percent, 100 + percent),
            "node": monotonically_increasing_id(),
        }
    )


def _find_leader_edges(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compare each node whose last probing list is hot with that list's most typical node."""
    hot_nodes = nodes.withColumn("last", element_at("probing", -1))
    hot_nodes = hot_nodes.filter(col("last.holders") > settings.crowded_holders)
    total_frequency = aggregate(
        "lists", lit(0.0), lambda acc, x: acc + x.holders * x.weight
    )
    postings = hot_nodes.withColumn("typical", total_frequency / col("size")).select(
        "node",
        "typical",
        col("last.list").alias("last"),
        explode("probing.list").alias("list"),
    )
    with_leaders = with_group_aggregates(
        postings, "list", "node", shard=F.max(struct("typical", "node")).node
    )
    routes = materialize(
        with_leaders.filter(col("list") == col("last")).select("node", "shard")
    )
    leaders = hot_nodes.withColumn("shard", col("node"))
    links = _search(leaders, hot_nodes, routes, settings, larger_too=True)
    return links.filter(col("left") != col("right")).select("left", "right")


def _find_all_edges(
    nodes: DataFrame, clusters: DataFrame | None, settings: JoinSettings
) -> DataFrame:
    """Match each node against smaller nodes, skipping those in its own cluster."""
    if clusters is None:
        nodes = nodes.withColumn("crowd", lit(NO_CLUSTER))
    else:
        nodes = nodes.join(clusters.toDF("node", "crowd"), "node", "left").fillna(
            NO_CLUSTER, "crowd"
        )
    # Similar nodes usually share their last probing list. Sorting by it co-locates them, so each
    # node probes only a few shards. A shard never spans multiple clusters.
    sort_keys = "crowd", element_at("probing", -1).list, "node"
    chunk_id = call_function(
        "div", monotonically_increasing_id(), lit(settings.shard_nodes)
    )
    sharded_nodes = materialize(
        nodes.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", xxhash64("crowd", chunk_id))
    )

    index_keys = sharded_nodes.select(
        explode("indexed.list").alias("list"), col("crowd").alias("host"), "shard"
    ).distinct()
    probe_keys = sharded_nodes.select(
        explode("probing.list").alias("list"),
        "crowd",
        salt("node").alias("salt"),
        "node",
    )
    # Join per cluster rather than per node to avoid fanning out to the cluster's own shards.
    cluster_routes = (
        probe_keys.groupBy("list", "crowd")
        .agg(collect_set("salt").alias("salts"))
        .join(index_keys, "list")
        .filter((col("crowd") == NO_CLUSTER) | (col("crowd") != col("host")))
        .select("list", "crowd", explode("salts").alias("salt"), "shard")
    )
    routes = (
        probe_keys.join(cluster_routes, ["list", "crowd", "salt"])
        .select("node", "shard")
        .distinct()
    )
    return _search(
        sharded_nodes,
        sharded_nodes.drop("shard"),
        materialize(routes),
        settings,
        larger_too=False,
    )


def _search(
    indexed: DataFrame,
    nodes: DataFrame,
    routes: DataFrame,
    settings: JoinSettings,
    larger_too: bool,
) -> DataFrame:
    """Probe the shards given by ``routes``, replicating heavily probed shards across tasks."""
    columns = "shard", "part", "node", "size", "copies", "lists.list", "lists.weight"
    num_parts = ceil(count("*") / settings.probes_per_task)
    probes = (
        with_group_aggregates(routes, "shard", "node", parts=num_parts)
        .withColumn("part", pmod(xxhash64("node"), col("parts")))
        .join(nodes, "node")
    )
    shards = indexed.join(
        routes.groupBy("shard").agg(num_parts.alias("parts")), "shard"
    ).withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    sides = (
        side.select(*(col(name).alias(name.split(".")[-1]) for name in columns))
        for side in (shards, probes)
    )
    shards, probes = (side.groupBy("shard", "part") for side in sides)
    return shards.cogroup(probes).applyInArrow(
        lambda shard, shard_probes: _search_shard(
            shard, shard_probes, settings.percent, larger_too
        ),
        "left long, right long, links long",
    )


def _search_shard(
    shard: pa.Table, probes: pa.Table, percent: int, larger_too: bool
) -> pa.Table:
    """Return a spanning forest of matches, plus self-loops with each node's matched row count."""
    shard = shard.sort_by([("size", "ascending"), ("node", "ascending")])
    nodes, sizes, copies = (
        shard[name].to_numpy() for name in ("node", "size", "copies")
    )
    list_ids, offsets = arrays.from_list_array(shard["list"])
    index = InvertedIndex(list_ids.to_numpy(), offsets)
    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    edges = []

    list_ids, offsets = arrays.from_list_array(probes["list"])
    list_ids = list_ids.to_numpy()
    weights = arrays.from_list_array(probes["weight"])[0].to_numpy()
    probe_rows = zip(*(probes[name].to_pylist() for name in ("node", "size", "copies")))
    for (node, size, probe_copies), start, end in zip(probe_rows, offsets, offsets[1:]):
        min_overlap = -(-size * percent // 100)
        low, equal_start, equal_end, high = sizes.searchsorted(
            [min_overlap, size, size + 1, size * 100 // percent + 1]
        )
        candidates = range(
            low,
            (
                high
                if larger_too
                else equal_start + nodes[equal_start:equal_end].searchsorted(node)
            ),
        )
        if not candidates:
            continue
        matches, overlaps = index.search(
            list_ids[start:end], weights[start:end], min_overlap, candidates
        )
        matches = matches[
            100 * overlaps >= percent * (size + sizes[matches] - overlaps)
        ]
        if len(matches):
            matched_roots = np.unique(roots[matches])
            roots[np.isin(roots, matched_roots)] = matched_roots[0]
            edges += [(node, root, 0) for root in matched_roots] + [
                (node, node, copies[matches].sum())
            ]
            link_counts[matches] += probe_copies

    edges += [(nodes[i], nodes[i], link_counts[i]) for i in np.flatnonzero(link_counts)]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 3).T), ["left", "right", "links"]
    )
