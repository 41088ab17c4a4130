"""Cluster and deduplicate documents by the Jaccard similarity of their word n-grams.

Exact duplicates are first collapsed into one node. An LSH forest then generates candidate groups,
and each group is verified exactly, in tiles of bounded size. A tile emits a link count and a single
connectivity-preserving edge per node, so the full set of pairs is never materialized.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from spokehouse.llm.batches import (
    Ragged,
    as_list,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    rolling_hashes,
    split_words,
    sanitize_text,
    with_text_metrics,
)
from spokehouse.llm.columns import text_digest
from spokehouse.llm.lsh_forest import LSHForest
from spokehouse.network.identity import connected_components
from spokehouse.operators.joins import LookupTable, unique_column_name
from spokehouse.runtime import materialize_to_parquet

SHINGLE_WORDS = 5
# A tile compares two blocks of a group. These are approximate per-block text and byte limits.
BLOCK_TEXTS = 400
_BLOCK_BYTES = 2 << 20
_COLUMN_BATCH_SIZE = 4096
_EDGE_SCHEMA = "node binary, root binary, links long"


def with_duplicate_clusters(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    shingle_words: int = SHINGLE_WORDS,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Add `n_links` and `class_id` to a DataFrame with `doc_id` and `text` columns.

    Two rows are linked if the Jaccard similarity of their sets of lowercased word n-grams is at
    least the forest's threshold. A text shorter than `shingle_words` is one n-gram. `n_links` counts
    the other rows linked to this one, and `class_id` is the minimum id in its connected component.

    Null and blank texts have no links. Duplicate rows are linked to each other, and rows with a
    null or shared id are distinguished by text; a cluster with only null ids has a null `class_id`.
    Existing columns with the same names are overwritten.
    """
    cluster_col = unique_column_name("found", docs)
    clustered = _with_cluster(docs, cluster_col, forest, shingle_words, block_texts)
    output_cols = {
        "class_id": F.coalesce(f"{cluster_col}.keeper.doc_id", "doc_id"),
        "n_links": F.coalesce(f"{cluster_col}.links", F.lit(0)),
    }
    return clustered.withColumns(output_cols).drop(cluster_col)


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row per `with_duplicate_clusters` cluster, preserving the input columns.

    The row with the minimum id is kept. Ties are broken by text digest, then by the row as JSON.
    """
    packed = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    clustered = _with_cluster(packed, "found", forest, shingle_words, BLOCK_TEXTS)
    canonical = F.col("found.keeper")
    is_canonical = F.col("doc_id").eqNullSafe(canonical.doc_id) & (
        text_digest(F.col("text")) == canonical.node
    )
    deduplicated = (
        clustered.filter(is_canonical)
        .groupBy(canonical.node)
        .agg(F.min_by("row", F.to_json("row")))
    )
    singletons = clustered.filter(F.col("found").isNull()).select("row")
    return singletons.union(deduplicated.toDF("node", "row").select("row")).select(
        "row.*"
    )


def shingle_hashes(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the 64-bit hashes of each text's word n-grams, including duplicates."""
    unique_words, words = split_words(texts)
    word_bytes = as_list(pc.utf8_lower(unique_words).cast(pa.binary()))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text so that one with too few words still produces a single n-gram.
    starts = words.offsets + np.arange(len(words) + 1) * (shingle_words - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.lengths)] = word_hashes[words.values]
    counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    ngram_hashes = rolling_hashes(padded, shingle_words)
    return Ragged(
        ngram_hashes[concat_ranges(starts[:-1], counts)], lengths_to_offsets(counts)
    )


def _with_cluster(
    docs: DataFrame,
    output_col: str,
    forest: LSHForest,
    shingle_words: int,
    block_texts: int,
) -> DataFrame:
    """Add a struct of the link count (`links`) and canonical row (`keeper`), or null if unlinked."""

    def compute_signatures(texts: pa.Array) -> list[pa.Array]:
        return [forest.signatures(shingle_hashes(texts, shingle_words))]

    texts = docs.select("doc_id", "text", text_digest(F.col("text")).alias("node"))
    nodes = materialize_to_parquet(
        with_text_metrics(texts, compute_signatures, "signature array<long>")
        .filter(F.col("signature").isNotNull())
        .groupBy("node", F.octet_length("text").alias("bytes"), "signature")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    node_metadata = nodes.drop("signature")
    tiles = _build_tiles(
        texts, node_metadata.join(forest.leaders(nodes), "node"), block_texts
    )
    verify = partial(_verify_tiles, forest.threshold, shingle_words)
    clusters = _build_clusters(
        node_metadata, materialize_to_parquet(tiles.mapInArrow(verify, _EDGE_SCHEMA))
    )
    cluster_lookup = LookupTable(
        clusters.select("node", F.struct("keeper", "links").alias(output_col))
    )
    return cluster_lookup.join(
        docs, {"node": text_digest(F.col("text"))}, "left", spread_by=["doc_id"]
    )


def _build_tiles(
    texts: DataFrame, candidates: DataFrame, block_texts: int
) -> DataFrame:
    """Split each leader's group into blocks and collect the `members` of each tile (block pair).

    Two nodes are verified only under their smallest common leader. A group whose members all share
    the same smaller leader can therefore be skipped, which prunes most near-duplicate groups.
    """
    join_key = F.struct("node", "doc_id")
    candidate_lookup = LookupTable(
        candidates.select(join_key.alias("copy"), "bytes", "copies", "leaders")
    )
    leader = F.explode("leaders").alias("leader")
    min_leader = F.get("leaders", 0)
    num_blocks = F.ceil(
        F.greatest(F.count("*") / block_texts, F.sum("bytes") / _BLOCK_BYTES)
    )
    needs_verification = (F.min(min_leader) != F.max(min_leader)) | (
        F.min(min_leader) == F.col("leader")
    )
    group_lookup = LookupTable(
        candidate_lookup.table.select("*", leader)
        .groupBy("leader")
        .agg(
            F.least(num_blocks, F.count("*")).alias("blocks"),
            needs_verification.alias("is_needed"),
        )
        .filter("is_needed")
    )

    members = (
        candidate_lookup.join(texts, {"copy": join_key})
        .dropDuplicates(["node"])
        .select("*", leader)
    )
    smaller_leaders = F.transform(
        F.filter("leaders", lambda x: x < F.col("leader")), F.hex
    )
    text = sanitize_text().alias("text")
    member = F.struct("node", "block", "copies", smaller_leaders.alias("earlier"), text)
    return (
        group_lookup.join(members, ["leader"], spread_by=["node"])
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("leader", F.least("block", "other"), F.greatest("block", "other"))
        .agg(
            F.bool_and(F.col("block") == F.col("other")).alias("is_one_block"),
            F.sort_array(F.collect_list(member)).alias("members"),
        )
        .select("is_one_block", "members")
    )


def _build_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the `links` count and canonical row (`keeper`) of each node with duplicates or links."""
    components = connected_components(edges.select("node", "root"))
    linked_nodes = (
        edges.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    members = materialize_to_parquet(
        nodes.join(linked_nodes, "node", "left")
        .withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .filter(F.col("links") > 0)
        .select(
            "node",
            "doc_id",
            "links",
            F.coalesce("component", "node").alias("component"),
        )
    )
    canonical = F.min(
        F.struct(F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "node")
    )
    return members.join(
        members.groupBy("component").agg(canonical.alias("keeper")), "component"
    )


def _verify_tiles(
    threshold: float, shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(batch["members"], batch["is_one_block"].to_pylist(), strict=True)
        yield pa.concat_batches(
            [
                _verify_tile(members.values, is_one_block, threshold, shingle_words)
                for members, is_one_block in tiles
            ]
        )
    release_memory()


def _verify_tile(
    members: pa.StructArray, is_one_block: bool, threshold: float, shingle_words: int
) -> pa.RecordBatch:
    """Return the linked row count and component `root` of each linked member within this tile."""
    intersections = _intersection_sizes(
        shingle_hashes(members.field("text"), shingle_words)
    )
    sizes = intersections.diagonal()
    is_linked = intersections / (sizes[:, None] + sizes - intersections) >= threshold
    np.fill_diagonal(is_linked, False)

    smaller_leaders = members.field("earlier")
    block_ids = members.field("block").to_numpy()
    leader_ids = smaller_leaders.flatten().dictionary_encode().indices.to_numpy()
    if len(leader_ids):
        lengths = pc.list_value_length(smaller_leaders).to_numpy()
        is_linked &= (
            _intersection_sizes(Ragged(leader_ids, lengths_to_offsets(lengths))) == 0
        )
    if not is_one_block:
        is_linked &= block_ids[:, None] != block_ids

    link_counts = is_linked @ members.field("copies").to_numpy()
    nodes = members.field("node")
    edges = pa.record_batch(
        {
            "node": nodes,
            "root": nodes.take(_find_component_roots(is_linked)),
            "links": link_counts,
        }
    )
    return edges.filter(link_counts > 0)


def _intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute pairwise set intersection sizes. Only shared values get an incidence matrix column."""
    num_sets = len(sets)
    keys = np.sort(
        np.unique(sets.values, return_inverse=True)[1] * num_sets + sets.owners
    )
    values, set_ids = np.divmod(keys[np.diff(keys, prepend=-1) > 0], num_sets)
    sizes = np.bincount(set_ids, minlength=num_sets)
    is_shared = np.bincount(values) > 1
    columns = (np.cumsum(is_shared) - 1)[values[is_shared[values]]]
    rows = set_ids[is_shared[values]]

    intersections = np.zeros((num_sets, num_sets))
    num_columns = int(is_shared.sum())
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (num_sets, min(num_columns - start, _COLUMN_BATCH_SIZE)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Find the lowest index in each node's connected component using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(roots)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
