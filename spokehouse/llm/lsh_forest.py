"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) for finding near-duplicate candidates.

Each tree assigns a text an eight-digit label, one byte from each of eight MinHash values. Texts with
Jaccard similarity s match on a digit with probability at least s. A tree is stored as its leaves
sorted by label, so a trie node is a contiguous range of leaves with a common prefix, and a leaf's
longest common prefix with any other leaf is found at an adjacent leaf.
"""

import logging
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import Ragged
from spokehouse.operators.joins import LookupTable
from spokehouse.runtime import materialize_to_parquet

log = logging.getLogger(__name__)

MAX_DEPTH = 8
_DIGIT_BITS = 8
# How many digits shorter than the theoretical length prefixes may get if measured recall is too low.
_EXTRA_LEVELS = 2
_LEAF_SCHEMA = "node binary, tree int, label long, matched int, probe_depth int"


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest that finds pairs of at least `threshold` similarity with `target_recall`."""

    threshold: float = 0.8
    target_recall: float = 0.9999
    trees: int = 32

    def signatures(self, shingles: Ragged) -> pa.Array:
        """Compute one label per tree for each list of shingle hashes, or null for an empty list."""
        is_nonempty = shingles.lengths > 0
        starts = shingles.offsets[:-1][is_nonempty]
        values = (shingles.values >> 32).astype(np.uint32)
        n_hashes = self.trees * MAX_DEPTH
        multipliers = (
            np.random.default_rng(0).integers(0, 1 << 32, n_hashes + 1, np.uint32) | 1
        )
        minhashes = np.zeros((len(shingles), n_hashes), np.uint32)
        permuted = np.empty_like(values)
        for hash_index in range(n_hashes):
            np.multiply(values, multipliers[hash_index], out=permuted)
            minhashes[is_nonempty, hash_index] = np.minimum.reduceat(permuted, starts)
        digits = (minhashes * multipliers[-1] >> (32 - _DIGIT_BITS)).astype(np.uint8)
        offsets = np.arange(len(shingles) + 1, dtype=np.int32) * self.trees
        labels = digits.view(">i8").astype(np.int64).ravel()
        return pa.ListArray.from_arrays(offsets, labels, mask=pa.array(~is_nonempty))

    def leaders(self, signatures_df: DataFrame) -> DataFrame:
        """Return the sorted `leaders` of each `node` (with a `signature`) that has candidates.

        A leader is the smallest node in a prefix bucket. Two nodes form a candidate pair if they
        share a leader, which needs one row per node instead of one per pair.
        """
        leaves = materialize_to_parquet(
            self._sorted_tries(signatures_df).mapInArrow(self._descend, _LEAF_SCHEMA)
        )
        probe_counts = (
            leaves.filter(F.col("probe_depth").isNotNull())
            .groupBy("probe_depth")
            .count()
        )
        depth = self.ascend(dict(probe_counts.collect()))
        prefix = F.shiftrightunsigned("label", _DIGIT_BITS * (MAX_DEPTH - depth)).alias(
            "prefix"
        )
        matched_df = leaves.filter(F.col("matched") >= depth).select(
            "node", "tree", prefix
        )
        buckets = matched_df.groupBy("tree", "prefix").agg(
            F.min("node").alias("leader"), F.count("*").alias("leaves")
        )
        leader_lookup = LookupTable(buckets.filter(F.col("leaves") > 1).drop("leaves"))
        node_leaders = leader_lookup.join(
            matched_df, ["tree", "prefix"], spread_by=["node"]
        )
        return node_leaders.groupBy("node").agg(
            F.sort_array(F.collect_set("leader")).alias("leaders")
        )

    def ascend(self, probe_counts: Mapping[int, int]) -> int:
        """Return the longest prefix length that meets the target recall, or else the minimum depth.

        Both the theoretical recall for a pair at the threshold and the recall measured on the corpus
        must meet it. `probe_counts` counts similar pairs by their longest common prefix in any tree.
        """
        for depth in range(MAX_DEPTH, self._least_depth() - 1, -1):
            n_missed = sum(
                n_pairs
                for prefix_length, n_pairs in probe_counts.items()
                if prefix_length < depth
            )
            recall = min(
                self.expected_recall(depth),
                1 - n_missed / max(sum(probe_counts.values()), 1),
            )
            if recall >= self.target_recall:
                break
        log_level = logging.INFO if recall >= self.target_recall else logging.WARNING
        log.log(
            log_level, "prefixes of %d digits reach a recall of %.6f", depth, recall
        )
        return depth

    def expected_recall(self, depth: int) -> float:
        return 1 - (1 - self.threshold**depth) ** self.trees

    def _least_depth(self) -> int:
        depths = range(1, MAX_DEPTH + 1)
        theoretical_depth = sum(
            self.expected_recall(depth) >= self.target_recall for depth in depths
        )
        return max(theoretical_depth - _EXTRA_LEVELS, 1)

    def _sorted_tries(self, signatures_df: DataFrame) -> DataFrame:
        """Sort leaves by tree and label. The range key includes `node` to avoid skew on hot labels."""
        labels = F.posexplode("signature").alias("tree", "label")
        leaves = signatures_df.select("node", "signature", labels)
        pruned_df = leaves.withColumn(
            "signature", F.when(F.col("tree") == 0, F.col("signature"))
        )
        partitioned_df = pruned_df.repartitionByRange("tree", "label", "node")
        return partitioned_df.sortWithinPartitions("tree", "label")

    def _descend(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each leaf's longest `matched` prefix, and drop leaves below the minimum depth.

        The first and last leaf have a neighbor outside the batch, so they count as fully matched.
        """
        for batch in batches:
            trees = batch["tree"].to_numpy()
            labels = batch["label"].to_numpy()
            prefix_lengths = np.where(
                trees[1:] == trees[:-1],
                _common_prefix_lengths(labels[1:], labels[:-1]),
                0,
            )
            padded = np.concatenate([[MAX_DEPTH], prefix_lengths, [MAX_DEPTH]])
            match_depths = np.maximum(padded[1:], padded[:-1]).astype(np.int32)
            leaves = batch.select(["node", "tree", "label"]).append_column(
                "matched", match_depths
            )
            output_batch = leaves.append_column(
                "probe_depth", self._probe(batch["signature"])
            )
            yield output_batch.filter(match_depths >= self._least_depth())

    def _probe(self, signatures: pa.ListArray) -> pa.Array:
        """For similar neighbors in the first tree, return their longest common prefix in the others."""
        labels = signatures.flatten().to_numpy().reshape(-1, self.trees)[:, 1:]
        depths = np.full(len(signatures), -1, np.int32)
        if labels[1:].size:
            similarity = ((labels[1:] ^ labels[:-1]).view(np.uint8) == 0).mean(axis=1)
            max_prefix_lengths = _common_prefix_lengths(labels[1:], labels[:-1]).max(
                axis=1
            )
            depths[1 : len(labels)] = np.where(
                similarity >= self.threshold, max_prefix_lengths, -1
            )
        return pa.array(depths, mask=depths < 0)


def _common_prefix_lengths(labels: np.ndarray, other_labels: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of labels."""
    place_values = np.uint64(1) << np.arange(0, 64, _DIGIT_BITS, dtype=np.uint64)
    return MAX_DEPTH - np.searchsorted(
        place_values, (labels ^ other_labels).view(np.uint64), "right"
    )
