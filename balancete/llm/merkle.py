"""Merkle manifests: a single root hash for a corpus, with an inclusion proof for each document.

Each source has a tree whose leaves are its documents ordered by id, and the roots of those trees are the leaves of
the top-level tree. Each group of `arity` consecutive nodes is hashed into a parent, the SHA-256 of their concatenated
hex digests, until one node remains. The last group of a level may be smaller, down to a single node.

Proofs are built as incremental witnesses. Leaves are numbered and partitioned into aligned blocks, each a subtree, and
a task appends a block's leaves one at a time. The block roots are processed recursively in the same way until one
remains. A top-down pass then extends each block's witnesses with the witness of its root. Only digests are shuffled,
never texts or per-document proofs, and no task holds more than one block of any source.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions.columns import ColumnLike, as_column, union_by_name
from balancete.llm.arrays import lengths_to_bounds, to_lists
from balancete.llm.frames import estimate_num_partitions
from balancete.llm.text import as_objects
from balancete.operators.joins import look_up
from balancete.storage import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_TYPE = "array<struct<left: string, right: string>>"
NODE_COLUMNS = ["tree", "position", "size", "digest"]
NODES_PER_TASK = 2**19
PROOFS_PER_BATCH = 2**10


def leaf_hash(*fields: ColumnLike) -> Column:
    """Return the hex SHA-256 of the concatenated fields, each encoded as `<UTF-8 byte length>:<text>`, or `-` if null."""
    texts = [as_column(field).cast("string") for field in fields]
    length_prefixed = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    ]
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    )


class WitnessForest:
    """Append-only Merkle trees, built one at a time, with incremental witnesses for their leaves.

    A complete subtree is open until it has a parent. Its partial witness starts with its left siblings, and is extended
    on the right as later siblings are completed. All leaves of the subtree share this proof step.
    """

    def __init__(self, arity: int):
        self._arity, self._open = arity, []
        self._digests = []
        self._left = []
        self._right = []
        self._parents = []

    def append(self, digest: str, level: int = 0) -> int:
        """Append a complete subtree of height `level` to the current tree and return its node id."""
        if level == len(self._open):
            self._open.append([])
        node_id = len(self._digests)
        siblings = self._open[level]
        self._digests.append(digest)
        self._left.append("".join([self._digests[sibling] for sibling in siblings]))
        self._right.append("")
        self._parents.append(node_id)
        for sibling in siblings:
            self._right[sibling] += digest
        siblings.append(node_id)
        if len(siblings) == self._arity:
            self._join(level)
        return node_id

    def _join(self, level: int) -> None:
        children, self._open[level] = self._open[level], []
        digests = "".join([self._digests[child] for child in children])
        parent = self.append(sha256(digests.encode()).hexdigest(), level + 1)
        for child in children:
            self._parents[child] = parent

    def close(self, height: int) -> str:
        """Finalize the current tree by hashing its incomplete sibling groups up to `height`, and return the root digest."""
        for level in range(height):
            if self._open[level]:
                self._join(level)
        (root,), self._open = self._open[height], []
        return self._digests[root]

    def proofs(self, leaf_ids: np.ndarray) -> Iterator[pa.Array]:
        """Yield inclusion proofs for leaves of closed trees, in batches of PROOFS_PER_BATCH."""
        steps = pa.StructArray.from_arrays([self._left, self._right], ["left", "right"])
        parents = np.array(self._parents)
        for start in range(0, len(leaf_ids), PROOFS_PER_BATCH):
            levels = [leaf_ids[start : start + PROOFS_PER_BATCH]]
            while (parents[levels[-1]] != levels[-1]).any():
                levels.append(parents[levels[-1]])
            paths = np.column_stack(levels)
            has_parent = parents[paths] != paths
            yield to_lists(
                steps.take(paths[has_parent]), lengths_to_bounds(has_parent.sum(axis=1))
            )


def _rebatch_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that every batch ends on a block boundary."""
    buffered = []
    for batch in batches:
        block_ends = np.flatnonzero(batch["ends_block"].to_numpy(zero_copy_only=False))
        if len(block_ends):
            yield pa.Table.from_batches(
                [*buffered, batch[: block_ends[-1] + 1]]
            ).combine_chunks().to_batches()[0]
            buffered, batch = [], batch[block_ends[-1] + 1 :]
        buffered.append(batch)


def _assign_node_positions(nodes: DataFrame, *order_by: str) -> tuple[DataFrame, int]:
    """Add each node's `position` within its `tree` and the tree's `size`. Also return the total node count.

    Range partitioning spreads a large tree, or many duplicate nodes, across tasks to avoid skew.
    """
    nodes = materialize(nodes.withColumn("number", F.monotonically_increasing_id()))
    count = nodes.count()
    keys = ["tree", *order_by, "number"]
    sorted_df = nodes.repartitionByRange(
        estimate_num_partitions(nodes, count, NODES_PER_TASK), *keys
    ).sortWithinPartitions(*keys)
    index_cols = {
        "range": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(index_cols))
    tree_window = Window.partitionBy("tree")
    stats_df = indexed_df.groupBy("tree", "range").agg(
        F.count("*").alias("count"), F.min("number").alias("first")
    )
    offset = (
        F.sum("count").over(tree_window.orderBy("range"))
        - F.col("count")
        - F.col("first")
    )
    offsets_df = stats_df.select(
        "tree",
        "range",
        offset.alias("shift"),
        F.sum("count").over(tree_window).alias("size"),
    )
    joined_df = look_up(indexed_df, materialize(offsets_df), ["tree", "range"])
    return (
        joined_df.selectExpr(
            "tree", "number + shift AS position", "size", "digest", "item"
        ),
        count,
    )


@dataclass(frozen=True)
class _SubtreeBlocks:
    """Splits a tree into blocks of `arity ** height` consecutive nodes, aligned at 0 so that each is a subtree."""

    arity: int
    height: int

    @property
    def nodes(self) -> int:
        return self.arity**self.height

    def _in_order(self, nodes: DataFrame, count: int, *headers: DataFrame) -> DataFrame:
        """Partition nodes by block and sort them, header row first. Headers are block roots returned by `witnessed`."""
        next_position = F.col("position") + 1
        ends_block = (next_position == F.col("size")) | (
            next_position % self.nodes == 0
        )
        dfs = [
            nodes.withColumns(
                {
                    "block": F.expr(f"position div {self.nodes}"),
                    "ends_block": ends_block,
                }
            ),
            *(
                roots.selectExpr(
                    "tree", "position AS block", "false AS ends_block", "above"
                )
                for roots in headers
            ),
        ]
        partitioned_df = union_by_name(dfs).repartition(
            estimate_num_partitions(nodes, count, NODES_PER_TASK), "tree", "block"
        )
        return partitioned_df.sortWithinPartitions(
            "tree", "block", F.asc_nulls_first("position")
        )

    def _append(
        self, nodes: pa.RecordBatch
    ) -> tuple[WitnessForest, np.ndarray, list[str]]:
        """Build a forest from whole blocks. Return the forest, each node's id in it, and each block's root digest."""
        forest = WitnessForest(self.arity)
        node_ids = []
        roots = []
        digests = as_objects(nodes["digest"])
        stops = np.flatnonzero(nodes["ends_block"].to_numpy(zero_copy_only=False)) + 1
        for (start, stop), size in zip(
            pairwise([0, *stops]), nodes["size"].to_numpy()[stops - 1].tolist()
        ):
            node_ids += map(forest.append, digests[start:stop])
            roots.append(
                forest.close(
                    sum(self.arity**level < size for level in range(self.height))
                )
            )
        return forest, np.array(node_ids), roots

    def _roots(self, nodes: DataFrame, count: int) -> DataFrame:
        """Return each block's root as a node of the same tree."""

        def compute_roots(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _rebatch_by_block(batches):
                last_nodes, (*_, digests) = batch.filter(
                    batch["ends_block"]
                ), self._append(batch)
                sizes = -(-last_nodes["size"].to_numpy() // self.nodes)
                yield pa.record_batch(
                    [last_nodes["tree"], last_nodes["block"], sizes, digests],
                    NODE_COLUMNS,
                )

        projected_df = nodes.select(NODE_COLUMNS)
        return materialize(
            self._in_order(projected_df, count).mapInArrow(
                compute_roots, projected_df.schema
            )
        )

    def witnessed(
        self,
        nodes: DataFrame,
        count: int,
        add_root_proofs: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Add an `above` struct with each node's `proof` up to the top-level root and the `roots` along that path.

        `count` is an upper bound on the number of nodes. `add_root_proofs` adds the same struct to their trees' roots.
        """
        roots = self._roots(nodes, count)
        n_roots, max_size = roots.agg(F.count("*"), F.max("size")).first()
        roots = (
            self.witnessed(roots, n_roots, add_root_proofs)
            if n_roots and max_size > 1
            else add_root_proofs(roots)
        )
        input_cols = nodes.columns

        def attach_proofs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _rebatch_by_block(batches):
                is_node = batch["position"].is_valid().to_numpy(zero_copy_only=False)
                node_rows = batch.filter(is_node)
                header_indices = np.flatnonzero(~is_node)[
                    np.cumsum(~is_node)[is_node] - 1
                ]
                forest, node_ids, _ = self._append(node_rows)
                for start, proofs in zip(
                    range(0, len(node_rows), PROOFS_PER_BATCH), forest.proofs(node_ids)
                ):
                    chunk = slice(start, start + len(proofs))
                    columns = [
                        *node_rows[chunk].select(input_cols).columns,
                        proofs,
                        batch["above"].take(header_indices[chunk]),
                    ]
                    yield pa.record_batch(columns, [*input_cols, "proof", "above"])

        sorted_df = self._in_order(nodes, count, roots)
        schema = sorted_df.select(
            *input_cols, F.lit(None).cast(PROOF_TYPE).alias("proof"), "above"
        ).schema
        proof_struct = F.struct(
            F.concat("proof", "above.proof").alias("proof"), "above.roots"
        )
        return sorted_df.mapInArrow(attach_proofs, schema).select(
            *input_cols, proof_struct.alias("above")
        )


def build_manifest(
    docs: DataFrame,
    *,
    fields: Sequence[str] = LEAF_FIELDS,
    source: str = "source",
    keep: Sequence[str] = (),
    arity: int = 3,
    block_leaves: int = 2**10,
) -> DataFrame:
    """Return one row per document with `doc_id`, `source`, the `keep` columns, and an inclusion proof for its `fields`.

    The added columns are `leaf` (see `leaf_hash`), its `position` among the source's leaves, the source's `subroot`,
    the `root`, and `proof`, which holds the concatenated `left` and `right` sibling digests for each level.

    Sources are ordered by their UTF-8 bytes. Null sources and ids sort first, and ties on id are broken by leaf hash.
    Duplicate rows each get a leaf. A single leaf is its own subroot, and a single subroot is the root. Null and empty
    values hash differently, and texts of any length are hashed before any shuffle. Other columns are ignored, and empty
    input produces an empty manifest. `block_leaves` caps a tree's nodes held by a task and does not affect the result.
    """
    if not 2 <= arity <= block_leaves:
        raise ValueError("The arity must be at least 2, and at most block_leaves.")
    blocks = _SubtreeBlocks(arity, int(math.log(block_leaves + 0.5, arity)))

    def add_empty_proof(root: DataFrame) -> DataFrame:
        proof_struct = F.struct(
            F.array().cast(PROOF_TYPE).alias("proof"), F.array("digest").alias("roots")
        )
        return root.withColumn("above", proof_struct)

    def add_subroot_proofs(subroots: DataFrame) -> DataFrame:
        top_leaves = subroots.selectExpr("0 AS tree", "digest", "tree AS item")
        top_df = blocks.witnessed(
            *_assign_node_positions(top_leaves, "item"), add_empty_proof
        )
        proof_struct = F.struct(
            "above.proof",
            F.array_prepend("above.roots", F.col("digest")).alias("roots"),
        )
        return top_df.select(
            F.col("item").alias("tree"),
            F.lit(0).cast("long").alias("position"),
            proof_struct.alias("above"),
        )

    # Wrap the source in a struct to make it a null-safe join key.
    leaves = docs.select(
        F.struct(source).alias("tree"),
        leaf_hash(*fields).alias("digest"),
        F.struct("doc_id", *keep).alias("item"),
    )
    proofs_df = blocks.witnessed(
        *_assign_node_positions(leaves, "item.doc_id", "digest"), add_subroot_proofs
    )
    output_exprs = {
        "leaf": "digest",
        "position": "position",
        "subroot": "above.roots[0]",
        "root": "above.roots[1]",
        "proof": "above.proof",
    }
    passthrough_cols = [
        F.col("item")[name].alias(name)
        for name in keep
        if name.lower() not in output_exprs
    ]
    return proofs_df.select(
        "item.doc_id",
        "tree.*",
        *passthrough_cols,
        *(F.expr(expr).alias(name) for name, expr in output_exprs.items()),
    )


def verify_proofs(manifest: DataFrame, leaf: ColumnLike = "leaf") -> DataFrame:
    """Add `folded_root`, the root recomputed from `leaf` and `proof`, and `verified`, which is true if it equals `root`.

    To verify a copy of a corpus, join its `leaf_hash` to the manifest. Rows with a null leaf or proof fail verification.
    """
    computed_root = F.aggregate(
        "proof",
        leaf,
        lambda acc, step: F.sha2(F.concat(step.left, acc, step.right), 256),
    )
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    return manifest.withColumn("folded_root", computed_root).withColumn(
        "verified", verified
    )


def proof_digest(proof: ColumnLike = "proof") -> Column:
    """Return the hex SHA-256 of all sibling digests in a proof, concatenated level by level from left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step.left, step.right)), ""
        ),
        256,
    )
