"""Roll up totals over a parent-child hierarchy, which may be deep, wide or cyclic.

Pointer jumping doubles the levels covered per iteration, so depth d takes about log d iterations, each
on one row per node. The transitive closure, which is quadratic in the depth, is never materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.columns import union_by_name
from balancete.operators.joins import look_up
from balancete.operators.ordered import scan_groups
from balancete.operators.totals import sum_columns
from balancete.storage import IterationCheckpoints


def _pointer_jump(
    state: DataFrame, stride: int, total_cols: Sequence[str]
) -> DataFrame:
    """Run one pointer-jumping step, extending each node's coverage from `stride` levels to twice as many.

    `above` is the ancestor `stride` steps up, and `lowest` holds the smallest id on that path and the
    distance to it. A node `is_open` while it still receives totals from descendants.
    """
    descendant_totals = (
        state.filter(F.isnotnull("above"))
        .groupBy(F.col("above").alias("node"))
        .agg(
            F.struct(
                *sum_columns(*total_cols), (F.max("depth") + stride).alias("depth")
            ).alias("below")
        )
    )
    ancestors = state.select(
        F.col("node").alias("above"),
        F.col("above").alias("further"),
        F.col("lowest")
        .withField("steps", F.col("lowest.steps") + stride)
        .alias("lowest_further"),
    )
    # Nodes with no remaining ancestor join on their own id to avoid skew from null join keys.
    has_ancestor = F.col("has_above")
    keyed_state = state.withColumns(
        {"has_above": F.isnotnull("above"), "above": F.coalesce("above", "node")}
    )
    found_lower = F.coalesce(
        F.col("lowest_further.node") < F.col("lowest.node"), F.lit(False)
    )
    return (
        keyed_state.join(ancestors, "above", "left")
        .join(descendant_totals, "node", "left")
        .select(
            "node",
            "parent",
            "own",
            F.when(has_ancestor, F.col("further")).alias("above"),
            F.when(found_lower, F.col("lowest_further"))
            .otherwise(F.col("lowest"))
            .alias("lowest"),
            found_lower.alias("found_lower"),
            F.isnotnull("below").alias("is_open"),
            F.coalesce("below.depth", "depth").alias("depth"),
            *(
                (F.col(name) + F.zeroifnull(f"below.{name}")).alias(name)
                for name in total_cols
            ),
        )
    )


def _resolve_cycles(state: DataFrame, total_cols: Sequence[str]) -> DataFrame:
    """Recompute the results of the nodes still open, which lie on cycles and have overcounted their members.

    All nodes on a cycle share the same members: the cycle and its attached subtrees. A node's position is its
    distance to the cycle's smallest id, and a path from a member at a smaller position wraps around past that id.
    """
    cycle_nodes = state.filter("is_open")
    own_totals = cycle_nodes.select("node", "own.*", F.lit(0).alias("depth"), "lowest")
    subtree_totals = state.filter(~F.col("is_open") & F.isnotnull("above")).select(
        F.col("parent").alias("node"), *total_cols, (F.col("depth") + 1).alias("depth")
    )
    trees = (
        union_by_name([own_totals, subtree_totals])
        .groupBy("node")
        .agg(
            F.max("lowest.node").alias("circle"),
            F.max("lowest.steps").alias("position"),
            (F.max("depth") + F.max("lowest.steps")).alias("farthest"),
            F.struct(*sum_columns(*total_cols)).alias("tree"),
        )
        .filter(F.isnotnull("circle"))
    )
    cycles = (
        trees.select("circle", "farthest", "tree.*")
        .groupBy("circle")
        .agg(
            F.count("*").alias("length"),
            F.max("farthest").alias("farthest_of_all"),
            *sum_columns(*total_cols),
        )
    )
    depth = F.greatest(
        "farthest_of_all", F.col("farthest_past") + F.col("length")
    ) - F.col("position")
    with_running_max = scan_groups(
        trees, ["circle"], ["position"], highest_before={"farthest_past": "farthest"}
    )
    return look_up(with_running_max, cycles, ["circle"]).select(
        "node", depth.alias("depth"), *total_cols
    )


def _jump_until_converged(state: DataFrame, total_cols: Sequence[str]) -> DataFrame:
    """Repeat pointer jumping until no node is open, or the open nodes and their smallest ids stop changing."""
    checkpoints = IterationCheckpoints()
    stride = 1
    prev_open_count = None
    state = checkpoints.store(state)
    while True:
        state = checkpoints.store(_pointer_jump(state, stride, total_cols))
        open_count, updated_count = (
            state.filter("is_open").agg(F.count("*"), F.count_if("found_lower")).first()
        )
        finished = state.filter(~F.col("is_open")).select("node", "depth", *total_cols)
        if not open_count:
            return finished
        if open_count == prev_open_count and not updated_count:
            return finished.unionByName(_resolve_cycles(state, total_cols))
        stride, prev_open_count = stride * 2, open_count


def roll_up(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute each node's `members`, `depth` and summed measures from rows of `node`, `parent` and bigint measures.

    The members are the node and all its descendants, each counted once. `depth` is the maximum
    shortest-path distance from a member to the node. A node with an unknown parent is treated as a root.
    """
    total_cols = ["members", *measures]
    initial_cols = {
        "own": F.struct(*total_cols),
        "above": F.col("parent"),
        "lowest": F.struct("node", F.lit(0).cast("bigint").alias("steps")),
        "depth": F.lit(0).cast("bigint"),
        # Widen to avoid overflow: totals on a cycle double every iteration until they are discarded.
        **{name: F.col(name).cast("decimal(38,0)") for name in total_cols},
    }
    state = nodes.withColumn("members", F.lit(1)).withColumns(initial_cols)
    return _jump_until_converged(state, total_cols).withColumns(
        {name: F.col(name).cast("bigint") for name in total_cols}
    )
