"""Hierarchy traversal by pointer doubling, supporting any depth and cycles.

Each iteration doubles the jump distance, so the number of iterations is logarithmic in the depth
and each produces one row per node. The ancestor-descendant transitive closure is never built.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    explode,
    least,
    lit,
    struct,
    when,
)

from rostra.operators.joins import flag_present, lookup_join, union_all
from rostra.sources.scratch import materialize


@dataclass(frozen=True)
class AncestorJumpTable:
    """Each node's ancestors at distances 1, 2, 4, ..., with one DataFrame per stride.

    In each stride, ``above`` is the ancestor at that distance, or null if the path is shorter.
    ``last`` is the highest node before that ancestor, ``depth`` is the distance to ``last``, and
    ``lowest`` is the minimum node id on the path.
    """

    strides: list[DataFrame]

    def ends(self) -> DataFrame:
        """Return each node's root (``top``) and ``depth``, or the cycle (``loop``) it leads to.

        A cycle is identified by its minimum node id. ``in_loop`` distinguishes cycle members from
        their descendants outside the cycle.
        """
        last_stride = self.strides[-1]
        cycle_members = last_stride.select(col("above").alias("node")).distinct()
        cycle_ids = last_stride.select("node", "lowest").toDF("above", "loop")
        has_root = col("above").isNull()
        return lookup_join(
            flag_present(last_stride, cycle_members, "in_loop"), cycle_ids, ["above"]
        ).select(
            "node",
            when(has_root, col("last")).alias("top"),
            when(has_root, col("depth")).alias("depth"),
            "loop",
            "in_loop",
        )

    def sums_below(self, values: DataFrame) -> DataFrame:
        """Sum each column of ``values`` (one row per node) over each node and its descendants."""
        dtypes = {name: dtype for name, dtype in values.dtypes if name != "node"}
        sum_exprs = [
            F.sum(name).cast(dtype).alias(name) for name, dtype in dtypes.items()
        ]
        node_values = materialize(
            values.join(self.ends().select("node", "loop", "in_loop"), "node")
        )

        # A node's sum over k levels plus the sums of the nodes k levels below it covers 2k levels.
        sums = node_values.select(values.columns)
        for stride in self.strides[:-1]:
            target_node = explode(array("node", "above")).alias("node")
            sums = sums.join(stride.select("node", "above"), "node").select(
                target_node, *dtypes
            )
            sums = sums.dropna(subset=["node"]).groupBy("node").agg(*sum_exprs)

        # These sums double-count within a cycle, so cycle members get their component's total.
        cycle_members = node_values.filter("in_loop").select("node", "loop")
        component_totals = (
            node_values.dropna(subset=["loop"]).groupBy("loop").agg(*sum_exprs)
        )
        cycle_member_sums = lookup_join(cycle_members, component_totals, ["loop"]).drop(
            "loop"
        )
        return sums.join(cycle_members, "node", "left_anti").unionByName(
            cycle_member_sums
        )


def ascend(links: DataFrame) -> AncestorJumpTable:
    """Build the jump table for ``links`` (``node``, ``parent``).

    A node with a null or unknown parent is treated as a root.
    """
    flagged_links = flag_present(
        links, links.select(col("node").alias("parent")), "known"
    )
    first_stride = flagged_links.select(
        "node",
        when(col("known"), col("parent")).alias("above"),
        col("node").alias("last"),
        lit(0).cast("long").alias("depth"),
        col("node").alias("lowest"),
        lit(True).alias("lowered"),
    )
    strides = [materialize(first_stride)]
    prev_ancestor_count = None
    while True:
        active_nodes = strides[-1].dropna(subset=["above"])
        ancestor_count, min_changed = active_nodes.agg(
            count_distinct("above"), bool_or("lowered")
        ).first()
        # The set of ancestors shrinks with every doubling until only complete cycles remain.
        if not ancestor_count or (
            ancestor_count == prev_ancestor_count and not min_changed
        ):
            return AncestorJumpTable(strides)
        strides.append(materialize(_double_stride(strides[-1])))
        prev_ancestor_count = ancestor_count


def find_reachable_nodes(
    nodes: DataFrame, jump_tables: list[AncestorJumpTable]
) -> DataFrame:
    """Return ``nodes`` and every ``node`` reachable from them via any mix of ``jump_tables``.

    Each iteration follows all stride lengths at once, so the number of iterations needed for a
    chain is logarithmic in its length.
    """
    strides = union_all(
        stride for jump_table in jump_tables for stride in jump_table.strides
    )
    frontiers = [materialize(nodes.dropna().distinct())]
    while not frontiers[-1].isEmpty():
        ancestors = (
            strides.join(frontiers[-1], "node")
            .select(col("above").alias("node"))
            .dropna()
        )
        frontiers.append(
            materialize(
                ancestors.distinct().join(union_all(frontiers), "node", "left_anti")
            )
        )
    return union_all(frontiers)


def _double_stride(stride: DataFrame) -> DataFrame:
    next_hop = stride.select(col("node").alias("above"), struct("*").alias("up"))
    doubled = stride.join(next_hop, "above").select(
        "node",
        "up.above",
        "up.last",
        (col("depth") + 1 + col("up.depth")).alias("depth"),
        least("lowest", "up.lowest").alias("lowest"),
        (col("up.lowest") < col("lowest")).alias("lowered"),
    )
    return stride.filter(col("above").isNull()).unionByName(doubled)
