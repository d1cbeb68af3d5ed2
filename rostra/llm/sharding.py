"""Balanced sharding that co-locates linked documents using balanced label propagation.

Linked documents start with an even, random shard assignment. Each iteration uses a join to count
every document's neighbours per shard and proposes a move if another shard holds more of them than
the current one. Quotas accept the highest-gain moves while keeping shard sizes within bounds (after
Ugander and Backstrom, 2013). Unlinked documents can go anywhere, so they are assigned last to
balance the shards. All document and link processing uses native Spark operators; only aggregates
per shard pair are collected to the driver.
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    crc32,
    from_json,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from rostra.llm.frames import (
    configure_session,
    select_id_and_text,
    deduplicate_by_id,
    materialize_and_free_shuffle,
)
from rostra.operators.joins import lookup_join, union_all, with_group_totals
from rostra.operators.ordering import add_running_aggregate, add_group_row_number

# Per-document storage overhead in a shard, in addition to the text.
RECORD_BYTES = 8

# Moves are ranked by gain, capped at _TOP_GAIN. On ties, joining a small group ranks above joining
# a large one, which could exhaust the shard's capacity. Remaining ties are hashed into _LOTS
# buckets so that a quota can accept a subset of otherwise equal moves.
_TOP_GAIN, _LOTS = 4, 8

Move = tuple[int, int, int]


@dataclass(frozen=True)
class BalancedShards:
    """Partitions documents into ``shards``; no move grows one more than ``slack`` above the mean.

    Propagation stops when no edge is cut, after three iterations without reducing the cut, or after
    ``max_passes``; the best assignment is kept. Ties are broken by hashing with ``seed``, so results
    are deterministic. A linked group larger than a shard fills one and overflows into others.
    """

    shards: int
    slack: float = 0.02
    max_passes: int = 12
    seed: int = 0

    def of_documents(
        self,
        docs: DataFrame,
        links: DataFrame | None = None,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return each document's id, ``size`` in bytes, ``text_crc32``, ``shard`` and ``slot``.

        If ``links`` (``src``, ``dst``) is omitted, each document is linked to the lowest id with
        identical text. Null text is treated as empty. Rows with a null id are dropped, rows are
        deduplicated by id, and other columns are ignored.
        """
        text = coalesce("text", lit(""))
        size = (octet_length(text).cast("long") + RECORD_BYTES).alias("size")
        digests = crc32(text).alias("text_crc32"), xxhash64(text).alias("hash")
        unique_docs = deduplicate_by_id(
            select_id_and_text(docs, id_col, text_col), "id", "text"
        )
        nodes = materialize_and_free_shuffle(unique_docs.select("id", size, *digests))
        if links is None:
            min_id = F.min("id").alias("dst")
            exact_matches = with_group_totals(
                nodes, ["size", "text_crc32", "hash"], min_id
            )
            links = exact_matches.withColumnRenamed("id", "src")
        return self.assign(nodes.drop("hash"), links).withColumnRenamed("id", id_col)

    def assign(self, nodes: DataFrame, links: DataFrame) -> DataFrame:
        """Add ``shard`` and ``slot`` columns to nodes that have a unique ``id`` and a ``size``.

        ``slot`` is the zero-based position within the shard, ordered by id. Links are undirected
        and deduplicated; links with an unknown or null endpoint are ignored.
        """
        configure_session(nodes.sparkSession)
        edges = links.select("src", "dst").filter(col("src") != col("dst"))
        edges = materialize_and_free_shuffle(
            edges.union(edges.select("dst", "src")).distinct()
        )
        degrees = edges.groupBy(col("src").alias("id")).agg(
            F.count("*").alias("degree")
        )
        total_size, avg_size = nodes.agg(F.sum("size"), avg("size")).first()
        # Assign small documents last, since they fill the remaining capacity most precisely.
        kind = when(col("degree") > 0, "linked").when(col("size") > avg_size, "large")
        classified = lookup_join(nodes, degrees, ["id"]).withColumn(
            "kind", kind.otherwise("small")
        )
        random_order = [xxhash64("id", lit(self.seed)), "id"]
        cumulative = materialize_and_free_shuffle(
            add_running_aggregate(
                classified, ["kind"], random_order, "upto", F.sum, col("size")
            )
        )
        size_by_kind = defaultdict(
            int, cumulative.groupBy("kind").sum("size").collect()
        )

        def assign_shards(kind_name: str, loads: list[int]) -> DataFrame:
            midpoint = col("upto") - col("size") / 2
            shard = _bucketize(
                midpoint, _compute_water_filling_splits(loads, size_by_kind[kind_name])
            )
            return cumulative.filter(col("kind") == kind_name).withColumn(
                "shard", shard
            )

        mean_load = (total_size or 0) / self.shards
        min_load = (
            (1 - self.slack) * mean_load - size_by_kind["large"] - size_by_kind["small"]
        )
        linked = assign_shards("linked", [0] * self.shards)
        labels = self._propagate(linked, edges, min_load, (1 + self.slack) * mean_load)
        large = assign_shards("large", self._loads(labels))
        small = assign_shards("small", self._loads(union_all([labels, large])))
        reassigned = linked.drop("shard").join(labels.select("id", "shard"), "id")
        assignments = union_all([reassigned, large, small]).select(
            *nodes.columns, "shard"
        )
        numbered = add_group_row_number(assignments, ["shard"], ["id"], "slot")
        return numbered.withColumn("slot", col("slot") - 1)

    def _propagate(
        self, labels: DataFrame, edges: DataFrame, min_load: float, max_load: float
    ) -> DataFrame:
        labels = best_labels = labels.select("id", "size", "degree", "shard")
        best_cut, best_iteration = float("inf"), 0
        for iteration in range(self.max_passes + 1):
            proposals = materialize_and_free_shuffle(
                self._wishes(labels, edges, iteration, crowd_bytes=max_load / 4)
            )
            totals = (
                proposals.groupBy("priority", "shard", "target")
                .sum("size", "cut")
                .collect()
            )
            if (cut := sum(row[-1] for row in totals)) < best_cut:
                best_labels = proposals.select("id", "size", "shard")
                best_cut = cut
                best_iteration = iteration
            if not cut or iteration - best_iteration == 3:
                break

            loads = [0] * self.shards
            for _, shard, _, size, _ in totals:
                loads[shard] += size
            move_bytes = {
                tuple(row[:3]): row[3] for row in totals if row.target is not None
            }
            thresholds = from_json(
                lit(
                    str(
                        _compute_rejection_thresholds(
                            move_bytes, loads, min_load, max_load
                        )
                    )
                ),
                "array<int>",
            )
            is_accepted = (
                col("priority") > thresholds[col("shard") * self.shards + col("target")]
            )
            shard = when(is_accepted, col("target")).otherwise(col("shard"))
            labels = proposals.select("id", "size", "degree", shard.alias("shard"))
        return best_labels

    def _wishes(
        self, labels: DataFrame, edges: DataFrame, iteration: int, crowd_bytes: float
    ) -> DataFrame:
        """Return each node's ``cut`` edge count and its proposed ``target`` and ``priority``."""
        # Alternate between following smaller and larger ids, or two neighbours would just swap shards.
        is_leader = (col("src") < col("dst")) == (iteration % 2 == 0)
        is_small_group = col("degree") * col("size").cast("double") <= crowd_bytes
        votes = edges.join(labels.withColumnRenamed("id", "src"), "src").select(
            col("dst").alias("id"),
            "shard",
            is_leader.alias("leads"),
            is_small_group.alias("modest"),
        )
        votes_by_shard = (
            union_all([votes, labels])
            .groupBy("id", "shard")
            .agg(
                F.count("leads").alias("votes"),
                *(F.max(name).alias(name) for name in ("leads", "modest", "size")),
            )
        )
        is_current_shard = col("size").isNotNull()
        tiebreaker = xxhash64("id", lit(self.seed), lit(iteration))
        candidate = struct("votes", "modest", xxhash64(tiebreaker, "shard"), "shard")
        node_stats = votes_by_shard.groupBy("id").agg(
            F.max("size").alias("size"),
            F.sum("votes").alias("degree"),
            F.max(when(is_current_shard, col("shard"))).alias("shard"),
            F.max(when(is_current_shard, col("votes"))).alias("at_home"),
            F.sum(when(is_current_shard, 0).otherwise(col("votes"))).alias("cut"),
            F.max(when(col("leads"), candidate)).alias("best"),
        )
        gain = col("best.votes") - col("at_home")
        rank = 2 * least(gain, lit(_TOP_GAIN)) + col("best.modest").cast("int")
        priority = rank * _LOTS + pmod(tiebreaker, _LOTS)
        return node_stats.dropna(subset="shard").select(
            "id",
            "size",
            "degree",
            "shard",
            "cut",
            when(gain > 0, col("best.shard")).alias("target"),
            when(gain > 0, priority).alias("priority"),
        )

    def _loads(self, assignments: DataFrame) -> list[int]:
        size_by_shard = dict(assignments.groupBy("shard").sum("size").collect())
        return [size_by_shard.get(shard, 0) for shard in range(self.shards)]


def _compute_rejection_thresholds(
    move_bytes: dict[Move, int], loads: list[int], min_load: float, max_load: float
) -> list[int]:
    """Return the highest rejected priority for each (source, target) shard pair.

    ``move_bytes`` maps (priority, source, target) to the bytes requested. All moves start out
    accepted. Any shard that would end up further out of bounds then rejects its lowest-priority
    moves, until no such shard remains.
    """
    num_shards = len(loads)
    accepted = set(move_bytes)
    new_loads = list(loads)
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    for move in sorted(move_bytes, reverse=True):
        _, source, target = move
        outgoing[source].append(move)
        incoming[target].append(move)
        new_loads[source] -= move_bytes[move]
        new_loads[target] += move_bytes[move]

    thresholds = [0] * num_shards**2
    pending_shards = list(range(num_shards))
    while pending_shards:
        shard = pending_shards.pop()
        is_overloaded = new_loads[shard] > max(max_load, loads[shard])
        if is_overloaded or new_loads[shard] < min(min_load, loads[shard]):
            priority, source, target = move = (incoming if is_overloaded else outgoing)[
                shard
            ].pop()
            pending_shards += [source, target]
            if move in accepted:
                accepted.remove(move)
                new_loads[source] += move_bytes[move]
                new_loads[target] -= move_bytes[move]
                thresholds[source * num_shards + target] = priority
    return thresholds


def _compute_water_filling_splits(loads: list[int], total_bytes: int) -> list[float]:
    """Return split points that spread ``total_bytes`` to equalize the least-loaded shards."""
    cumulative_loads = accumulate(sorted(loads))
    level = min(
        (total_bytes + load_sum) / count
        for count, load_sum in enumerate(cumulative_loads, start=1)
    )
    return list(accumulate(max(level - load, 0.0) for load in loads))[:-1]


def _bucketize(value: Column, splits: list[float], first_bucket: int = 0) -> Column:
    """Build a binary search expression counting the ascending ``splits`` that are <= ``value``."""
    if not splits:
        return lit(first_bucket)
    mid = len(splits) // 2
    upper_bucket = _bucketize(value, splits[mid + 1 :], first_bucket + mid + 1)
    return when(
        value < splits[mid], _bucketize(value, splits[:mid], first_bucket)
    ).otherwise(upper_bucket)
