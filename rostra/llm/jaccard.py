"""Exact Jaccard similarity self-join on word shingles, using signature trees.

1. Documents with identical shingle sets form an equivalence *class*, represented by its minimum id.
2. Classes that share a prefix key (see :mod:`rostra.llm.shingles`) are assigned to the *group* of
   the minimum id with that key, its *anchor*. Any two similar classes share at least one group.
3. Groups are packed or split into *tiles* of bounded size. A task builds a signature tree for each
   tile and self-joins it. This runs twice: first on small hashed bitmaps, to filter out texts that
   only share a passage, and then on exact bitmaps of the remaining candidates.

A group that is split into blocks needs one tile per pair of blocks. When computing connected
components, that step is deferred: each block is searched on its own first, so the group's largest
component, which may be a third of the corpus, does not have to be compared with itself again.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rostra.llm import shingles
from rostra.llm.arrays import sizes_to_offsets, union_disjoint_sets
from rostra.llm.frames import (
    replicate_to_tiles,
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_id,
    materialize_and_free_shuffle,
    label_components_by_min_id,
    aggregate_to_array,
)
from rostra.llm.shingles import compute_shingle_sets
from rostra.llm.signature_tree import SignatureTree
from rostra.operators.joins import lookup_join, with_group_totals

# Fixed weight of each set in a tile, on top of its shingles. Bounds the number of leaves per tree.
_LEAF_WEIGHT = 256
# Divisor for a shingle's weight when it is stored in a hashed bitmap rather than as text.
_BITMAP_DISCOUNT = 16
_TILE_KEY = ["tile_anchor", "tile_row", "tile_column"]


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``width``
    words is a single shingle, and a text that is null or has no words matches nothing. Rows with a
    null id are dropped, rows with the same id are treated as one document, and other columns are
    ignored.

    ``tile_shingles`` bounds memory per task, and ``2 ** counter_bits`` counters are used to detect
    frequent shingles. Neither affects the result.
    """

    width: int = 5
    threshold: float = 0.8
    id_col: str = "doc_id"
    text_col: str = "text"
    tile_shingles: int = 250_000
    counter_bits: int = 22

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be at least 1, and the threshold above 0 and up to 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's id, ``n_shingles``, ``component_id`` and ``class_id``.

        ``component_id`` is the minimum id in the document's connected component.
        """
        classes, members, texts = self._candidates(self._texts(docs))
        edges = materialize_and_free_shuffle(
            self._links(self._single_blocks(members), texts)
        )
        labels = materialize_and_free_shuffle(label_components_by_min_id(edges))

        multi_block = _add_component_id(members.filter(col("blocks") > 1), labels, "id")
        weights = multi_block.groupBy("anchor", "component_id").agg(
            F.sum("weight").alias("weight")
        )
        largest_component = F.max(struct("weight", "component_id"))[
            "component_id"
        ].alias("heaviest")
        multi_block = lookup_join(
            multi_block, weights.groupBy("anchor").agg(largest_component), ["anchor"]
        )
        multi_block = materialize_and_free_shuffle(
            multi_block.withColumn("joined", col("component_id") == col("heaviest"))
        )
        if multi_block.filter(~col("joined")).count():
            cross_block_edges = materialize_and_free_shuffle(
                self._links(self._block_pairs(multi_block), texts)
            )
            if cross_block_edges.count():
                labels = label_components_by_min_id(
                    labels.toDF("src", "dst").union(cross_block_edges)
                )

        return _add_component_id(classes, labels, "class_id").select(
            col("id").alias(self.id_col),
            col("size").alias("n_shingles"),
            "component_id",
            "class_id",
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return similar class pairs (``src`` < ``dst``, ``jaccard``) and each id's ``class_id``."""
        width, threshold = self.width, self._fraction

        def find_tile_pairs(tile: pa.Table) -> pa.Table:
            tile = _build_leaves(tile)
            tree = SignatureTree.exact(
                *compute_shingle_sets(tile["text"].combine_chunks(), width)
            )
            matches = [np.stack(batch) for batch in tree.pairs(threshold)]
            left, right, overlap = np.hstack([np.zeros((3, 0), np.int64), *matches])
            pair_ids = np.sort(tile["id"].to_numpy()[np.stack([left, right])], axis=0)
            jaccard = overlap / (tree.sizes[left] + tree.sizes[right] - overlap)
            return pa.table(
                {"src": pair_ids[0], "dst": pair_ids[1], "jaccard": jaccard}
            )

        classes, members, texts = self._candidates(self._texts(docs))
        singletons = members.withColumns(
            {"component_id": col("id"), "joined": lit(False)}
        )
        tiles = self._block_pairs(singletons).join(texts, "id").groupBy(*_TILE_KEY)
        pairs = tiles.applyInArrow(
            find_tile_pairs, "src long, dst long, jaccard double"
        ).distinct()
        return pairs, classes.select(col("id").alias(self.id_col), "class_id")

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep only the row with the minimum id in each component, with its columns unchanged."""
        docs = deduplicate_by_id(docs, self.id_col, self.text_col)
        duplicates = self.components(docs).filter(
            col(self.id_col) != col("component_id")
        )
        drop_ids = broadcast_if_small(
            materialize_and_free_shuffle(duplicates.select(self.id_col))
        )
        return docs.join(
            drop_ids, docs[self.id_col] == drop_ids[self.id_col], "left_anti"
        )

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _texts(self, docs: DataFrame) -> DataFrame:
        return deduplicate_by_id(
            select_id_and_text(docs, self.id_col, self.text_col), "id", "text"
        )

    def _candidates(self, texts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each document's class, each candidate group's members, and the members' texts."""
        count_fn = partial(shingles.count_shingles, self.width)
        counters = aggregate_to_array(
            texts.select("text"), count_fn, (2, 2**self.counter_bits), np.float32
        )
        rarity = shingles.Rarity.of(counters)
        profile_fn = partial(shingles.profiles, self.width, self._fraction, rarity)
        profiles = materialize_and_free_shuffle(
            texts.mapInArrow(profile_fn, shingles.PROFILE_SCHEMA)
        )

        with_min_id = with_group_totals(
            profiles, ["fingerprint"], F.min("id").alias("smallest")
        )
        class_id = when(col("size") > 0, col("smallest")).otherwise(col("id"))
        classes = materialize_and_free_shuffle(
            with_min_id.select("id", "size", class_id.alias("class_id"))
        )
        duplicate_ids = broadcast_if_small(
            classes.filter(col("id") != col("class_id")).select("id")
        )
        prefix_keys = profiles.join(duplicate_ids, "id", "left_anti").select(
            "id", "size", explode("prefix").alias("key")
        )
        anchored = self._with_anchor(prefix_keys).select("anchor", "id", "size")
        members = self._weighed(
            self._screened(anchored, profiles.select("id", "bitmap"))
        )
        member_ids = broadcast_if_small(members.select("id"))
        return (
            classes,
            members,
            materialize_and_free_shuffle(texts.join(member_ids, "id", "left_semi")),
        )

    def _with_anchor(self, prefix_keys: DataFrame) -> DataFrame:
        """Keep rows that share a key with another set, adding the key's minimum id as ``anchor``."""
        is_frequent = col("key") >= shingles.FIRST_FREQUENT_KEY
        anchor = F.min("id").alias("anchor")
        set_count = count("*").alias("holders")
        frequent = with_group_totals(
            prefix_keys.filter(is_frequent), ["key"], anchor, set_count
        )
        # The counters guarantee that no other key is hot, so the rest need one shuffle and no join.
        key_window = Window.partitionBy("key")
        size_window = key_window.orderBy("size")
        size = col("size")
        numerator, denominator = self._fraction.as_integer_ratio()
        prev_size_in_range = (
            lag(size).over(size_window) * denominator >= size * numerator
        )
        next_size_in_range = (
            size * denominator >= lead(size).over(size_window) * numerator
        )
        rare = (
            prefix_keys.filter(~is_frequent)
            .withColumn("suits", prev_size_in_range | next_size_in_range)
            .filter("suits")
            .withColumn("anchor", F.min("id").over(key_window))
        )
        return rare.drop("suits").unionByName(
            frequent.filter(col("holders") > 1).drop("holders")
        )

    def _weighed(self, members: DataFrame, size_divisor: int = 1) -> DataFrame:
        """Deduplicate members and add their ``weight`` and their group's ``total`` and ``blocks``."""
        weight = ceil(col("size") / size_divisor) + _LEAF_WEIGHT
        weight = least(weight, lit(self.tile_shingles // 2))
        weighted = materialize_and_free_shuffle(members.distinct()).withColumn(
            "weight", weight
        )
        with_totals = with_group_totals(
            weighted, ["anchor"], F.sum("weight").alias("total")
        )
        return materialize_and_free_shuffle(
            with_totals.withColumn("blocks", self._blocks(col("total")))
        )

    def _screened(self, anchored: DataFrame, bitmaps: DataFrame) -> DataFrame:
        """Refine groups that fit in one tile by hashed bitmap; pass larger groups through."""
        threshold = self._fraction

        def prefilter_tile(tile: pa.Table) -> pa.Table:
            return _find_candidate_groups(_build_leaves(tile), threshold)

        members = self._weighed(anchored, _BITMAP_DISCOUNT)
        tiles = self._single_blocks(members.filter(col("blocks") == 1)).join(
            bitmaps, "id"
        )
        refined = tiles.groupBy(*_TILE_KEY).applyInArrow(
            prefilter_tile, "anchor long, id long, size long"
        )
        return refined.union(members.filter(col("blocks") > 1).select(refined.columns))

    def _blocks(self, weight: Column) -> Column:
        return ceil(weight / self.tile_shingles)

    def _single_blocks(self, members: DataFrame) -> DataFrame:
        """Assign members to tiles, packing small groups into shared tiles.

        Large groups are hash-partitioned into blocks twice, with different salts, so blocks overlap.
        """
        is_small_group = col("total") <= self.tile_shingles // 8
        num_shared_tiles = (
            members.filter(is_small_group).agg(self._blocks(F.sum("weight"))).first()[0]
            or 1
        )
        salts = sequence(lit(0), (col("blocks") > 1).cast("int"))
        shared_tile = pmod(xxhash64("anchor"), num_shared_tiles)
        block_index = pmod(xxhash64("id", "tile_row"), "blocks")
        return members.withColumn("tile_row", explode(salts)).withColumns(
            {
                "tile_anchor": when(~is_small_group, col("anchor")),
                "tile_column": when(is_small_group, shared_tile).otherwise(block_index),
                "component_id": col("id"),
            }
        )

    def _block_pairs(self, members: DataFrame) -> DataFrame:
        """Create a tile for each pair of blocks in a group, unless both are already ``joined``."""
        tiled_members = replicate_to_tiles(
            members, ["anchor"], col("joined"), col("weight"), self.tile_shingles
        )
        return tiled_members.withColumn("tile_anchor", col("anchor"))

    def _links(self, tiled_members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges that merge existing components found to be connected within a tile."""
        width, threshold = self.width, self._fraction

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            tile = _build_leaves(tile)
            tree = SignatureTree.exact(
                *compute_shingle_sets(tile["text"].combine_chunks(), width)
            )
            component_ids = tile["component_id"].to_numpy()
            _, first_indices, inverse = np.unique(
                component_ids, return_index=True, return_inverse=True
            )
            roots = tree.components(threshold, first_indices[inverse])
            merged = first_indices[roots[first_indices] != first_indices]
            return pa.table(
                {"src": component_ids[roots[merged]], "dst": component_ids[merged]}
            )

        tiles = tiled_members.select(
            *_TILE_KEY, "anchor", "id", "size", "component_id"
        ).join(texts, "id")
        return tiles.groupBy(*_TILE_KEY).applyInArrow(
            find_tile_edges, "src long, dst long"
        )


def _build_leaves(tile: pa.Table) -> pa.Table:
    """Deduplicate the tile's sets by id and sort them by anchor and size."""
    _, first_indices = np.unique(tile["id"].to_numpy(), return_index=True)
    return tile.take(first_indices).sort_by(
        [("anchor", "ascending"), ("size", "ascending")]
    )


def _find_candidate_groups(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Group sets whose hashed bitmaps may match, dropping singletons.

    Builds one tree per bitmap length. Longer bitmaps that could match are OR-folded to that length.
    """
    ids, sizes, bitmaps = (tile[name].to_numpy() for name in ("id", "size", "bitmap"))
    lengths = np.array(list(map(len, bitmaps)))
    roots = np.arange(len(tile))
    for length in np.unique(lengths):
        max_size = int(sizes[lengths == length].max()) // threshold
        indices = np.flatnonzero((lengths >= length) & (sizes <= max_size))
        chunks = np.frombuffer(b"".join(bitmaps[indices]), np.uint64).reshape(
            -1, length // 8
        )
        folded = np.bitwise_or.reduceat(
            chunks, sizes_to_offsets(lengths[indices] // length)[:-1]
        )
        tree = SignatureTree.hashed(folded, sizes[indices])
        roots = union_disjoint_sets(
            roots, indices, indices[tree.components(threshold, np.arange(len(indices)))]
        )
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    groups = pa.table({"anchor": min_ids[roots], "id": ids, "size": sizes})
    return groups.filter(np.bincount(roots)[roots] > 1)


def _add_component_id(df: DataFrame, labels: DataFrame, join_key: str) -> DataFrame:
    labelled = lookup_join(df, labels.withColumnRenamed("id", join_key), [join_key])
    return labelled.withColumn("component_id", coalesce("component_id", join_key))
