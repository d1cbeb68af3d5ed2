"""Resample sources to target weights with word-level precision.

Each source is repeated for as many full epochs as fit in its target word count. To fill the
remainder, its documents are counted by exact length, a subset sum over those counts determines how
many of each length get an extra copy, and seeded sampling selects them. Only a source's counts are
ever gathered in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    map_from_arrays,
    sequence,
    struct,
    substr,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from rostra.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_id,
    materialize_and_free_shuffle,
    map_text_blocks,
)
from rostra.llm.subset_sum import select_counts_for_budget
from rostra.llm.text import word_counts
from rostra.operators.joins import lookup_join
from rostra.operators.ordering import add_global_row_number, add_group_row_number


@dataclass(frozen=True)
class SourceMix:
    """A data mix of ``share`` times the corpus word count, split across sources by ``weights``.

    ``weights`` is either a mapping by source, where omitted sources have weight zero, or a sequence
    assigned round-robin to the sources in code point order with null last. No document is sampled
    more than ``max_epochs`` times; a source's shortfall is redistributed to the others by weight.

    Null is treated as a regular source. Documents with null text or no words are never sampled.
    Rows without an id are dropped, and the rest are deduplicated by id. Documents with the same
    source and length are sampled by a hash of ``seed`` and id, so the result is deterministic.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 2
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan, with one row per document.

        Each row has the document's id, its ``size`` in words, the ``source_size`` and ``target`` of
        its ``source``, the number of words ``taken`` from the document, and its number of ``copies``.
        """
        return self._plan(self._documents(docs))

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each document's row, unchanged, once per copy in the sampling plan."""
        docs = self._documents(docs)
        copy_counts = (
            self._plan(docs).filter(col("copies") > 0).select(self.id_col, "copies")
        )
        copy_counts = broadcast_if_small(
            materialize_and_free_shuffle(copy_counts.toDF("id", "copies"))
        )
        rows = docs.select(col(self.id_col).alias("id"), struct("*").alias("row"))
        copy_number = explode(sequence(lit(1), "copies"))
        return rows.join(copy_counts, "id").select("row", copy_number).select("row.*")

    def _documents(self, docs: DataFrame) -> DataFrame:
        return deduplicate_by_id(docs, self.id_col, self.text_col, self.source_col)

    def _plan(self, docs: DataFrame) -> DataFrame:
        key = _source_key(col(self.source_col)).alias("key")
        size = map_text_blocks("text", word_counts, "long").alias("size")
        doc_sizes = materialize_and_free_shuffle(
            select_id_and_text(docs, self.id_col, self.text_col, key).select(
                "id", "key", size
            )
        )
        counts = materialize_and_free_shuffle(doc_sizes.groupBy("key", "size").count())
        quotas = self._quotas(counts.join(self._targets(counts), "key"))

        sample_order = [xxhash64("id", lit(self.seed)), "id"]
        ranked = add_group_row_number(
            doc_sizes, ["key", "size"], sample_order, "position"
        )
        extra_copy = (col("position") <= col("once_more")).cast("int")
        copies = (
            when(col("size") > 0, col("epochs") + extra_copy).otherwise(0).cast("int")
        )
        return lookup_join(ranked, quotas, ["key", "size"]).select(
            col("id").alias(self.id_col),
            "size",
            "source_size",
            "target",
            (copies * col("size")).alias("taken"),
            copies.alias("copies"),
            when(col("key").startswith("0"), substr("key", lit(2))).alias("source"),
        )

    def _targets(self, counts: DataFrame) -> DataFrame:
        source_size = F.sum(col("size") * col("count")).alias("source_size")
        sources = self._weighted(
            materialize_and_free_shuffle(counts.groupBy("key").agg(source_size))
        )
        weight = col("weight")
        capacity = col("source_size") * float(self.max_epochs)

        # Water-filling: each pass caps more sources and raises the words per unit weight for the rest.
        words_per_weight = 0.0
        while True:
            is_capped = weight * words_per_weight >= capacity
            remaining_budget = self.share * F.sum("source_size") - F.sum(
                when(is_capped, capacity).otherwise(0)
            )
            next_words_per_weight = sources.agg(
                try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
            ).first()[0]
            if (
                next_words_per_weight is None
                or next_words_per_weight <= words_per_weight
            ):
                target = least(weight * words_per_weight, capacity).alias("target")
                return sources.select("key", "source_size", target)
            words_per_weight = next_words_per_weight

    def _weighted(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            keys = array(*(_source_key(lit(source)) for source in self.weights))
            weights = lit([float(weight) for weight in self.weights.values()])
            weight = try_element_at(map_from_arrays(keys, weights), "key")
            return sources.withColumn("weight", coalesce(weight, lit(0.0)))
        weight_index = ((col("number") - 1) % len(self.weights)).cast("int")
        weight = lit([float(weight) for weight in self.weights])[weight_index]
        return materialize_and_free_shuffle(
            add_global_row_number(sources, ["key"], "number").withColumn(
                "weight", weight
            )
        )

    def _quotas(self, counts: DataFrame) -> DataFrame:
        """Compute, per source and length, the number of full ``epochs`` and the number of documents
        that get an extra copy (``once_more``)."""
        seed = self.seed

        def compute_source_quotas(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("size")
            lengths = rows["size"].to_numpy()
            available = rows["count"].to_numpy()
            target = rows["target"][0].as_py()
            source_size = rows["source_size"][0].as_py()
            epochs, remainder = divmod(round(target), max(source_size, 1))
            extra_copies = np.zeros_like(available)
            has_words = lengths > 0
            if remainder:
                extra_copies[has_words] = select_counts_for_budget(
                    lengths[has_words], available[has_words], remainder, seed
                )
            rows = rows.append_column("epochs", [np.full(len(rows), epochs)])
            return rows.append_column("once_more", [extra_copies])

        input_schema = (
            "key string, size long, count long, source_size long, target double"
        )
        output_schema = f"{input_schema}, epochs long, once_more long"
        return counts.groupBy("key").applyInArrow(compute_source_quotas, output_schema)


def _source_key(source: Column) -> Column:
    """Return a non-null join key that preserves the sort order of the sources, with null last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))
