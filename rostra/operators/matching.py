"""Assignment of tasks to employees from candidate pools, subject to the workload limit.

Within each pool, tasks and offers are ranked separately and joined on rank, so a pool never yields
more pairs than it has tasks, regardless of how many employees are eligible for each. Ranks are
exact for pools of any size.

A task has a ``task`` id and a ``priority``. An offer has an ``employee_id``, a ``preference`` and
a capacity (``places``). Lower priority and preference values rank first, and a hash breaks ties.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    try_divide,
    xxhash64,
)

from rostra.functions.decimals import count_or_zero
from rostra.model.tables import EMPLOYEE_TERM_KEY, TERM_KEY
from rostra.operators.admission import count_term_loads
from rostra.operators.joins import flag_present, lookup_join, union_all
from rostra.operators.ordering import top_n_per_group, add_group_row_number
from rostra.sources.scratch import materialize, short_lived_scratch

OFFER_COLUMNS = ["employee_id", "preference", "places"]

_POOL_TERM_KEY = ["pool", *TERM_KEY]


def rank_offers(
    offers: DataFrame, tasks: DataFrame, pool_key: Sequence[str], seed: int = 0
) -> DataFrame:
    """Rank the offers within each pool that has tasks, adding the rank as ``turn``.

    Offers are repeated only in pools with more tasks than offers, and repeats rank last.
    """
    pool_sizes = (
        union_all(
            [tasks.select(*pool_key, "task"), offers.select(*pool_key, "employee_id")]
        )
        .groupBy(*pool_key)
        .agg(F.count("task").alias("_tasks"), F.count("employee_id").alias("_offers"))
        .filter(least("_tasks", "_offers") > 0)
    )
    num_copies = least("places", ceil(try_divide("_tasks", "_offers")))
    pool_offers = lookup_join(offers, pool_sizes, pool_key, "inner")
    pool_offers = pool_offers.select(
        *pool_key, *OFFER_COLUMNS, explode(sequence(lit(1), num_copies)).alias("_copy")
    )
    order = [
        "_copy",
        "preference",
        xxhash64(lit(seed), *pool_key, "employee_id"),
        "employee_id",
    ]
    return materialize(
        add_group_row_number(materialize(pool_offers), pool_key, order, "turn").drop(
            "_copy"
        )
    )


def match_by_position(
    tasks: DataFrame, ranked_offers: DataFrame, pool_key: Sequence[str]
) -> DataFrame:
    """Join each task to the offer of equal rank in its pool; offer columns are null if none."""
    order = ["priority", xxhash64(*pool_key, "task"), "task"]
    return add_group_row_number(tasks, pool_key, order, "turn").join(
        ranked_offers, [*pool_key, "turn"], "left"
    )


def find_first_eligible_offers(
    sites: DataFrame,
    ranked_offers: DataFrame,
    exclusions: DataFrame,
    pool_key: Sequence[str],
) -> DataFrame:
    """For each distinct ``site`` and pool, return the top-ranked offer not excluded at that site.

    That offer either ranks first or directly follows an excluded offer. Checking only those ranks
    costs one row per excluded offer instead of one per site and offer.
    """
    excluded_offers = sites.join(exclusions, "site").join(
        ranked_offers, [*pool_key, "employee_id"]
    )
    next_ranks = excluded_offers.select(
        "site", *pool_key, (col("turn") + 1).alias("turn")
    )
    return (
        sites.withColumn("turn", lit(1))
        .unionByName(next_ranks)
        .join(excluded_offers, ["site", *pool_key, "turn"], "left_anti")
        .groupBy("site", *pool_key)
        .agg(F.min("turn").alias("turn"))
        .join(ranked_offers, [*pool_key, "turn"])
    )


def match_with_exclusions(
    tasks: DataFrame,
    ranked_offers: DataFrame,
    exclusions: DataFrame,
    pool_key: Sequence[str],
) -> DataFrame:
    """Match tasks to offers by rank, avoiding the employee and ``site`` pairs in ``exclusions``.

    Tasks that get no offer or an excluded one are flagged ``late`` and retried starting from the
    first eligible rank for their site. This guarantees a site at least one match in every pool that
    has an eligible offer for it.
    """
    matches = materialize(
        flag_present(
            match_by_position(tasks, ranked_offers, pool_key), exclusions, "late"
        )
    )
    matches = matches.withColumn("late", col("late") | isnull("employee_id"))
    unmatched = matches.filter("late").drop(*OFFER_COLUMNS)
    if unmatched.isEmpty():
        return matches
    site_pool_key = ["site", *pool_key]
    sites = unmatched.groupBy(site_pool_key).agg(F.min("turn").alias("_from"))
    first_eligible = find_first_eligible_offers(
        sites.select(site_pool_key), ranked_offers, exclusions, pool_key
    ).join(sites, site_pool_key)
    rank_offsets = first_eligible.select(
        *site_pool_key, (col("turn") - col("_from")).alias("_delay")
    )
    retried = lookup_join(unmatched, rank_offsets, site_pool_key, "inner").withColumn(
        "turn", col("turn") + col("_delay")
    )
    retried = retried.drop("_delay").join(ranked_offers, [*pool_key, "turn"])
    retried = retried.join(exclusions, ["site", "employee_id"], "left_anti")
    return matches.filter(~col("late")).unionByName(retried)


def enforce_capacity(matches: DataFrame, limit: int) -> DataFrame:
    """Keep each employee's top-priority matches per term, up to their capacity.

    An employee who belongs to several pools may have been matched too many times.
    """
    ranked = top_n_per_group(
        matches, EMPLOYEE_TERM_KEY, ["priority", "task"], limit, "_nth"
    )
    return ranked.filter(col("_nth") <= col("places")).drop("_nth")


def with_room(offers: DataFrame, loads: DataFrame) -> DataFrame:
    """Subtract each term's ``loads`` from ``places`` and keep the offers with capacity left."""
    remaining_capacity = col("places") - count_or_zero("load")
    updated_offers = (
        lookup_join(offers, loads, EMPLOYEE_TERM_KEY)
        .withColumn("places", remaining_capacity)
        .drop("load")
    )
    return updated_offers.filter(col("places") > 0)


def assign_tasks(
    tasks: DataFrame, offers: DataFrame, loads: DataFrame, limit: int
) -> DataFrame:
    """Assign tasks until no unassigned task has a candidate with remaining capacity.

    Each task has a term and a candidate ``pool``, and ``offers`` lists the members of each pool.
    An assignment uses one unit of capacity in its term, on top of the employee's existing ``load``.
    Returns one row per assigned ``task``.
    """
    tasks = materialize(tasks)
    offers = lookup_join(
        offers, tasks.select(_POOL_TERM_KEY).distinct(), ["pool"], "inner"
    )
    offers = materialize(with_room(offers.withColumn("places", lit(limit)), loads))
    assigned = tasks.filter(lit(False)).withColumn(
        "employee_id", lit(None).cast("long")
    )
    for seed in count():
        if offers.isEmpty():
            return assigned
        with short_lived_scratch(tasks.sparkSession) as checkpoint:
            ranked_offers = rank_offers(offers, tasks, _POOL_TERM_KEY, seed)
            matches = match_by_position(tasks, ranked_offers, _POOL_TERM_KEY).dropna(
                subset="employee_id"
            )
            newly_assigned = materialize(
                enforce_capacity(matches, limit).select(assigned.columns)
            )
            assigned = checkpoint(assigned.unionByName(newly_assigned))
            tasks = checkpoint(tasks.join(newly_assigned, "task", "left_anti"))
            relevant_offers = lookup_join(
                offers,
                tasks.select(_POOL_TERM_KEY).distinct(),
                _POOL_TERM_KEY,
                "left_semi",
            )
            offers = checkpoint(
                with_room(relevant_offers, count_term_loads(newly_assigned))
            )
