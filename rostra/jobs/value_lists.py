"""Job that maintains the job title and study period value lists (lookup tables)."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from rostra.functions.decimals import count_or_zero
from rostra.jobs.change import ChangeSet, run_change
from rostra.model.spec import TableSpec
from rostra.model.tables import VALUE_LISTS
from rostra.operators.components import connected_components
from rostra.operators.constraints import reject_invalid_rows
from rostra.operators.joins import lookup_join, union_all
from rostra.operators.referential import rekey_cascade
from rostra.operators.sequential import apply_changes_in_order, process_groups_in_order
from rostra.operators.verdicts import (
    OutcomeRule,
    apply_outcome_rules,
    format_rejection_reason,
    is_pending,
)
from rostra.sources.scratch import materialize
from rostra.sources.snapshots import Tables
from rostra.sources.tables import Source, get_feed_rows, with_default_lookups

# List name (also the referencing column's name) -> (referencing table, change kind that supplies it).
_VALUE_LIST_REFERENCES = {
    "job_title": ("employee", "hire"),
    "study_period": ("course_instance", "instance"),
}

_ENTRY_KEY = ["list_name", "value"]
_REPLAY_RESULT_SCHEMA = (
    "list_name string, value string, listed boolean, quarter_num int, origins array<string>, "
    "seq long, refusal string"
)


def maintain_titles_and_periods(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add, rename and drop job titles and study periods in order, and count references to each.

    Renames cascade to all referencing employees or instances, and a value in use cannot be dropped.
    Returns one row for each value that is ``listed`` or is referenced by ``stored_rows`` or by the
    feeds' ``incoming_rows``, so values missing from a list are reported too.
    """
    return run_change(spark, source, change_value_lists, output_dir, strict)


def change_value_lists(t: Tables) -> ChangeSet:
    reference_counts = materialize(
        _count_value_references(
            {name: t[table] for name, (table, _) in _VALUE_LIST_REFERENCES.items()}
        )
    )
    requests = materialize(
        _screened(get_feed_rows(t, "add_value", "rename_value", "drop_value"))
    )
    initial_state = _build_entry_state(with_default_lookups(t), reference_counts), []
    entries, replay_results = apply_changes_in_order(
        requests.filter(is_pending()),
        initial_state,
        _group_connected_requests,
        _merge_replay_results,
    )
    rejections = union_all(replay_results).select("seq", "refusal").dropna()
    rejection_rule = OutcomeRule("refused", isnotnull("refusal"), col("refusal"))
    verdicts = apply_outcome_rules(
        requests.join(rejections, "seq", "left"), rejection_rule, otherwise="applied"
    )

    value_mapping = entries.select(
        "list_name", explode("origins").alias("old"), "value"
    )
    replaced = {}
    for name, spec in VALUE_LISTS.items():
        in_current_list = col("list_name") == name
        listed = entries.filter(in_current_list & col("listed")).withColumnRenamed(
            "value", spec.key
        )
        replaced[name] = listed.select(spec.columns)
        renamed = value_mapping.filter(
            in_current_list & (col("old") != col("value"))
        ).select("old", "value")
        if not (renamed := materialize(renamed.toDF("old", "new"))).isEmpty():
            replaced |= rekey_cascade(t, name, renamed).tables

    stored_counts = value_mapping.join(
        reference_counts.toDF("list_name", "old", "stored"), ["list_name", "old"]
    )
    incoming_counts = _count_value_references(
        {
            name: get_feed_rows(t, kind)
            for name, (_, kind) in _VALUE_LIST_REFERENCES.items()
        }
    )
    result = (
        union_all([entries.filter("listed"), stored_counts, incoming_counts])
        .groupBy(_ENTRY_KEY)
        .agg(
            (count("listed") > 0).alias("listed"),
            F.max("quarter_num").alias("quarter_num"),
            count_or_zero(F.sum("stored")).alias("stored_rows"),
            count_or_zero(F.sum("count")).alias("incoming_rows"),
        )
    )
    return ChangeSet(result, replaced=replaced, verdicts=verdicts.drop("refusal"))


def _count_value_references(tables: dict[str, DataFrame]) -> DataFrame:
    value_dfs = [
        df.select(lit(name).alias("list_name"), name) for name, df in tables.items()
    ]
    return (
        union_all(df.toDF(*_ENTRY_KEY) for df in value_dfs)
        .dropna()
        .groupBy(_ENTRY_KEY)
        .count()
    )


def _screened(rows: DataFrame) -> DataFrame:
    """Reject requests that target an unknown list or whose new value violates its constraints."""
    is_unknown_list = ~coalesce(col("list_name").isin(*VALUE_LISTS), lit(False))
    unknown_list_rule = OutcomeRule(
        "invalid", is_unknown_list, format_rejection_reason(["list_name"], "is no list")
    )
    validated_dfs = [
        apply_outcome_rules(rows.filter(is_unknown_list), unknown_list_rule)
    ]
    for name, spec in VALUE_LISTS.items():
        value_field, *other_fields = spec.fields
        request_spec = TableSpec(
            name,
            (value_field.named("value"), value_field.named("new_value"), *other_fields),
        )
        stored_cols_by_kind = {
            "add_value": ["value", *spec.columns[1:]],
            "rename_value": ["new_value"],
        }
        for kind in ("add_value", "rename_value", "drop_value"):
            requests = rows.filter((col("list_name") == name) & (col("kind") == kind))
            validated_dfs.append(
                reject_invalid_rows(
                    requests,
                    request_spec,
                    stored_cols_by_kind.get(kind, []),
                    names=["value"],
                )
            )
    return union_all(validated_dfs)


def _build_entry_state(t: Tables, reference_counts: DataFrame) -> DataFrame:
    """Return each value with its ``listed`` flag and ``origins``, the stored values that map to it."""
    listed = union_all(
        t[name]
        .withColumnRenamed(spec.key, "value")
        .withColumns({"list_name": lit(name), "listed": lit(True)})
        for name, spec in VALUE_LISTS.items()
    )
    in_use = reference_counts.select(*_ENTRY_KEY, array("value").alias("origins"))
    return materialize(listed.join(in_use, _ENTRY_KEY, "full"))


def _group_connected_requests(
    state: tuple[DataFrame, list], pending: DataFrame
) -> DataFrame:
    """Group requests and entries whose values are connected by renames, to be replayed together."""
    src_node, dst_node = (
        xxhash64("list_name", name) for name in ("value", "new_value")
    )
    dst_node = when(col("kind") == "rename_value", dst_node).otherwise(src_node)
    components = connected_components(
        pending.select(src_node.alias("src"), dst_node.alias("dst"))
    )
    rows = union_all([state[0], pending]).withColumn("node", src_node)
    return lookup_join(rows, components, ["node"], "inner")


def _merge_replay_results(
    state: tuple[DataFrame, list], grouped: DataFrame
) -> tuple[DataFrame, list]:
    entries, previous_results = state
    replay_result = materialize(
        process_groups_in_order(grouped, _replay_value_changes, _REPLAY_RESULT_SCHEMA)
    )
    updated_entries = replay_result.filter(isnull("seq")).select(entries.columns)
    return entries.join(updated_entries, _ENTRY_KEY, "left_anti").unionByName(
        updated_entries
    ), [*previous_results, replay_result]


def _replay_value_changes(rows: Iterator[tuple]) -> Iterator[dict]:
    """Apply one group's requests in order, yielding rejections and then each value's final state."""
    quarter_by_value, origins_by_value = {}, {}
    for row in rows:
        value = row.value
        new_value = row.new_value if row.kind == "rename_value" else row.value
        origins = origins_by_value.setdefault(value, row.origins or [])
        if row.seq is None:
            quarter_by_value |= {value: row.quarter_num} if row.listed else {}
        elif row.kind != "add_value" and value not in quarter_by_value:
            yield {"seq": row.seq, "refusal": f"{value} is not listed"}
        elif row.kind != "drop_value" and new_value in quarter_by_value:
            yield {"seq": row.seq, "refusal": f"{new_value} is listed already"}
        elif row.kind == "add_value":
            quarter_by_value[value] = (
                row.quarter_num if row.list_name == "study_period" else None
            )
        elif row.kind == "rename_value":
            quarter_by_value[new_value] = quarter_by_value.pop(value)
            origins_by_value[new_value], origins_by_value[value] = (
                origins_by_value.get(new_value, []) + origins,
                [],
            )
        elif origins:
            yield {"seq": row.seq, "refusal": f"{value} is in use"}
        else:
            del quarter_by_value[value]
    for value, origins in origins_by_value.items():
        entry = {"list_name": row.list_name, "value": value, "origins": origins}
        yield entry | {
            "listed": value in quarter_by_value,
            "quarter_num": quarter_by_value.get(value),
        }
