"""Test helpers for converting small tables between Python, Parquet, Spark and DuckDB."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from rostra import sql
from rostra.model.feeds import ALL_FEEDS
from rostra.model.tables import EXPORT_TABLES

TABLE_SPECS = EXPORT_TABLES | ALL_FEEDS


def make_records(table, *rows):
    """Convert tuples of a table's leading columns to dicts, casting decimal columns."""

    def cast_field(field, value):
        is_decimal = isinstance(field.dataType, DecimalType) and value is not None
        return field.name, Decimal(str(value)) if is_decimal else value

    return [dict(map(cast_field, TABLE_SPECS[table].schema, row)) for row in rows]


def write_rows(path, table, records):
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(TABLE_SPECS[table].schema)), path
    )


def write_tables(data_dir, data):
    """Write lists of dicts as Parquet exports. Omitted tables are empty, omitted columns null."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SPECS:
        write_rows(f"{data_dir}/{name}.parquet", name, data.get(name, []))
    return str(data_dir)


def read_tables(data_dir):
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in TABLE_SPECS
    }


def records(df: DataFrame):
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame):
    return [tuple(row) for row in df.collect()]


def to_multiset(rows):
    """Convert rows to a multiset of tuples, rounding floats to nine significant digits."""

    def normalize(value):
        if isinstance(value, dict):
            value = list(value.values())
        if isinstance(value, list | tuple):
            return tuple(map(normalize, value))
        return float(f"{value:.9g}") if isinstance(value, float) else value

    return Counter(
        map(normalize, records(rows) if isinstance(rows, DataFrame) else rows)
    )


def run_sql(data_dir, statement):
    """Run SQL in DuckDB on the exports in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in TABLE_SPECS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        relation = connection.sql(statement)
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def expected(data_dir, name):
    """Return the result of the named reference SQL statement on the exports in ``data_dir``."""
    return run_sql(data_dir, sql.load_statement(name))


def submit_concurrently(func, items):
    """Run ``func`` on each item in a thread pool and return the futures, keyed by item.

    Small Spark jobs spend most of their time waiting, so they benefit from running concurrently.
    """
    with ThreadPoolExecutor(4) as pool:
        return {item: pool.submit(func, item) for item in items}


def sum_plan_metric(df: DataFrame, node_prefix: str, metric_name: str) -> int:
    """Sum a metric over the executed plan nodes whose name starts with ``node_prefix``.

    ``df`` must already have been collected.
    """

    def sum_subtree(plan) -> int:
        node_name = plan.nodeName()
        if node_name == "AdaptiveSparkPlan":
            return sum_subtree(plan.executedPlan())
        if node_name.endswith("QueryStage"):
            return sum_subtree(plan.plan())
        children = plan.children()
        node_value = (
            plan.metrics().apply(metric_name).value()
            if node_name.startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())
