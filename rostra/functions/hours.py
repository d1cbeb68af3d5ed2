"""Formulas for hours and cost. Each is computed exactly, then rounded once to two decimals."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, col, lit
from pyspark.sql.types import DecimalType

from rostra.functions.decimals import TOTAL_TYPE
from rostra.model.tables import COEFFICIENT_COLUMNS

# Wide enough for any stored hours times any stored rate, but still shuffled as a long.
_COST_TYPE = DecimalType(18, 2)


def effective_hours() -> Column:
    """Return a plan row's work hours, including preparation: planned hours times the factor."""
    return (col("planned_hours") * col("factor")).cast(TOTAL_TYPE)


def compute_share_hours() -> Column:
    """Compute the requested share of a plan row's effective hours."""
    return (col("planned_hours") * col("factor") * col("hours_share")).cast(TOTAL_TYPE)


def compute_formula_hours(formula: Column | None = None, hp: str = "hp") -> Column:
    """Compute a derived activity's hours, linear in credits and students. Its factor is ignored.

    Coefficients are read from the ``formula`` struct if given, otherwise from the row's columns.
    """
    constant, per_credit, per_student = (
        col(name) if formula is None else formula[name] for name in COEFFICIENT_COLUMNS
    )
    return (constant + per_credit * col(hp) + per_student * col("num_students")).cast(
        TOTAL_TYPE
    )


def sum_formula_hours(
    formulas: str, hp: str = "hp", item_type: DecimalType = TOTAL_TYPE
) -> Column:
    """Sum the hours over an array of formulas. Each formula's result must fit ``item_type``."""
    return aggregate(
        formulas,
        lit(0).cast(TOTAL_TYPE),
        lambda acc, formula: (
            acc + compute_formula_hours(formula, hp).cast(item_type)
        ).cast(TOTAL_TYPE),
    )


def compute_allocation_cost(
    rate: str = "salary_hour", hours: str = "allocated_hours"
) -> Column:
    """Compute the cost of one allocation. Totals are sums of these rounded values."""
    return (col(hours) * col(rate)).cast(_COST_TYPE)
