"""Column expressions for selecting the first matching rule or the first row in a group."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, in mapping order."""
    (label, condition), *rest = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def sort_key(columns: Iterable[str]) -> Column:
    """Build a struct that sorts by the given columns, nulls last, and preserves their names.

    Taking its `min` selects a group's first row using partial aggregation, which a ranking window
    cannot use.
    """
    fields = []
    for name in columns:
        fields += [F.isnull(name).alias(f"{name}_is_null"), F.col(name)]
    return F.struct(*fields)
