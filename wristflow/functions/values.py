"""Value validation and general column expression helpers.

Helpers ending in ``_sql`` return SQL strings. Query plans often repeat an expression for all
sixteen measurements, and parsing one string is much faster than building each call through Py4J.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, from_json, inline, lit


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def finite_sql(name: str) -> str:
    """Return SQL that casts a measurement to double, or null if it is null, NaN or infinite."""
    column = quoted(name)
    return f"IF(abs({column}) < double('Infinity'), double({column}), NULL)"


def finite(name: str) -> Column:
    """Return ``finite_sql`` as a Column aliased to the original column name."""
    return expr(f"{finite_sql(name)} AS {quoted(name)}")


def array_literal(values: Iterable, ddl: str) -> Column:
    """Build an array literal of type ``ddl``. Supports large, nested and empty arrays."""
    return from_json(lit(json.dumps(list(values))), ddl)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return array_literal(values, "array<string>")


def position_of_max(array_col: str) -> Column:
    """Return the one-based position of the first maximum in an array column."""
    return expr(
        f"int(array_position({quoted(array_col)}, array_max({quoted(array_col)})))"
    )


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    Catalyst inlines a projected expression into every filter on its result. It cannot push a filter
    through a generator, so a single-row generator prevents repeated parsing.
    """
    return inline(array(struct))
