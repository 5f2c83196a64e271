"""Helpers for writing numeric formulas as Spark SQL."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INFINITY = "double('Infinity')"


def double(value: float) -> str:
    """Format a double literal. Without the ``D`` suffix, Spark parses ``0.5`` as a decimal."""
    return f"({float(value)!r}D)"


def quote(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def all_finite(*values: str) -> str:
    """Check that all values are finite. NaN fails too, because Spark orders it above infinity."""
    return "(" + " AND ".join(f"abs({value}) < {INFINITY}" for value in values) + ")"


def struct(**fields: object) -> str:
    """Build a ``named_struct`` from field names and SQL expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` exactly once.

    A column alias is not enough: Catalyst may inline it into a lambda, where it is re-evaluated
    for every array element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def assign(df: DataFrame, /, **columns: object) -> DataFrame:
    """Add or replace columns using SQL expressions.

    Names resolve to existing columns first, then to columns defined earlier in the same call.
    """
    return df.selectExpr(
        _star_except(df, columns), *(f"{v} AS {k}" for k, v in columns.items())
    )


def compute(df: DataFrame, /, **columns: object) -> DataFrame:
    """Add or replace columns like :func:`assign`, evaluating each expression exactly once per row.

    Catalyst inlines a projected expression into every downstream filter and join condition that
    references it, so chained formulas grow exponentially. A generator acts as an optimisation
    barrier and also gets its own codegen method, which stays small enough for the JIT compiler.
    """
    return df.selectExpr(
        _star_except(df, columns), f"inline(array({struct(**columns)}))"
    )


def aggregate(df: DataFrame, keys: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by ``keys`` and compute named aggregates from SQL expressions."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in columns.items())
    )


def first_matching_case(default: str, **conditions: str) -> str:
    """Build a CASE expression returning the name of the first true condition, or ``default``."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return f"CASE {cases} ELSE '{default}' END"


def _star_except(df: DataFrame, names: Collection[str]) -> str:
    excluded_cols = [name for name in df.columns if name in names]
    return f"* EXCEPT ({', '.join(excluded_cols)})" if excluded_cols else "*"


def _make_operator(template: str, neutral: float | None = None) -> Callable[..., Sql]:
    def apply(*operands: Sql | float) -> Sql:
        if operands[-1] == neutral:
            return operands[0]
        return Sql(template.format(*map(_operand_sql, operands)))

    return apply


def _operand_sql(value: Sql | float) -> str:
    return value.text if isinstance(value, Sql) else double(value)


class Sql:
    """A SQL expression string that overloads Python's arithmetic operators.

    A formula written as ``formula(m, x)`` operates on arrays when ``m`` is NumPy and generates
    SQL when ``m`` is :data:`SQL_MATH`. ``Column`` objects would also work, but each operation
    requires a JVM round trip, and a single map projection has several hundred.
    """

    def __init__(self, text: str):
        self.text = f"({text})"

    def __str__(self) -> str:
        return self.text

    __add__ = _make_operator("{} + {}", neutral=0)
    __radd__ = _make_operator("{1} + {0}", neutral=0)
    __sub__ = _make_operator("{} - {}", neutral=0)
    __rsub__ = _make_operator("{1} - {0}")
    __mul__ = _make_operator("{} * {}", neutral=1)
    __rmul__ = _make_operator("{1} * {0}", neutral=1)
    __truediv__ = _make_operator("try_divide({}, {})")
    __rtruediv__ = _make_operator("try_divide({1}, {0})")
    __mod__ = _make_operator("pmod({}, {})")
    __lt__ = _make_operator("{} < {}")
    __le__ = _make_operator("{} <= {}")


class _SqlMath:
    """NumPy-style math namespace that applies same-named SQL functions to :class:`Sql` values."""

    nan = Sql("double(NULL)")
    where = staticmethod(_make_operator("if({}, {}, {})"))

    def __getattr__(self, name: str) -> Callable[..., Sql]:
        return lambda *args: Sql(f"{name}({', '.join(map(_operand_sql, args))})")


SQL_MATH = _SqlMath()
