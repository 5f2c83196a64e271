"""Helpers for passing arbitrarily named input columns through an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted_column(name: str) -> Column:
    """Return the column with this name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def unwrap_doc(df: DataFrame, **output_exprs: str) -> DataFrame:
    """Flatten the ``doc`` struct, adding or replacing columns with the SQL ``output_exprs``.

    Operators nest their input row in ``doc`` during processing so that input columns cannot collide
    with internal ones.
    """
    fields = df.schema["doc"].dataType.names
    columns = {name.lower(): F.col("doc")[name].alias(name) for name in fields}
    columns |= {name: F.expr(sql).alias(name) for name, sql in output_exprs.items()}
    return df.select(*columns.values())
