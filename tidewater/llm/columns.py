"""Column helpers shared by the operators written as DataFrame expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once, however often it is used later.

    The optimizer copies a projected expression into every later filter and projection
    that refers to it; a generated column is a value by then.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to a value that is computed once inside one expression."""
    return F.get(F.transform(F.array(value), body), 0)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def quoted(name: str) -> str:
    """A column name that may hold dots or backticks, for ``F.col``."""
    return "`" + name.replace("`", "``") + "`"
