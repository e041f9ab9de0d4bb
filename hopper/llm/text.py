"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def whole(text: str | Column) -> Column:
    """The text, NULL read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: str | Column) -> Column:
    return F.regexp_extract_all(whole(text), F.lit(WORD), F.lit(0))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row.

    An array function evaluates a captured expression again for each element;
    binding it to a lambda variable first avoids that.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def put_aside(rows: DataFrame, names: Iterable[str]) -> tuple[DataFrame, dict[str, str]]:
    """``rows`` with the columns of these names (in any case) renamed, and their new names' old ones."""
    taken, mark = {n.lower() for n in names}, "~"
    while any(c.startswith(mark) for c in rows.columns):
        mark += "~"
    back = {mark + c: c for c in rows.columns if c.lower() in taken}
    return rows.withColumnsRenamed({old: new for new, old in back.items()}), back


def works_with(*names: str) -> Callable:
    """For operators on rows that add and drop columns of these names: the caller's own ones come out unchanged.

    Columns that the operator is told to read must be named otherwise.
    """

    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
            free, back = put_aside(rows, names)
            return operator(free, *args, **kwargs).withColumnsRenamed(back)

        return run

    return wrap
