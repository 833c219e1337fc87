"""Keeps a table's other columns out of an operator's way."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REST = "rest_of_row"


def pack(docs: DataFrame, own: tuple[str, ...]) -> DataFrame:
    """The columns ``own``, and all others in one struct, whatever their names are."""
    rest = [F.col(f"`{c}`").alias(str(i)) for i, c in enumerate(docs.columns) if c not in own]
    return docs.select(*own, F.struct(F.lit(0).alias("none"), *rest).alias(REST))


def unpack(rows: DataFrame, docs: DataFrame, own: tuple[str, ...]) -> DataFrame:
    """``rows`` with the columns of ``docs`` in their order; columns that were added replace those of the same name."""
    added = [c for c in rows.columns if c not in own and c != REST]
    replaced = {c.lower() for c in added}
    columns = [(i, c) for i, c in enumerate(docs.columns) if c.lower() not in replaced]
    return rows.select(*[F.col(c) if c in own else F.col(f"{REST}.`{i}`").alias(c) for i, c in columns], *added)


def keeps_columns(*own: str) -> Callable:
    """For a function of documents that needs only the columns ``own``: all others come through unchanged."""

    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(docs: DataFrame, *args, **options) -> DataFrame:
            return unpack(operator(pack(docs, own), *args, **options), docs, own)

        return run

    return wrap
