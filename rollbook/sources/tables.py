"""Typed loading of the stored tables.

A :class:`Tables` bundle maps table names to lazy DataFrames.  Tables are read
with their declared schema (never inferred), one Parquet file or folder per
table under a root folder: ``<root>/<name>.parquet``.  Change operators return
a new bundle with some tables replaced, so a whole batch of changes is one
lazy plan until it is written.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from rollbook.schema import PRIMARY_KEY, SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of one table under a root folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables(Mapping):
    """An immutable bundle of named, lazily read tables."""

    def __init__(self, spark: SparkSession, root: str | None = None, frames=None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as err:
            raise AttributeError(name) from err

    def __iter__(self):
        names = set(self._frames)
        if self.root is not None:
            names |= set(SCHEMAS)
        return iter(sorted(names))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def replace(self, **frames: DataFrame) -> Tables:
        """A new bundle with the given tables swapped in."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)

    def used_ids(self, name: str) -> DataFrame:
        """The ids that new rows of a table must exceed: those stored, and the highest ones since deleted.

        The latter come from an ``issued_id`` frame (table, id) where the bundle has one.
        """
        ids, issued = self[name].select(PRIMARY_KEY[name]), self.get("issued_id")
        return ids if issued is None else ids.union(issued.where(issued.table == name).select("id"))

    def select(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}


def load_tables(spark: SparkSession, root: str) -> Tables:
    """A bundle reading every known table from ``root`` on first use."""
    return Tables(spark, root)
