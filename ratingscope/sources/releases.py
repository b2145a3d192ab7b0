"""Tables that change together: readers see all of the old ones or all of the new ones.

A table set is a folder.  Every write goes to new files below it, and a release
names for each table the files that make it up, together with how far the change
feed had been taken in.  A release becomes current when its own small file list
is committed, so a job that stops anywhere leaves the last release as it was,
and the next run goes on from the position saved there.  Releases share the
files that did not change, and earlier ones stay readable.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingscope.sources.sinks import committed_folders
from ratingscope.sources.tables import storage_path

BUCKET = "bucket="
_LIST_SCHEMA = "table_name string, part string, path string, schema string, position long"


@dataclass
class Release:
    """One state of all tables: per table its schema and the path of each part."""

    number: int = 0
    position: int | None = None
    schemas: dict[str, StructType] = field(default_factory=dict)
    parts: dict[str, dict[str, str]] = field(default_factory=dict)


class TableSet:
    """Reads and publishes the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def numbers(self) -> list[int]:
        """Numbers of all committed releases, in order."""
        return sorted(map(int, committed_folders(self.spark, os.path.join(self.root, "releases"), "release=")))

    def release(self, number: int | None = None) -> Release | None:
        """A release by number, or the current one; None when nothing has been published."""
        if number is None:
            number = max(self.numbers(), default=None)
            if number is None:
                return None
        rows = self.spark.read.schema(_LIST_SCHEMA).parquet(self._list_path(number)).collect()
        found = Release(number, rows[0]["position"])
        for row in rows:
            found.schemas[row["table_name"]] = StructType.fromDDL(row["schema"])
            parts = found.parts.setdefault(row["table_name"], {})
            if row["path"] is not None:
                parts[row["part"]] = row["path"]
        return found

    def _list_path(self, number: int) -> str:
        return os.path.join(self.root, "releases", f"release={number}")

    def read(self, name: str, release: int | Release | None = None, parts: list[str] | None = None) -> DataFrame:
        """A table as of a release (by default the current one), or only some of its parts."""
        found = release if isinstance(release, Release) else self.release(release)
        if found is None or name not in found.parts:
            raise ValueError(f"{name} has not been published in {self.root}")
        paths = [os.path.join(self.root, path) for part, path in found.parts[name].items() if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], found.schemas[name])
        return self.spark.read.schema(found.schemas[name]).parquet(*paths)

    def write(self, release: Release, name: str, rows: DataFrame, bucket: str | None = None) -> None:
        """Write ``rows`` to new files and make them part of a release that is not published yet.

        With a ``bucket`` column only the buckets that occur in ``rows`` are replaced.
        Rows are written where they are, so deal them by bucket first to get few files.
        """
        folder = os.path.join("tables", name, uuid.uuid4().hex[:12])
        path = os.path.join(self.root, folder)
        if bucket is None:
            rows.write.parquet(path)
            release.parts[name] = {"": folder}
        else:
            rows.write.partitionBy(bucket).parquet(path)
            files, location = storage_path(self.spark, path)
            written = [s.getPath().getName() for s in files.listStatus(location) if s.isDirectory()]
            release.parts.setdefault(name, {}).update({b.split("=")[1]: os.path.join(folder, b) for b in written})
            rows = rows.drop(bucket)
        release.schemas[name] = rows.schema

    def publish(self, release: Release, position: int | None) -> Release:
        """Make a release current.  Of two runs that publish at the same time, one fails and changes nothing."""
        release.number, release.position = release.number + 1, position
        ddl = {name: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
               for name, schema in release.schemas.items()}
        rows = [(name, part, path, ddl[name], position) for name, parts in release.parts.items()
                for part, path in (parts or {"": None}).items()]
        self.spark.createDataFrame(rows, _LIST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
            self._list_path(release.number))
        return release


def table_changes(older: DataFrame, newer: DataFrame, key: list[str]) -> DataFrame:
    """Keys whose rows differ between two states of a table, with ``change`` and both rows.

    ``change`` is ``added``, ``removed`` or ``changed``; ``before`` and ``after``
    hold the other columns.  Nulls are equal to each other, and so are numbers
    that differ only by rounding.
    """
    values = [f for f in older.schema.fields if f.name not in key]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*key, F.struct(*[f.name for f in values]).alias(name))

    def same(f) -> F.Column:
        a, b = F.col(f"before.{f.name}"), F.col(f"after.{f.name}")
        near = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)) if f.dataType.typeName() in ("double", "float") else F.lit(False)
        return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))

    unchanged = F.lit(True)
    for f in values:
        unchanged = unchanged & same(f)
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(~unchanged, "changed")
    rows = side(older, "before").join(side(newer, "after"), key, "full")
    return rows.select(*key, change.alias("change"), "before", "after").filter("change is not null")
