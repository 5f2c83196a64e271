"""Parquet sinks: write-once tables, and merge-on-read tables that support upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rasterloom.functions.sql import aggregate
from rasterloom.storage import DEFAULT_STORAGE, to_hadoop_uri, to_absolute_uri

VERSION_COLUMN = "_version"

_SELF_CONTAINED_MARKER = "_SELF_CONTAINED"


def write_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a folder that does not exist yet, and return the stored table.

    String partition columns must not be null, since Spark stores null and "" in the same partition.
    """
    folder = to_hadoop_uri(folder)
    df.write.partitionBy(*partition_by).parquet(folder)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    string_columns = [
        name for name in partition_by if df.schema[name].dataType == StringType()
    ]
    return stored_df.selectExpr(
        *(
            f"coalesce({name}, '') AS {name}" if name in string_columns else name
            for name in df.columns
        )
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key.

    A merge appends only the changed rows, tagged with a version number, so its cost scales with the
    changes rather than the table. The highest version of a key is current. Merges are idempotent:
    replaying one after a crash only appends duplicates of existing rows.

    Every ``versions_per_epoch`` versions, a new subfolder starts with a snapshot of the current
    rows. Earlier subfolders are no longer read and can safely be expired.
    """

    folder: str
    keys: Sequence[str]
    schema: str
    versions_per_epoch: int = 100

    def merge(self, changes: DataFrame, version: int) -> None:
        """Upsert ``changes``, which must be unique by key. Usable as a ``foreachBatch`` callback."""
        epoch_uri = f"{to_absolute_uri(self.folder)}/epoch-{version // self.versions_per_epoch:08d}"
        self._append(changes, version, epoch_uri)
        if version and version % self.versions_per_epoch == 0:
            self._append(self.read(changes.sparkSession), version, epoch_uri)
            DEFAULT_STORAGE.write(f"{epoch_uri}/{_SELF_CONTAINED_MARKER}", [])

    def read(self, spark: SparkSession, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally semi-joined to the keys in ``matching``."""
        history_df = self.history(spark)
        if matching is not None:
            history_df = history_df.join(matching, matching.columns, "left_semi")
        value_columns = ", ".join(
            name
            for name in history_df.columns
            if name not in (*self.keys, VERSION_COLUMN)
        )
        latest_df = aggregate(
            history_df,
            self.keys,
            row=f"max_by(struct({value_columns}), {VERSION_COLUMN})",
        )
        return latest_df.select(*self.keys, "row.*")

    def history(self, spark: SparkSession) -> DataFrame:
        """Return all row versions from the latest snapshot onwards."""
        schema = StructType(
            [*StructType.fromDDL(self.schema), StructField(VERSION_COLUMN, LongType())]
        )
        if not (epoch_uris := self._live_epochs()):
            return spark.createDataFrame([], schema).where("false")
        return spark.read.schema(schema).parquet(*epoch_uris)

    def next_version(self, spark: SparkSession) -> int:
        return (
            self.history(spark)
            .selectExpr(f"coalesce(max({VERSION_COLUMN}) + 1, 0)")
            .first()[0]
        )

    def _append(self, df: DataFrame, version: int, epoch_uri: str) -> None:
        columns = StructType.fromDDL(self.schema).names
        df.selectExpr(*columns, f"{version}L AS {VERSION_COLUMN}").write.mode(
            "append"
        ).parquet(epoch_uri)

    def _live_epochs(self) -> list[str]:
        """List the epoch subfolders, newest first, back to the latest one with a full snapshot."""
        epoch_uris = []
        for name in reversed(DEFAULT_STORAGE.names_in(self.folder)):
            epoch_uris.append(f"{to_absolute_uri(self.folder)}/{name}")
            if DEFAULT_STORAGE.exists(f"{epoch_uris[-1]}/{_SELF_CONTAINED_MARKER}"):
                break
        return epoch_uris
