"""Output tables with atomic commits, which stay readable if a job fails mid-write.

Every write goes to a new numbered folder, such as `000001-snapshot`, and becomes visible only once
it is committed with a `_COMPLETE` marker. A table is its latest committed snapshot plus the
committed deltas after it. Nothing is overwritten or deleted: folders before the latest snapshot are
left to the storage's retention policy. A table supports one writer at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, rank

from runframe.operators.reshape import conform_to_schema
from runframe.operators.sizing import estimated_bytes
from runframe.schemas import Schema, to_ddl
from runframe.sinks import exchange, filesystem

Verifier = Callable[[DataFrame], object]

_SNAPSHOT, _FOLDED = "snapshot", "folded"
_COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema.

    `partition_by` maps partition columns to the SQL expressions that compute them, and `sort_by`
    sorts the rows within each file. Together they enable partition pruning and row group skipping.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Mapping[str, str] = field(default_factory=dict)
    sort_by: Sequence[str] = ()

    def replace(self, df: DataFrame, verify: Verifier | None = None) -> Self:
        """Replace the table's contents with `df`, conformed to the schema.

        `verify` is called on the written rows. If it raises, the write is not committed.
        """
        folder = self._draft(conform_to_schema(df, self.schema), _SNAPSHOT)
        if verify:
            verify(self._read(folder))
        self._complete(folder)
        return self

    def read(self) -> DataFrame:
        return self._read(self.location())

    def read_as_stored(self) -> DataFrame:
        """Read the latest Parquet snapshot with the schema inferred from its files."""
        try:
            return self.spark.read.parquet(self.location())
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # An empty partitioned snapshot has no files to infer a schema from.
            return self._read(self.location())

    def location(self) -> str:
        """Return the path of the latest committed snapshot, for use by external tools."""
        return self._published_folders()[0]

    def folders(self) -> list[str]:
        """List the latest committed snapshot and the committed deltas after it, oldest first."""
        paths = []
        for name in reversed(self._numbered_names()):
            superseded = (
                paths and paths[0].endswith(_FOLDED) and not name.endswith(_SNAPSHOT)
            )
            if not superseded and filesystem.exists(
                self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}"
            ):
                paths.insert(0, f"{self.path}/{name}")
                if name.endswith(_SNAPSHOT):
                    break
        return paths

    def _published_folders(self) -> list[str]:
        if folders := self.folders():
            return folders
        raise FileNotFoundError(f"nothing has been published in {self.path}")

    def _numbered_names(self) -> list[str]:
        names = filesystem.list_names(self.spark, self.path)
        return sorted(
            (name for name in names if name.partition("-")[0].isdigit()),
            key=_parse_write_number,
        )

    def _draft(self, df: DataFrame, write_type: str) -> str:
        """Stage `df` in the next numbered folder, which readers ignore until it is committed."""
        write_number = (
            max(map(_parse_write_number, self._numbered_names()), default=0) + 1
        )
        folder = f"{self.path}/{write_number:06d}-{write_type}"
        self._write(df, folder)
        return folder

    def _complete(self, folder: str, note: str = "") -> None:
        filesystem.write_text_atomic(self.spark, folder, _COMMIT_MARKER, note)

    def _write(self, df: DataFrame, folder: str) -> None:
        if self.partition_by:
            df = df.withColumns(
                {name: expr(sql) for name, sql in self.partition_by.items()}
            )
            # Unlike a repartition, a rebalance splits a skewed partition across several tasks.
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        df.write.partitionBy(*self.partition_by).parquet(folder)

    def _read(self, folder: str, **extra: str) -> DataFrame:
        derived = {
            name: "string" for name in self.partition_by if name not in self.schema
        }
        return self.spark.read.schema(
            to_ddl({**self.schema, **extra, **derived})
        ).parquet(folder)


class CsvTable(Table):
    """A table stored as UTF-8 CSV with a header. Its files preserve row order."""

    def _write(self, df: DataFrame, folder: str) -> None:
        exchange.write_csv(df, folder)

    def _read(self, folder: str, **extra: str) -> DataFrame:
        return exchange.read_csv(self.spark, folder, {**self.schema, **extra})


class JsonDocument(Table):
    """A single row stored as one JSON object in one file."""

    def _write(self, df: DataFrame, folder: str) -> None:
        df.coalesce(1).write.json(folder, ignoreNullFields=False)

    def _read(self, folder: str, **extra: str) -> DataFrame:
        return self.spark.read.json(
            folder, to_ddl({**self.schema, **extra}), mode="FAILFAST"
        )


class SlicedTable(Table):
    """A table that supports selectively overwriting a slice, typically a partition."""

    def replace_where(self, condition: str, df: DataFrame) -> Self:
        """Replace the rows that match a SQL condition with the matching rows of `df`."""
        folder = self._draft(
            conform_to_schema(df, self.schema).where(condition), "slice"
        )
        self._complete(folder, note=condition)
        return self

    def read(self) -> DataFrame:
        base_folder, *slice_folders = self._published_folders()
        df = self._read(base_folder)
        for folder in slice_folders:
            condition = filesystem.read_text_file(self.spark, folder, _COMMIT_MARKER)
            df = df.where(f"({condition}) is not true").unionByName(self._read(folder))
        return df


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A merge-on-read table that supports upserts and deletes by key.

    A merge writes only the changes; readers resolve each key to its latest write. If `version`
    columns are set, the highest version takes precedence instead, so changes may arrive out of
    order. Merges are idempotent, which makes retries safe. Partition columns must be derived from
    the keys.
    """

    keys: Sequence[str]
    version: Sequence[str] = ()
    max_merges: int = 16

    def merge(self, upserts: DataFrame, deletes: DataFrame | None = None) -> DataFrame:
        """Atomically apply `upserts` and delete the keys that appear only in `deletes`.

        Returns the upserted rows as they were written.
        """
        changes = conform_to_schema(upserts, self.schema).withColumn(
            "_deleted", lit(False)
        )
        if deletes is not None:
            tombstones = conform_to_schema(
                deletes.select(*self.keys, *self.version), self.schema
            )
            changes = changes.unionByName(tombstones.withColumn("_deleted", lit(True)))
        folder = self._draft(changes, "merge")
        self._complete_merge(folder)
        return _drop_tombstones(self._read(folder, _deleted="boolean"))

    def merge_differences(
        self, old_df: DataFrame, new_df: DataFrame, verify: Verifier | None = None
    ) -> None:
        """Replace `old_df` with `new_df`, writing only the differences.

        `old_df` must be a subset of a table with one row per key. `verify` is called on the
        inserted and updated rows. If it raises, nothing is committed.
        """

        def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
            return conform_to_schema(df, self.schema).selectExpr(
                *self.keys, f"struct(*) as {name}"
            )

        changes = (
            pack_as_struct(old_df, "old")
            .join(pack_as_struct(new_df, "new"), list(self.keys), "full")
            .where("old is distinct from new")
            .selectExpr("inline(array(coalesce(new, old)))", "new is null as _deleted")
        )
        folder = self._draft(changes, "merge")
        if verify:
            verify(_drop_tombstones(self._read(folder, _deleted="boolean")))
        self._complete_merge(folder)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        return _drop_tombstones(self._latest())

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match `keys_df` on the key columns it contains.

        Partitions with no row in `keys_df` are pruned, so it must include the columns they are
        derived from. In the remaining partitions, files and row groups outside its key range are
        skipped.
        """
        join_keys = [key for key in self.keys if key in keys_df.columns]
        df = self.read()
        if not self.folders():
            return df
        partition_exprs = (
            f"collect_set(string({sql})) {name}"
            for name, sql in self.partition_by.items()
        )
        range_exprs = (
            f"array(string(min({key})), string(max({key}))) {key}" for key in join_keys
        )
        bounds = keys_df.selectExpr(*partition_exprs, *range_exprs).first()
        for name in self.partition_by:
            df = df.where(col(name).isin(bounds[name]))
        for key in join_keys:
            low, high = (lit(bound).cast(self.schema[key]) for bound in bounds[key])
            df = df.where(col(key).between(low, high))
        return df.join(keys_df.select(*join_keys).distinct(), join_keys, "semi")

    def compact(self) -> None:
        """Compact all deltas into one, or into a new snapshot if large relative to the current one.

        Versioned tombstones are retained so that late-arriving changes cannot restore deleted keys.
        """
        writes = self._writes()
        if _is_base_write_dominant(writes) and self.location().endswith(_SNAPSHOT):
            self._complete(self._draft(self._newest(writes[1:]), _FOLDED))
        else:
            self._complete(
                self._draft(self._latest() if self.version else self.read(), _SNAPSHOT)
            )

    def _complete_merge(self, folder: str) -> None:
        self._complete(folder)
        if len(self.folders()) > self.max_merges:
            self.compact()

    def _writes(self) -> list[DataFrame]:
        return [self._read(folder, _deleted="boolean") for folder in self.folders()]

    def _latest(self) -> DataFrame:
        writes = self._writes()
        if not writes:
            return conform_to_schema(
                self.spark.range(0).select(), {**self.schema, "_deleted": "boolean"}
            )
        base, *deltas = writes
        if not deltas:
            return base
        if not _is_base_write_dominant(writes):
            return self._newest(writes)
        # Avoid sorting all of a large snapshot: only the keys in the deltas need ranking.
        keys = [*self.partition_by, *self.keys]
        changed_keys = reduce(DataFrame.union, (df.select(*keys) for df in deltas))
        base_matches = [base.join(changed_keys, keys, "semi")] if self.version else []
        latest = self._newest([*base_matches, *deltas])
        return (
            base.join(changed_keys, keys, "anti")
            .unionByName(latest)
            .select(*base.columns)
        )

    def _newest(self, writes: Sequence[DataFrame]) -> DataFrame:
        indexed_writes = (
            df.withColumn("_write", lit(index)) for index, df in enumerate(writes)
        )
        latest_first = Window.partitionBy(*self.partition_by, *self.keys).orderBy(
            *map(desc, (*self.version, "_write")), "_deleted"
        )
        return (
            reduce(DataFrame.unionByName, indexed_writes)
            .withColumn("_rank", rank().over(latest_first))
            .where("_rank = 1")
            .drop("_write", "_rank")
        )


def _is_base_write_dominant(writes: Sequence[DataFrame]) -> bool:
    sizes = list(map(estimated_bytes, writes))
    return len(sizes) > 1 and sizes[0] > 4 * sum(sizes[1:])


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where("_deleted is not true").drop("_deleted")


def _parse_write_number(name: str) -> int:
    return int(name.partition("-")[0])
