"""Convert between directory trees of text files and (`file_path`, `file_content`) DataFrames.

Spark's built-in readers list a tree in one process, and skip empty files and names that start with
"_" or ".". Here the executors list and read files through pyarrow, so every entry is included under
its original name.
"""

import io
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, regexp_count

from runframe.operators.sizing import ensure_parallelism
from runframe.sinks import filesystem
from runframe.sinks.scratch import materialise, new_folder

SPLIT_BYTES = 4 * 2**20

_TASK_BYTES = 64 * 2**20
_OPEN_COST_BYTES = 32 * 2**10
_ENTRY_TYPE = pa.struct(
    {"file_path": pa.string(), "file_size": pa.int64(), "modified_ns": pa.int64()}
)


@dataclass(frozen=True)
class Tree:
    """A recursive folder listing, whose `entries` have `file_path`, `file_size` and `modified_ns`.

    Paths are relative and separated by "/". Subfolders have a trailing "/" and a null size.
    `read_cost` and `largest` (the maximum file size) are in bytes and describe the unfiltered tree.
    """

    uri: str
    entries: DataFrame
    read_cost: int
    largest: int

    @classmethod
    def list(cls, spark: SparkSession, folder: str, levels: int = 1) -> "Tree":
        """List a folder by distributing `levels` levels of subfolders to tasks, then recursing."""
        if not filesystem.exists(spark, folder):
            raise FileNotFoundError(f"there is no folder {folder}")
        uri = arrow_uri(spark, folder)
        n_tasks = spark.sparkContext.defaultParallelism
        root = spark.range(1, numPartitions=1).selectExpr(
            "'' file_path", "id size", "id modified"
        )
        entries = _expand_folders(root, uri, depth=0, recursive=levels == 0)
        for depth in range(1, levels + 1):
            repartitioned = entries.repartition(n_tasks, "file_path")
            entries = _expand_folders(
                repartitioned, uri, depth, recursive=levels == depth
            )
        size = col("file_size")
        observation = Observation()
        metrics = F.sum(size + _OPEN_COST_BYTES).alias("read_cost"), F.max(size).alias(
            "largest"
        )
        entries = materialise(
            entries.where("file_path != ''").observe(observation, *metrics), "listing"
        )
        return cls(
            uri,
            entries,
            **{name: value or 0 for name, value in observation.get.items()},
        )

    def where(self, condition: Column | str) -> "Tree":
        return replace(self, entries=self.entries.where(condition))

    def read(self) -> DataFrame:
        """Return one row per file, with its full content."""
        return self._pieces(2**62).select("file_path", "file_content")

    def read_pieces(self, split_bytes: int = SPLIT_BYTES) -> DataFrame:
        """Return one row per fixed-size split, with its `offset` and the lines that start in it.

        The result is deterministic: it depends only on the files' paths and bytes.
        """
        return self._pieces(split_bytes).drop("header")

    def read_headed(self, split_bytes: int = SPLIT_BYTES) -> DataFrame:
        """Read files that start with a header line as `file_path` and `file_content`.

        Files up to `split_bytes` produce one row each. Larger files are read in parallel and
        produce one row per split, each starting with the header. If the tree has such a file, an
        extra `lines_before` column gives the line offset of each split.
        """
        if self.largest <= split_bytes:
            return self.read()
        is_large = col("file_size") > split_bytes
        splits = materialise(self.where(is_large)._pieces(split_bytes), "file-pieces")
        n_lines = regexp_count("file_content", lit("\n"))
        file_window = Window.partitionBy("file_path").orderBy("offset")
        lines_before = greatest(
            F.sum("n_lines").over(file_window) - col("n_lines") - 1, lit(0)
        )
        line_counts = splits.select("file_path", "offset", n_lines.alias("n_lines"))
        line_offsets = line_counts.withColumn("lines_before", lines_before)
        # Materialised text can look small enough to broadcast, which would put it all in one task.
        with_headers = splits.join(
            line_offsets.hint("shuffle_hash"), ["file_path", "offset"]
        ).selectExpr(
            "file_path", "header || file_content as file_content", "lines_before"
        )
        return (
            self.where(~is_large)
            .read()
            .selectExpr("*", "0L as lines_before")
            .union(with_headers)
        )

    def _pieces(self, split_bytes: int) -> DataFrame:
        """Read files in splits, setting `header` on every split after a file's first."""
        uri = self.uri
        files = self.entries.where("file_size is not null")

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (fs, root), rows, buffered_bytes = FileSystem.from_uri(uri), [], 0
            for batch in batches:
                for split in batch.to_pylist():
                    with fs.open_input_file(f"{root}/{split['file_path']}") as file:
                        header, lines = _read_split_lines(
                            file, split["offset"], split_bytes
                        )
                    rows.append(split | {"header": header, "file_content": lines})
                    if (buffered_bytes := buffered_bytes + len(lines)) >= SPLIT_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

        parallelism = files.sparkSession.sparkContext.defaultParallelism
        offsets = f"explode(sequence(0L, greatest(file_size - 1, 0), {split_bytes}L)) as offset"
        splits = (
            files.selectExpr("file_path", offsets)
            .repartition(
                max(parallelism, self.read_cost // _TASK_BYTES), "file_path", "offset"
            )
            .mapInArrow(
                read_splits,
                "file_path string, offset bigint, header binary, file_content binary",
            )
        )
        string_columns = {
            name: col(name).cast("string") for name in ("header", "file_content")
        }
        return splits.withColumns(string_columns)


def arrow_uri(spark: SparkSession, folder: str) -> str:
    """Return a pyarrow-compatible URI for a folder."""
    return re.sub(r"\As3[an]:", "s3:", filesystem.qualified_uri(spark, folder))


def _expand_folders(
    entries: DataFrame, uri: str, depth: int, recursive: bool
) -> DataFrame:
    """Return `entries` plus the contents of its folders at the given `depth`."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            children = []
            for path in batch["file_path"].to_pylist():
                if path.count("/") == depth and f"/{path}".endswith("/"):
                    selector = FileSelector(
                        f"{root}/{path}".rstrip("/"), recursive=recursive
                    )
                    for entry in fs.get_file_info(selector):
                        relative_path = entry.path.removeprefix(f"{root}/")
                        if entry.type == FileType.File:
                            children.append((relative_path, entry.size, entry.mtime_ns))
                        elif entry.type == FileType.Directory:
                            children.append((f"{relative_path}/", None, None))
            yield batch.rename_columns(_ENTRY_TYPE.names).cast(pa.schema(_ENTRY_TYPE))
            yield pa.RecordBatch.from_struct_array(pa.array(children, _ENTRY_TYPE))

    schema = "file_path string, file_size bigint, modified_ns bigint"
    return entries.mapInArrow(list_folders, schema)


def _read_split_lines(
    file: pa.NativeFile, offset: int, length: int
) -> tuple[bytes, bytes]:
    """Return the header line (empty at offset 0) and the lines that start in the byte range."""
    if offset == 0 and file.size() <= length:
        return b"", file.read()
    reader, header = io.BufferedReader(file), b""
    if offset:
        header = reader.readline()
        reader.seek(offset - 1)
        length -= len(reader.readline()) - 1
    return header, reader.read(length - 1) + reader.readline() if length > 0 else b""


def unpack_files(files: DataFrame, purpose: str) -> str:
    """Write (`file_path`, `file_content`) rows as files in a new shared folder and return its path.

    The executors write the files, and task retries are idempotent. A path that would escape the
    folder fails the job.
    """
    spark = files.sparkSession
    folder = new_folder(spark, purpose)
    filesystem.make_folder(spark, folder)
    uri = arrow_uri(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), created_dirs = FileSystem.from_uri(uri), {""}
        for batch in batches:
            for path, content in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            ):
                if {"", ".", ".."} & set(path.split("/")):
                    raise ValueError(f"{path!r} is not a path inside a folder")
                if (parent := path.rpartition("/")[0]) not in created_dirs:
                    fs.create_dir(f"{root}/{parent}")
                    created_dirs.add(parent)
                with fs.open_output_stream(
                    f"{root}/{path}", compression=None
                ) as stream:
                    stream.write((content or "").encode())
            yield batch.select(["file_path"])

    repartitioned = ensure_parallelism(files.select("file_path", "file_content"))
    repartitioned.mapInArrow(write_files, "file_path string").write.format("noop").mode(
        "append"
    ).save()
    return folder
