"""Read and write a tokenised corpus as binary files of patched frame-of-reference (PFOR) blocks.

A corpus folder contains token files and a Parquet `manifest` that lists them in order, with the
token offset of each. Every task attempt writes its own files, and only those of the attempt that
Spark commits enter the manifest, so executor loss causes no gaps or duplicates. The file layout is:

    blocks of 128 ids    see `pfor`; documents can span blocks
    block index          the start offset of each block and the end offset of the last: 8 bytes each
    document index       each document's id, a non-null flag for the id, and its end token offset
    footer               the block count, the document count and the magic bytes `PFORTOK1`

Integers are little-endian. The two indexes allow random access to any document.
"""

import math
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from runframe.llm import pfor
from runframe.llm.corpus import materialize_and_clean_up, text_or_empty
from runframe.llm.tokenizing import build_text_encoder
from runframe.sinks.filesystem import exists, make_folder
from runframe.sources.folders import arrow_uri

MAGIC_BYTES = b"PFORTOK1"
TASK_BYTES = 80 * 2**20
FILE_TOKENS = 2**26

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])
_FOOTER_DTYPE = np.dtype([("n_blocks", "<i8"), ("n_docs", "<i8"), ("mark", "S8")])
_IDS_PER_BATCH = 2**11 * pfor.BLOCK_SIZE
_WRITE_RESULT_SCHEMA = (
    "part int, piece int, file string, n_docs bigint, n_tokens bigint"
)
_MANIFEST_SCHEMA = "file string, start bigint, n_docs bigint, n_tokens bigint"


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 95,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Write each document's token ids followed by `end_id` to a new folder on shared storage.

    Documents are sorted by ascending `doc_id`, with nulls last and ties broken by text hash. Null
    or empty text is written as just `end_id`, and duplicate rows are preserved. The writer rolls
    over to a new file after the document that brings the current one to `file_tokens`. Only the
    driver needs access to `tokenizer_file`.
    """
    spark = docs.sparkSession
    if not (0 <= end_id < 2**32 and 0 <= percentile <= 100):
        raise ValueError(
            "an id is an unsigned 32-bit number, and a percentile lies from 0 to 100"
        )
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a corpus")
    make_folder(spark, folder)
    folder_uri = arrow_uri(spark, folder)
    end_bytes = np.uint32(end_id).tobytes()
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, path), partition_id = (
            FileSystem.from_uri(folder_uri),
            TaskContext.get().partitionId(),
        )
        encode = build_text_encoder(tokenizer_json.value)
        documents = (
            (doc_id.as_py(), ids.as_py() + end_bytes)
            for batch in batches
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"]), strict=True)
        )
        for file_index, first_doc in enumerate(documents):
            filename = f"{partition_id:06d}-{file_index:03d}-{uuid.uuid4().hex}.pfor"
            with filesystem.open_output_stream(f"{path}/{filename}") as sink:
                counts = _write_file(
                    sink, chain([first_doc], documents), percentile, file_tokens
                )
            columns = [
                np.int32([partition_id]),
                np.int32([file_index]),
                [filename],
                *([n] for n in counts),
            ]
            yield pa.record_batch(
                columns, ["part", "piece", "file", "n_docs", "n_tokens"]
            )

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    cores = spark.sparkContext.defaultParallelism
    n_partitions = cores * max(1, math.ceil(n_bytes / TASK_BYTES / cores))
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sorted_df = texts.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    files = materialize_and_clean_up(
        sorted_df.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA), "token-files"
    )
    start = F.sum("n_tokens").over(Window.orderBy("part", "piece")) - col("n_tokens")
    manifest = files.select("file", start.alias("start"), "n_docs", "n_tokens")
    manifest.write.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` token offset within the corpus, and token `ids`."""

    def cast_to_int64(ids: pa.ListArray) -> dict:
        return {"ids": ids.cast(pa.list_(pa.int64()))}

    return _read_documents(spark, folder, cast_to_int64, "ids array<bigint>")


def read_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_tokens`, but return `n_tokens` and `ids_crc32` instead of `ids`.

    The checksum is computed over the token ids as little-endian 32-bit integers.
    """

    def compute_checksums(ids: pa.ListArray) -> dict:
        offsets = ids.offsets.to_numpy().astype(np.int64)
        flat_ids = ids.values.to_numpy()
        checksums = [
            zlib.crc32(flat_ids[start:end]) for start, end in pairwise(offsets)
        ]
        return {"n_tokens": np.diff(offsets), "ids_crc32": checksums}

    return _read_documents(
        spark, folder, compute_checksums, "n_tokens bigint, ids_crc32 bigint"
    )


def _read_documents(
    spark: SparkSession,
    folder: str,
    build_columns: Callable[[pa.ListArray], dict],
    schema: str,
) -> DataFrame:
    folder_uri = arrow_uri(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = FileSystem.from_uri(folder_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as source:
                for doc_ids, starts, ids in TokenFile(source).batches():
                    base_columns = {"doc_id": doc_ids, "start": starts + entry["start"]}
                    yield pa.record_batch(base_columns | build_columns(ids))

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    files = manifest.repartition(max(1, manifest.count()))
    return files.mapInArrow(read_files, f"doc_id bigint, start bigint, {schema}")


class TokenFile:
    """A random-access reader for an open token file."""

    def __init__(self, source: pa.NativeFile):
        self._source, self._unread = source, source.size()
        n_blocks, n_docs, magic = self._read_backwards(_FOOTER_DTYPE, 1)[0]
        if magic != MAGIC_BYTES:
            raise ValueError("not a token file, or one that was cut short")
        self.documents = self._read_backwards(_DOCUMENT_DTYPE, n_docs)
        self._block_starts = self._read_backwards(np.dtype("<i8"), n_blocks + 1)

    def _read_backwards(self, dtype: np.dtype, count: int) -> np.ndarray:
        n_bytes = dtype.itemsize * int(count)
        self._unread -= n_bytes
        return np.frombuffer(self._source.read_at(n_bytes, self._unread), dtype)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the non-empty range `[start, end)`, reading only their blocks."""
        first_block, skip = divmod(start, pfor.BLOCK_SIZE)
        offsets = self._block_starts[first_block : (end - 1) // pfor.BLOCK_SIZE + 2]
        data = self._source.read_at(int(offsets[-1] - offsets[0]), int(offsets[0]))
        return pfor.decode(data, offsets[:-1] - offsets[0])[skip : skip + end - start]

    def batches(self) -> Iterator[tuple[pa.Array, np.ndarray, pa.ListArray]]:
        """Yield document ids, start offsets and token ids in file order, in bounded batches."""
        split_indices = (
            np.flatnonzero(np.diff(self.documents["end"] // _IDS_PER_BATCH)) + 1
        )
        start = 0
        for batch in np.split(self.documents, split_indices):
            offsets = np.append(start, batch["end"])
            ids = pa.ListArray.from_arrays(
                offsets - start, self.ids(start, offsets[-1])
            )
            yield pa.array(batch["doc_id"].copy(), mask=~batch["has_id"]), offsets[
                :-1
            ], ids
            start = offsets[-1]


def _write_file(
    sink: pa.NativeFile,
    documents: Iterator[tuple[int | None, bytes]],
    percentile: float,
    file_tokens: int,
) -> tuple[int, int]:
    """Write documents until exhausted or the file is full; return the document and token counts."""
    doc_index = []
    block_sizes = [[0]]
    buffer = bytearray()
    n_tokens = 0

    def write_blocks() -> None:
        data, sizes = pfor.encode(
            np.frombuffer(buffer[: 4 * _IDS_PER_BATCH], np.uint32), percentile
        )
        del buffer[: 4 * _IDS_PER_BATCH]
        sink.write(data)
        block_sizes.append(sizes)

    for doc_id, ids in documents:
        buffer.extend(ids)
        n_tokens += len(ids) // 4
        doc_index.append((doc_id or 0, doc_id is not None, n_tokens))
        while len(buffer) > 4 * _IDS_PER_BATCH:
            write_blocks()
        if n_tokens >= file_tokens:
            break
    write_blocks()
    offsets = np.cumsum(np.concatenate(block_sizes), dtype="<i8")
    footer = np.array([(len(offsets) - 1, len(doc_index), MAGIC_BYTES)], _FOOTER_DTYPE)
    sink.write(
        b"".join(
            part.tobytes()
            for part in (offsets, np.array(doc_index, _DOCUMENT_DTYPE), footer)
        )
    )
    return len(doc_index), n_tokens
