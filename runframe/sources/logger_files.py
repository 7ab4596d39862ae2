"""Parse logger CSV files whose headers vary from file to file.

Spark's CSV reader applies one schema to all files by position, which silently mixes up channels
when columns are missing or reordered. Here each file's columns are resolved by name during the
scan, so any number of layouts is read in one pass without a shuffle.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    concat,
    concat_ws,
    exists,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    rtrim,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from runframe.operators.series import last_rows
from runframe.schemas import CHANGE_VERSION_SCHEMA, Schema, quote_identifier
from runframe.sources.folders import Tree, unpack_files

# The CSV header under which the rigs log each quantity.
HEADERS = {
    "logged_at": "time",
    "volts": "V (V)",
    "amps": "I (A)",
    **{f"t_{number}": f"T{number}cal (C)" for number in range(6)},
    **{f"t_w{number}": f"Tw{number}cal (C)" for number in (1, 2, 3)},
    "pressure": "Pcal (psi)",
}

_RUN_FILE_NAME_PATTERN = r"\A(\d{4}-\d\d-\d\d)T(\d\d)-(\d\d)-(\d\d)\.csv\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?\z"
_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_CSV_CELL_PATTERN = r'((?:"(?:[^"]++|"")*+")?+[^,]*+),'
_QUOTED_CELL_PATTERN = r'(?s)\A"(.*)"\z'
_TRIAL_FOLDER_PATTERN = r"\A(?:(-?\d+)|(\d{4})-(\d\d)-(\d\d))/[^/]+\z"
_PARSED_LINES_TYPE = """array<struct<
    index: int, logged_at: timestamp_ntz, values: array<double>, others: array<string>>>"""


@dataclass(frozen=True)
class Channels:
    """CSV headers for `logged_at` and each channel, plus the types of non-double channels."""

    headers: Mapping[str, str]
    types: Schema = field(default_factory=dict)

    @property
    def schema(self) -> dict[str, str]:
        names = (name for name in self.headers if name != "logged_at")
        return {name: self.types.get(name, "double") for name in names}

    @property
    def numbers(self) -> list[str]:
        return [name for name, dtype in self.schema.items() if dtype == "double"]

    @property
    def others(self) -> dict[str, str]:
        return {name: dtype for name, dtype in self.schema.items() if dtype != "double"}


STANDARD_CHANNELS = Channels(HEADERS)


def parse_run_start(file_name: str = "file_name") -> Column:
    """Parse the run's start time from a file name, or return null if it is not a run file name."""
    timestamp = regexp_replace(
        file_name, _RUN_FILE_NAME_PATTERN, "$1 $2:$3:$4"
    ).try_cast("timestamp_ntz")
    return when(col(file_name).rlike(_RUN_FILE_NAME_PATTERN), timestamp)


def filter_run_files(files: DataFrame) -> DataFrame:
    """Keep the files with a valid run file name and add `run_start`."""
    return files.withColumn("run_start", parse_run_start()).where(
        "run_start is not null"
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each file, with the content of deletions set to null."""
    latest = last_rows(
        changes, ["trial_id", "file_name"], list(CHANGE_VERSION_SCHEMA), 1
    )
    content = expr("if(change_kind = 'put', coalesce(file_content, ''), null)")
    return latest.withColumn("file_content", content)


def unpack_run_files(files: DataFrame) -> str:
    """Write a DataFrame of run files to one folder per trial and return the root path."""
    paths = concat_ws("/", "trial_id", "file_name")
    return unpack_files(files.withColumn("file_path", paths), "run-files")


def read_run_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `<trial_id>/<run start>.csv` files under a folder as input for `parse_records`.

    A trial's folder may also be named after its date: `2024-03-01` holds trial 20240301.
    """
    path = col("file_path")
    tree = Tree.list(spark, folder).where(
        path.endswith(".csv") & path.rlike(_TRIAL_FOLDER_PATTERN)
    )
    files = tree.read_headed().withColumns(
        {
            "trial_id": regexp_replace(
                "file_path", _TRIAL_FOLDER_PATTERN, "$1$2$3$4"
            ).try_cast("bigint"),
            "file_name": substring_index("file_path", "/", -1),
        }
    )
    return filter_run_files(files.where("trial_id is not null"))


def header_cells() -> Column:
    """Split the first line of `file_content` into cells. A blank line gives an empty array."""
    line = regexp_replace(substring_index("file_content", "\n", 1), "\\A\ufeff", "")
    return when(line.isin("", "\r"), array()).otherwise(_split_cells(line))


def parse_records(
    files: DataFrame, keep: Sequence[str], channels: Channels = STANDARD_CHANNELS
) -> DataFrame:
    """Parse the lines with a timestamp and at least one reading, retaining the `keep` columns.

    `line_no` counts all lines after the header. Duplicate headers resolve to the first occurrence.
    Missing and malformed cells become null, as does text that is empty or "NaN".
    """
    lines = _explode_lines(files, channels)
    return _to_typed_rows(
        lines, keep, _parse_record(col("text"), col("line_index"), channels), channels
    )


def last_records(
    files: DataFrame,
    keep: Sequence[str],
    count: int,
    channels: Channels = STANDARD_CHANNELS,
) -> DataFrame:
    """Return the last `count` rows of `parse_records` for each file.

    The `keep` columns must uniquely identify a file. Lines are parsed in reverse until enough
    records are found, so the cost of casting cells does not grow with the length of a run.
    """

    def with_index(text: Column, index: Column) -> Column:
        return struct(text.alias("text"), index.alias("index"))

    def append_record(acc: Column, line: Column) -> Column:
        appended = concat(acc, _parse_record(line["text"], line["index"], channels))
        return when(size(acc) < count, appended).otherwise(acc)

    reversed_lines = reverse(transform(_body_lines(), with_index))
    tail = aggregate(reversed_lines, array().cast(_PARSED_LINES_TYPE), append_record)
    records = _to_typed_rows(
        _with_column_indices(files, channels), keep, tail, channels
    )
    # Each split contributes its own last records, so the limit must be reapplied per file.
    has_splits = "lines_before" in files.columns
    return last_rows(records, keep, ["line_no"], count) if has_splits else records


def with_record_count(
    files: DataFrame, channels: Channels = STANDARD_CHANNELS
) -> DataFrame:
    """Add `n_records` to whole (unsplit) files."""
    records = F.filter(
        _body_lines(), lambda text, i: size(_parse_record(text, i, channels)) > 0
    )
    return _with_column_indices(files, channels).select(
        *files.columns, size(records).alias("n_records")
    )


def inspect_lines(
    files: DataFrame, keep: Sequence[str], channels: Channels = STANDARD_CHANNELS
) -> DataFrame:
    """Return `is_record` and `n_junk` for every line after the header, including blank lines.

    `n_junk` counts malformed readings: cells that are not empty, "NaN" or a finite number.
    """

    def is_malformed(cell: Column, value: Column) -> Column:
        return value.isNull() & ~cell.isin("", "NaN")

    lines = _explode_lines(files, channels).withColumn(
        "cells", _split_cells(col("text"))
    )
    parsed = lines.withColumns(_cast_cells(col("cells"), channels))
    malformed_flags = zip_with(_reading_cells(col("cells")), "values", is_malformed)
    return parsed.select(
        *keep,
        _is_record(struct("logged_at", "values", "others")).alias("is_record"),
        size(F.filter(malformed_flags, lambda flag: flag)).alias("n_junk"),
    )


def _with_column_indices(files: DataFrame, channels: Channels) -> DataFrame:
    """Add the zero-based indices of each file's timestamp and reading columns (-1 if missing)."""

    def find_index(name: Column) -> Column:
        return array_position("header", name).cast("int") - 1

    def find_indices(names: Iterable[str]) -> Column:
        headers = lit([channels.headers[name] for name in names]).cast("array<string>")
        return transform(headers, find_index)

    return files.withColumn("header", header_cells()).withColumns(
        {
            "time_place": find_index(lit(channels.headers["logged_at"])),
            "places": find_indices(channels.numbers),
            "other_places": find_indices(channels.others),
        }
    )


def _explode_lines(files: DataFrame, channels: Channels) -> DataFrame:
    indexed_lines = posexplode(_body_lines()).alias("line_index", "text")
    return _with_column_indices(files, channels).select("*", indexed_lines)


def _body_lines() -> Column:
    """Return the lines after the header. A trailing newline stays attached to the last line."""
    return F.slice(split("file_content", r"\n(?!\z)"), 2, 2**31 - 2)


def _split_cells(line: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unescaped = replace(
            regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), lit('""'), lit('"')
        )
        return when(cell.rlike(_QUOTED_CELL_PATTERN), unescaped).otherwise(cell)

    line = rtrim(line, lit("\r\n"))
    quote_aware_cells = regexp_extract_all(
        concat(line, lit(",")), lit(_CSV_CELL_PATTERN)
    )
    return when(line.contains('"'), transform(quote_aware_cells, unquote)).otherwise(
        split(line, ",")
    )


def _reading_cells(cells: Column) -> Column:
    return transform("places", lambda index: get(cells, index))


def _cast_cells(cells: Column, channels: Channels) -> dict[str, Column]:
    """Validate and cast a line's timestamp and readings.

    Formats are checked first because casts alone would also accept a bare date, "inf" or "1.5d".
    """

    def strict_cast(cell: Column, pattern: str, dtype: str) -> Column:
        return when(cell.rlike(pattern), cell).try_cast(dtype)

    def get_other_cell(index: int, dtype: str) -> Column:
        cell = get(cells, col("other_places")[index])
        return when(~cell.isin("", "NaN") & cell.try_cast(dtype).isNotNull(), cell)

    others = (
        get_other_cell(i, dtype) for i, dtype in enumerate(channels.others.values())
    )
    numbers = transform(
        _reading_cells(cells), lambda cell: strict_cast(cell, _NUMBER_PATTERN, "double")
    )
    return {
        "logged_at": strict_cast(
            get(cells, "time_place"), _TIMESTAMP_PATTERN, "timestamp_ntz"
        ),
        "values": transform(
            numbers, lambda value: when(F.abs(value) < math.inf, value)
        ),
        "others": array(*others).cast("array<string>"),
    }


def _is_record(line: Column) -> Column:
    has_value = exists(line["values"], isnotnull) | exists(line["others"], isnotnull)
    return line["logged_at"].isNotNull() & has_value


def _parse_record(text: Column, index: Column, channels: Channels) -> Column:
    """Return an array containing the parsed line if it is a valid record, else an empty array."""

    def to_struct(cells: Column) -> Column:
        fields = (
            value.alias(name) for name, value in _cast_cells(cells, channels).items()
        )
        return struct(index.alias("index"), *fields)

    return F.filter(transform(array(_split_cells(text)), to_struct), _is_record)


def _to_typed_rows(
    df: DataFrame, keep: Sequence[str], lines: Column, channels: Channels
) -> DataFrame:
    offset = "lines_before" if "lines_before" in df.columns else "0L"
    cells = {name: f"values[{i}]" for i, name in enumerate(channels.numbers)}
    cells |= {name: f"others[{i}]" for i, name in enumerate(channels.others)}
    casts = (
        f"cast({cells[name]} as {dtype}) as {quote_identifier(name)}"
        for name, dtype in channels.schema.items()
    )
    line_no = f"{offset} + index + 1 as line_no"
    return df.select("*", inline(lines)).selectExpr(*keep, line_no, "logged_at", *casts)
