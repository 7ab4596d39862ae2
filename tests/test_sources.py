import csv
import io
from datetime import datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from runframe.sources.folders import Tree, unpack_files
from runframe.sources.logger_files import last_records, parse_records, read_run_folders
from runframe.sources.tables import (
    MAX_CONFIGURATION_ROWS,
    collect_configuration_rows,
    read_sheet,
)
from tests.awkward import HEADER, LOGGER_FILES, SERIES_CSV
from tests.support import START, make_df, collect_sorted

# Synthetic CSV cells mapped to their expected parsed values.
TIMES = {
    "2024-03-01T09:00:00": START,
    "2024-03-01 09:00:00.25": START.replace(microsecond=250_000),
}
NUMBERS = {"1.5": 1.5, "-2e1": -20.0, " 7 ": 7.0}
JUNK = ["", "NaN", "OVER", "inf", 'a,"b"', ",", "2024-03-01"]

logger_tables = st.tuples(
    st.permutations(["time", "V (V)", "V (V)", "Pcal (psi)", "pcal (psi)", 'no,"te"']),
    st.lists(
        st.lists(st.sampled_from([*TIMES, *TIMES, *NUMBERS, *JUNK]), max_size=7),
        min_size=20,
    ),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)


@given(tables=st.lists(logger_tables, min_size=4, max_size=6))
def test_logger_files_are_parsed_by_header_across_csv_dialects(spark, tables):
    files, expected = [], []
    for file_index, (header, lines, line_terminator, quoting) in enumerate(tables):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
            [header, *lines]
        )
        files.append({"file_name": str(file_index), "file_content": buffer.getvalue()})
        for line_no, line in enumerate(lines, start=1):
            cells = dict(reversed(list(zip(header, line, strict=False))))
            readings = NUMBERS.get(cells.get("V (V)")), NUMBERS.get(
                cells.get("Pcal (psi)")
            )
            if cells.get("time") in TIMES and readings != (None, None):
                expected.append(
                    (str(file_index), line_no, TIMES[cells["time"]], *readings)
                )
    parsed_df = parse_records(make_df(spark, files, "heatup_files"), ["file_name"])
    assert (
        collect_sorted(
            parsed_df, "file_name", "line_no", "logged_at", "volts", "pressure"
        )
        == expected
    )


@pytest.mark.parametrize("piece_bytes", [7, 64])
def test_chunked_reads_match_whole_file_reads(spark, tmp_path, piece_bytes):
    for file_index, content in enumerate(LOGGER_FILES):
        (tmp_path / f"{file_index}.csv").write_bytes(content.encode())
    tree = Tree.list(spark, str(tmp_path))
    files_df = tree.read_headed()
    chunks_df = tree.read_headed(piece_bytes)
    assert chunks_df.count() > 3 * files_df.count() == 3 * len(LOGGER_FILES)
    for parse in (parse_records, partial(last_records, count=5)):
        assert collect_sorted(parse(chunks_df, ["file_path"])) == collect_sorted(
            parse(files_df, ["file_path"])
        )


def test_last_records_skips_trailing_invalid_lines(spark):
    contents = [
        *LOGGER_FILES,
        f"{HEADER}\n{SERIES_CSV}" + "2024-03-01T10:00:00,OVER,\n\n,1,1\n" * 500,
    ]
    rows = [
        {"file_name": str(file_index), "file_content": content}
        for file_index, content in enumerate(contents)
    ]
    files_df = make_df(spark, rows, "heatup_files")
    by_file = groupby(
        collect_sorted(parse_records(files_df, ["file_name"])), key=itemgetter(0)
    )
    expected = [
        record for _, file_records in by_file for record in list(file_records)[-4:]
    ]
    assert collect_sorted(last_records(files_df, ["file_name"], 4)) == expected


def test_unpack_preserves_special_file_names_and_rejects_path_traversal(spark):
    def make_files_df(*paths: str):
        rows = [{"file_path": path, "file_content": path[3:]} for path in paths]
        return make_df(spark, rows, "literature_files")

    files_df = make_files_df(
        "a/b.txt", "_a/.b", "x=1/50%25 + [ü]:*", "%_c", "deep/er/and/deeper/still.gz"
    )
    assert collect_sorted(
        Tree.list(spark, unpack_files(files_df, "odd names")).read()
    ) == collect_sorted(files_df)
    with pytest.raises(PySparkException, match="not a path inside"):
        unpack_files(make_files_df("../up"), "escape")


def test_run_discovery_ignores_paths_not_matching_naming_convention(spark, tmp_path):
    file_name = "2024-03-01T09-00-00.csv"
    for path in (
        f"7/{file_name}",
        f"7/old/{file_name}",
        f"notes/{file_name}",
        file_name,
        f"7/{file_name}.bak",
        "7/other.csv",
    ):
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text("time\n")
    runs_df = read_run_folders(spark, f"{tmp_path}/")
    assert collect_sorted(runs_df, "trial_id", "run_start") == [
        (7, datetime(2024, 3, 1, 9))
    ]


def test_trial_id_is_parsed_from_date_named_folder(spark, tmp_path):
    (tmp_path / "2024-03-01").mkdir()
    (tmp_path / "2024-03-01/2024-03-01T09-00-00.csv").write_text("time\n")
    assert collect_sorted(read_run_folders(spark, str(tmp_path)), "trial_id") == [
        (20240301,)
    ]


def test_read_sheet_maps_columns_by_header_and_enforces_schema(spark, tmp_path):
    (tmp_path / "coupons.csv").write_text("length_in,coupon\n0.5,A1\n")
    (tmp_path / "rod_sensors.csv").write_text("rod,pos_in\nR,near\n")
    (tmp_path / "trials.csv").write_text("trial_id,colour\n1,red\n")
    assert collect_sorted(read_sheet(spark, str(tmp_path), "coupons")) == [("A1", 0.5)]
    with pytest.raises(PySparkException, match="near"):
        read_sheet(spark, str(tmp_path), "rod_sensors").collect()
    with pytest.raises(ValueError, match="colour"):
        read_sheet(spark, str(tmp_path), "trials")


def test_configuration_table_over_row_limit_is_rejected(spark):
    with pytest.raises(ValueError, match="is configuration"):
        collect_configuration_rows(spark.range(MAX_CONFIGURATION_ROWS + 1), "numbers")
