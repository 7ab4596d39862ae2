"""Build a data folder of edge cases permitted by the table specifications.

Starting from the sample tables, it spreads keys so that short runs span many blocks, injects nulls
and NaNs, duplicates one line thousands of times, and adds edge-case files. All added content,
including the deliberately malformed text, is synthetic.
"""

import json
from datetime import timedelta
from pathlib import Path

from runframe.schemas import READINGS, ROD_SENSORS
from runframe.sources.tables import INPUT_SCHEMAS
from tests.support import (
    START,
    make_arrow_table,
    connect_duckdb,
    make_trial_entry,
    make_upload,
)

HEADER = "time,T0cal (C),T5cal (C)"
SERIES_CSV = "".join(
    f"2024-03-01T09:{n:02d}:00,{150 - 50 * 0.8**n:.3f},101\n" for n in range(30)
)

LOGGER_FILES = [
    "",
    "\n",
    "\ufeff",
    HEADER,
    f"{HEADER}\n{SERIES_CSV}\n\n",
    f"\n{HEADER}\n{SERIES_CSV}",
    f"\ufeff{HEADER}\r\n2024-03-01 09:00:00.5,1e2,-.5\r\n\r\n2024-03-01T09:00:01,,NaN",
    'note,"T0cal (C)",time,T0cal (C)\n"a, ""b"", c","1.5",2024-03-01T09:00:00,9\n"",2\n',
    f"{HEADER}\n2024-02-30T09:00:00,1,1\n2024-03-01,1,1\n2024-03-01T09:00:00Z,1,1\n",
    f"{HEADER}\n2024-03-01T09:00:00,inf,1e999\n2024-03-01T09:00:00,1.5d,7\n2024-03-01T09:00:00,7\n",
    "T0cal (C),,t0CAL (C),T0cal (F),T0cal,a (b) (c), time\n1,2,3,4,5,6,7,8\n",
    f"{HEADER}\n" + "2024-03-01T09:00:00,100.1,1\n" * 25,
]


def _make_project_json(*datasets: tuple[str, list]) -> str:
    entries = [
        {"name": name, "data": [{"value": xy} for xy in points]}
        for name, points in datasets
    ]
    return json.dumps({"datasetColl": entries}, indent=1)


_CURVE = [[3, 9], [1, 1], [2.5, 4], [2.5, 6], [2.5, 6], [-1, 2], [4, 0], [250, 900]]
_FIGURES = {
    "repeated": _make_project_json(
        ("a", _CURVE), ("A", _CURVE[:1]), ("a", []), ("b ", _CURVE), ("", _CURVE)
    ),
    "_ünï: 50%+x=[1]": _make_project_json(
        ("\U0001f525", _CURVE), ("Ａ", _CURVE), ('q", r\n', _CURVE)
    ),
    "no sets": _make_project_json(),
    "cut off": _make_project_json(("a", _CURVE))[:-2],
    "other": '{"version": 4}',
    "blank": "",
}
LITERATURE_FILES = {
    "_odd%41/paper.toml": '# year = "1"\r\nyear=1999\r\n\tpaper =  "a \\"b\\" \\\\ #c" # d\r\n',
    **{f"_odd%41/{name}/fig.toml": 'figure = "x"\nfig = ""' for name in _FIGURES},
    **{f"_odd%41/{name}/wpd_project.json": text for name, text in _FIGURES.items()},
    "_odd%41/deep/er/wpd_project.json": _make_project_json(("a", _CURVE)),
    "bare/paper.toml": "",
    "bare/f/fig.toml": "",
    "bare/f/wpd_project.json": _make_project_json(("a", _CURVE)),
    "orphan/f/fig.toml": 'fig = "1"',
    "orphan/f/wpd_project.json": _make_project_json(("a", _CURVE)),
    "paper.toml": 'year = "1"',
}

REMARKS = [
    "",
    " ",
    "\r",
    "a\r\nb\rc\n",
    '"',
    '""',
    "\\",
    "\\N",
    "null",
    "#x",
    "\ufeffé,\t",
    None,
]


def _make_file_change(
    change_id: int, file_index: int, minute: int, kind: str, content: str | None
) -> dict:
    return {
        "change_id": -change_id,
        "trial_id": 0,
        "file_name": f"2024-03-01T09-00-{file_index:02d}.csv",
        "changed_at": START + timedelta(minutes=minute),
        "change_kind": kind,
        "file_content": content,
    }


def _make_edge_case_rows() -> dict[str, list[dict]]:
    valid_names = [
        f"2024-03-01T09-00-{file_index:02d}.csv"
        for file_index in range(len(LOGGER_FILES))
    ]
    invalid_names = [
        "2024-13-01T09-00-00.csv",
        "2024-03-01T09-00-00.CSV",
        "_x.csv",
        ".csv",
        "a:b+%.csv",
    ]
    files = [
        *zip(valid_names, LOGGER_FILES, strict=True),
        *((name, LOGGER_FILES[4]) for name in invalid_names),
    ]
    null_readings = dict.fromkeys(READINGS)
    return {
        "run_records": [
            *(
                make_upload(line_no, trial_id)
                for trial_id in range(len(REMARKS))
                for line_no in (1, 2)
            ),
            *[make_upload(3, 0)] * 5000,
            make_upload(1, 0, START + timedelta(days=40), **null_readings),
            make_upload(
                1, 0, START + timedelta(microseconds=1), t_1=None, t_2=None, t_3=None
            ),
            make_upload(1, 1, START - timedelta(days=900), logged_at=None),
            make_upload(1, -(2**62), pressure=-999.0),
        ],
        "trials": [
            make_trial_entry(n, entry_id=-n - 1, remark=text, plot=True)
            for n, text in enumerate(REMARKS)
        ],
        "run_files": [
            {"trial_id": 0, "file_name": name, "file_content": text}
            for name, text in files
        ],
        "heatup_files": [
            {"file_name": name, "file_content": text} for name, text in files
        ],
        "literature_files": [
            {"file_path": path, "file_content": text}
            for path, text in LITERATURE_FILES.items()
        ],
        "run_file_changes": [
            _make_file_change(900, 4, 5, "delete", LOGGER_FILES[4]),
            _make_file_change(1, 4, 1, "put", LOGGER_FILES[6]),
            _make_file_change(800, 6, 1, "delete", None),
            _make_file_change(2, 6, 1, "put", LOGGER_FILES[4]),
            _make_file_change(3, 11, 1, "put", None),
            _make_file_change(4, 59, 1, "delete", None),
        ],
    }


def _inject_missing_values_sql(columns: tuple[str, ...], key_sql: str) -> str:
    return ", ".join(
        f"case hash({key_sql}, '{name}') % 400 when 0 then null when 1 then 'nan'::double"
        f" else {name} end as {name}"
        for name in columns
    )


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    sparse_trial_id_sql = "(trial_id - 20) * 1501 - 700 as trial_id"
    replacements = {
        "run_records": f"""{sparse_trial_id_sql},
            line_no * [1, 3000, 100000000][trial_id % 3 + 1] as line_no,
            run_start + to_days((hash(run_start) % 3)::int) as run_start,
            {_inject_missing_values_sql(READINGS, "trial_id, run_start, line_no")}""",
        "control_log": f"""
            make_timestamp(epoch_us(logged_at) + 200 * (epoch_us(logged_at) % 86400000000))
                as logged_at,
            {_inject_missing_values_sql((*ROD_SENSORS, "t_s_logged", "setpoint"), "session_id, logged_at")}""",
        **dict.fromkeys(
            ("trials", "run_files", "run_file_changes"), sparse_trial_id_sql
        ),
    }
    connection = connect_duckdb(source_dir)
    extra_rows = _make_edge_case_rows()
    for name in INPUT_SCHEMAS:
        connection.register("added", make_arrow_table(extra_rows.get(name, ()), name))
        projection = (
            f"* replace ({replacements[name]})" if name in replacements else "*"
        )
        query = f"select {projection} from {name} union all by name select * from added"
        connection.sql(
            f"copy ({query}) to '{output_dir}/{name}.parquet' (row_group_size 2048)"
        )
    return str(output_dir)
