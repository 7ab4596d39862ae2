"""Test that the README lists every job and that its examples run."""

import re
import shutil
import tomllib
from pathlib import Path

from runframe import Free, Settings
from runframe.jobs import JOBS

README = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")


def extract_code_blocks(language: str) -> str:
    return "\n".join(re.findall(rf"```{language}\n(.*?)```", README, re.DOTALL))


def test_readme_lists_every_job():
    assert [name for name in JOBS if f"`{name}`" not in README] == []


def test_settings_example_is_valid():
    settings = Settings.from_mapping(tomllib.loads(extract_code_blocks("toml")))
    assert settings.rod.material == "brass" and isinstance(settings.fit["k"], Free)


def test_python_examples_run(spark, sample_dir, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{sample_dir}/run_records.parquet", tmp_path / "inbox")
    namespace = {
        "data_dir": sample_dir,
        "work_dir": tmp_path,
        "inbox_dir": f"{tmp_path}/inbox",
    }
    exec(extract_code_blocks("python"), namespace)
    stdout = capsys.readouterr().out
    assert "rising" in stdout and "n_alarms" in stdout
