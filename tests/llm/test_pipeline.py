"""The toxic word used in these tests is synthetic."""

import os
import re
import struct
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from runframe.llm import queries
from runframe.llm.corpus import materialize_and_clean_up
from runframe.llm.token_files import read_checksums
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    documents,
    generate_text,
    table,
)
from tests.support import assert_same_rows

CLEAN_DOCS = [(n, generate_text(n, 300), "en", "abc"[n % 3]) for n in range(120)]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 80)} blorgface {generate_text(-n, 9)}", "en", "a")
    for n in range(200, 240)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1], "en", "b"),
    (301, CLEAN_DOCS[1][1].upper() + " more", "en", "b"),
]
CONTAMINATED_DOC = (
    400,
    f"{generate_text(400, 50)} {generate_text('item', 20)} {generate_text(401, 50)}",
    "en",
    "c",
)


def write_data_folder(spark, data_dir, rows, labels) -> str:
    tables = {
        "documents": documents(spark, rows),
        "labels": table(spark, labels, doc_id="bigint", toxic="int"),
        "benchmark": table(
            spark, [(1, generate_text("item", 20))], item_id="bigint", text="string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    labels = [(row[0], 0) for row in CLEAN_DOCS] + [
        (row[0], 1) for row in TOXIC_DOCS[:30]
    ]
    data_dir = write_data_folder(
        spark,
        tmp_path,
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            *EDGE_CASE_DOCUMENTS,
        ],
        labels,
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize_and_clean_up(stage(spark, stage_dfs[-1], data_dir), name)
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    raw, non_toxic, deduplicated, decontaminated, mixed, encoded = (
        collect_multiset(df, "doc_id") for df in stage_dfs
    )
    assert raw - non_toxic == {(row[0],): 1 for row in TOXIC_DOCS}
    assert non_toxic - deduplicated == {
        (doc_id,): 1 for doc_id in (300, 301, 9002, 9003, None, 9006)
    }
    assert deduplicated - decontaminated == {(400,): 1}
    assert (
        mixed.keys() <= decontaminated.keys()
        and mixed <= decontaminated + decontaminated
        and mixed.total() > decontaminated.total()
    )
    assert encoded == mixed

    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in stage_dfs[-2].select("doc_id", "text").collect():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected[doc_id, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))] += 1
    assert (
        collect_multiset(stage_dfs[-1], "doc_id", "n_tokens", "ids_crc32") == expected
    )
    corpus_pipeline.main([f"--data={data_dir}", f"--out={data_dir}/tokens"])
    assert collect_multiset(
        read_checksums(spark, f"{data_dir}/tokens")
    ) == collect_multiset(stage_dfs[-1])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], [])).count()
        == 0
    )


@pytest.mark.parametrize("job", [queries.url_verdicts, queries.repeated_passages])
def test_jobs_match_sql_definitions(spark, sample_dir, job):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.sql(
            f"create view {name} as select * from '{sample_dir}/{name}.parquet'"
        )
    expected = connection.sql(queries.sql_definition(job.__name__)).to_arrow_table()
    assert_same_rows(job(spark, sample_dir), expected)


def test_readme_example_runs(spark, sample_dir, capsys):
    readme = (
        Path(corpus_pipeline.__file__)
        .with_name("README.md")
        .read_text(encoding="utf-8")
    )
    (example,) = re.findall(r"```py\n(.*?)```", readme, re.DOTALL)
    exec(example, {"spark": spark, "data_dir": sample_dir})
    stdout = capsys.readouterr().out
    assert "sentence" in stdout and "n_removed" in stdout
