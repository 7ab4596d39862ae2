"""Pipeline that cleans, mixes and tokenizes raw documents into token files.

Each stage takes the previous stage's output and the directory of auxiliary tables. All stages but
the last preserve the input schema, including any extra columns. Every stage accepts an empty
DataFrame; see `runframe.llm` for how other edge cases are handled.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from runframe import build_session
from runframe.llm import queries
from runframe.llm.corpus import materialize_and_clean_up
from runframe.llm.decontamination import drop_contaminated
from runframe.llm.simhash import drop_near_duplicates
from runframe.llm.toxicity import drop_toxic
from runframe.sinks.scratch import freeing_intermediates
from runframe.sources.tables import read_as_stored


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the labels. A no-op without toxic labels."""
    return drop_toxic(docs, queries.toxicity_model(docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per cluster, by lowest id. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain benchmark passages. Null and empty texts are kept."""
    return drop_contaminated(docs, read_as_stored(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard mix. Repeated rows keep their original id."""
    return queries.build_standard_mix(docs).documents()


def as_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write each row's token ids, then read them back and return their location and checksum.

    Null or empty text encodes to just the end token. `out` defaults to shared scratch space.
    """
    return queries.publish_tokens(docs, out)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("mixing", mixed),
    ("token_ids", as_token_files),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing to Parquet between stages."""
    docs = read_as_stored(spark, sf_dir, "documents")
    *preprocessing_stages, (_, encode) = STAGES
    for name, stage in preprocessing_stages:
        docs = materialize_and_clean_up(stage(spark, docs, sf_dir), name)
    return encode(spark, docs, sf_dir, out) if out else encode(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="new shared folder for the token files"
    )
    options = parser.parse_args(argv)
    with freeing_intermediates():
        result_df = run(build_session(), options.data, options.out)
        result_df.selectExpr("count(*) as documents", "sum(n_tokens) as tokens").show()


if __name__ == "__main__":
    main()
