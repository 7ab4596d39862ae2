"""Jobs that run the corpus operators with production settings on a directory of Parquet tables."""

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    inline,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from runframe.llm.context_tree import score_texts
from runframe.llm.corpus import in_fold, words
from runframe.llm.decontamination import flag_contaminated
from runframe.llm.mixing import Mix, mix_sources
from runframe.llm.quality import evaluate_quality
from runframe.llm.simhash import near_duplicate_groups
from runframe.llm.site_tree import extract_main_text
from runframe.llm.substrings import remove_repeats
from runframe.llm.token_files import read_checksums, write_tokens
from runframe.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from runframe.llm.url_rules import apply_url_rules
from runframe.operators.series import row_index, with_window_aggregates_by_range
from runframe.sinks.scratch import new_folder
from runframe.sources.tables import read_as_stored

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_BUDGET, MAX_EPOCHS = 1.5, 2.0
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
REPEAT_WORDS = 35
LANGUAGE_MODEL_FOLD, TOXICITY_FOLD = 1, 0


def sql_definition(job: str) -> str:
    """Return the equivalent DuckDB query for a job that has one in the `sql` directory."""
    return files(__package__).joinpath("sql", f"{job}.sql").read_text(encoding="utf-8")


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix that assigns weights round-robin to sources sorted by name, nulls last."""
    sources = docs.select("source").distinct()
    with_sort_keys = sources.selectExpr(
        "*", "source is null as unnamed", "coalesce(source, '') as name"
    )
    ranked = with_window_aggregates_by_range(
        with_sort_keys, [], ["unnamed", "name"], turn=row_index()
    )
    weight = lit(list(SOURCE_WEIGHTS))[col("turn") % len(SOURCE_WEIGHTS)]
    weights = ranked.select("source", weight.alias("weight"))
    return mix_sources(docs, weights, MIX_BUDGET, MAX_EPOCHS)


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, holding out one fold."""
    labels = read_as_stored(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.where(~in_fold(TOXICITY_FOLD)))


def publish_tokens(
    docs: DataFrame, out: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, and read back each document's `start`, `n_tokens` and `ids_crc32`."""
    spark = docs.sparkSession
    output_dir = out or new_folder(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_tokens(docs, output_dir, tokenizer_path, END_ID)
    return read_checksums(spark, output_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target in the standard mix."""
    report = build_standard_mix(read_as_stored(spark, data_dir, "documents")).report()
    sampled_words = (col("size") * col("n_copies")).alias("taken")
    return report.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "n_copies"
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = extract_main_text(read_as_stored(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def code_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a context tree model and a unigram baseline."""
    docs = read_as_stored(spark, data_dir, "documents")
    return score_texts(docs, learn=~in_fold(LANGUAGE_MODEL_FOLD)).select(
        "doc_id",
        (~col("learnt")).alias("held_out"),
        *(
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    return apply_url_rules(read_as_stored(spark, data_dir, "pages"), rules).drop("url")


def token_ids(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write all documents to token files and read back their offsets and checksums."""
    return publish_tokens(read_as_stored(spark, data_dir, "documents"), out)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with text from a benchmark item."""
    docs, benchmark = (
        read_as_stored(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base rules and the cutoffs calibrated for its language."""
    docs, labels = (
        read_as_stored(spark, data_dir, name) for name in ("documents", "labels")
    )
    return evaluate_quality(docs, labels).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_as_stored(spark, data_dir, "documents")
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return per-document word counts and a hash of what remains."""
    deduplicated = remove_repeats(
        read_as_stored(spark, data_dir, "documents"), REPEAT_WORDS
    )
    return deduplicated.withColumn("kept", words(col("text"))).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    docs = read_as_stored(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(docs, data_dir)).select(
        "doc_id",
        in_fold(TOXICITY_FOLD).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )
