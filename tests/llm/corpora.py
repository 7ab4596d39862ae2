"""Small test corpora. All texts, labels and addresses are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Column names that the operators use internally, for testing name collisions.
COLLIDING_COLUMNS = (
    "row key block shard size draw weight target score seed at cell fingerprint root start spans "
    "count n kept stratum scale host path rule verdict site layout parts words n_words toxic ids"
).split()

_SYLLABLES = "ka lo mi ne su ta re vo di pa shi gu fe ol an".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def table(spark: SparkSession, rows: list[tuple], **schema: str) -> DataFrame:
    """Create a DataFrame from tuples, padding missing trailing fields with nulls."""
    return make_df(
        spark, (dict(zip(schema, row, strict=False)) for row in rows), schema
    ).coalesce(3)


def with_colliding_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: lit("extra") for name in [*COLLIDING_COLUMNS, "a.b"]}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_colliding_columns(table(spark, rows, **DOCUMENT_SCHEMA))


def collect_multiset(rows: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


# Nulls in every column, empty and very long texts, special characters, and duplicate IDs and rows.
EDGE_CASE_DOCUMENTS = [
    (9001, None, None, None),
    (9002, "", "en", "a"),
    (9003, " \t\n\x0b\x0c\r ", "en", None),
    (None, generate_text("no id", 50), "en", "a"),
    (None, None, None, "b"),
    (9004, "One", None, "b"),
    (
        9005,
        "ÄÖ Éa\u00a0b \u2003 猫\x00x 😀 İx\x1cy <|endoftext|> it's IT'S. 12,5",
        "de",
        "é",
    ),
    (9006, generate_text("twice", 60), "en", "a"),
    (9006, generate_text("twice", 60), "en", "a"),
    (9007, generate_text("one id", 45), "en", "b"),
    (9007, generate_text("two texts", 45), "en", "b"),
    (-(2**63), generate_text("very long", 80_000), "en", "B"),
]
