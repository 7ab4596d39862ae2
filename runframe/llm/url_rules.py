"""URL allowlists and blocklists, matched on hashed expressions using only built-in Spark functions.

A *lookup expression* combines a suffix of a URL's host with a prefix of its path. A rule matches a
URL if and only if it equals one of these, so matching is an equi-join regardless of list size. The
join key is a short prefix of each expression's SHA-256, and the full digest then confirms the match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    explode,
    expr,
    inline,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    unhex,
    when,
)

from runframe.functions.labels import ascii_lower
from runframe.llm.corpus import materialize_and_clean_up
from runframe.operators.joins import join_details

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to a `/`, `?` or `#`; empty if absent."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path up to a `?` or `#`; empty if the URL is null or has no `://`."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return each page's `page_id`, `url`, `host`, `path`, best matching `rule` and `verdict`.

    `rules` has `host`, `path` and `verdict`. A rule matches URLs on its host or any subdomain whose
    path starts with the rule's path; a null path is treated as empty. The longest rule takes
    precedence. Ties prefer block over allow, then the longer host. Unmatched pages, including those
    without a URL, get a null rule and the default verdict. Rules without a host are ignored, and an
    unknown verdict fails the job.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"the default must be one of {VERDICTS}, and a prefix has 1 to 7 bytes"
        )
    prepared_rules = materialize_and_clean_up(_prepare_rules(rules), "url-rules")
    url = col("url")
    parsed = pages.select(
        "page_id", url, url_host(url).alias("host"), url_path(url).alias("path")
    )

    # Only host depths and path lengths used by some rule can match. Their number is bounded by the
    # length of the longest rule, and paths can be truncated to the longest rule path.
    host_depths, path_lengths = prepared_rules.agg(
        collect_set("depth"), collect_set("path_length")
    ).first()
    parsed = parsed.withColumn("stem", left("path", lit(max(path_lengths, default=0))))
    expressions = _generate_lookup_expressions(
        parsed.select("host", "stem").distinct(), host_depths, path_lengths
    )

    def get_hash_prefix(digest_col: str) -> Column:
        return conv(F.hex(substring(digest_col, 1, prefix_bytes)), 16, 10).cast(
            "bigint"
        )

    rules_by_prefix = prepared_rules.groupBy(
        get_hash_prefix("rule_digest").alias("prefix")
    ).agg(collect_list(struct("rule_digest", "precedence")).alias("candidates"))
    best_matches = (
        join_details(
            expressions.withColumn("prefix", get_hash_prefix("digest")),
            rules_by_prefix,
            ["prefix"],
        )
        .select("host", "stem", "digest", inline("candidates"))
        .where(col("digest") == col("rule_digest"))
        .groupBy("host", "stem")
        .agg(F.max("precedence").alias("winner"))
    )
    joined = join_details(
        parsed,
        materialize_and_clean_up(best_matches, "url-verdicts"),
        ["host", "stem"],
        "left",
    )
    verdict = coalesce("winner.verdict", lit(default))
    return joined.select(
        "page_id", "url", "host", "path", "winner.rule", verdict.alias("verdict")
    )


def _digest(host: Column, path: Column) -> Column:
    # A URL's host and path never contain "?", so it is an unambiguous separator.
    return unhex(sha2(concat(host, lit("?"), path), 256))


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules and compute each one's digest, host depth, path length and precedence."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    verdict = when(col("verdict").isin(*VERDICTS), col("verdict")).otherwise(
        raise_error(concat(lit("neither allow nor block: the rule for "), host, path))
    )
    precedence = struct(
        (length(host) + length(path)).alias("length"),
        verdict.alias("verdict"),
        length(host).alias("host_length"),
        concat(host, path).alias("rule"),
    )
    return (
        rules.where(host != "")
        .groupBy(
            _digest(host, path).alias("rule_digest"),
            size(split(host, r"\.")).alias("depth"),
            length(path).alias("path_length"),
        )
        .agg(F.max(precedence).alias("precedence"))
    )


def _generate_lookup_expressions(
    url_parts: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    def explode_values(values: list[int]) -> Column:
        return explode(lit(sorted(values)).cast("array<int>"))

    host_suffix = expr("substring_index(host, '.', -depth)")
    path_prefix = left("stem", "path_length")
    return (
        url_parts.withColumn("depth", explode_values(host_depths))
        .where(col("depth") <= size(split("host", r"\.")))
        .withColumn("path_length", explode_values(path_lengths))
        .where(col("path_length") <= length("stem"))
        .select("host", "stem", _digest(host_suffix, path_prefix).alias("digest"))
    )
