"""URL allowlist and blocklist matching by host and path, using only DataFrame functions.

Each URL is expanded into lookup expressions (a host suffix followed by a path prefix) that could equal a rule. These
are joined to the rules on a four-byte SHA-256 prefix, and each match is then verified against the full digest.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    expr,
    flatten,
    inline,
    left,
    lit,
    posexplode_outer,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
)

from alertsift.llm.columns import named, repeat_rows
from alertsift.operators.skew import lookup_join

VERDICTS = ("allow", "block")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _digest_prefix(digest_col: str, prefix_bytes: int) -> Column:
    return (
        conv(substring(digest_col, 1, 2 * prefix_bytes), 16, 10)
        .cast("long")
        .alias("short_digest")
    )


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small list of ``(verdict, host, path)`` tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(typed_rules))


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    keep: Sequence[str] = ("page_id",),
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Classify each row's ``url``. Return the ``keep`` columns plus ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path from there to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules_df`` has ``verdict``, ``host`` and ``path`` columns and may be of any size. A rule matches its host and all
    subdomains when the URL's path starts with the rule's path. The longest matching rule wins; ties prefer a block
    rule, then the lexicographically greater rule. If no rule matches, ``rule`` is null and the verdict is ``default``.
    Rules without a host or a known verdict are ignored, and a null path is treated as empty.

    Duplicate rows are preserved, and empty input produces empty output. Other columns not in ``keep`` are ignored,
    regardless of their names.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"the default must be one of {VERDICTS}, and a prefix has 1 to 7 bytes"
        )
    keep = [
        name for name in keep if name.lower() not in ("host", "path", "rule", "verdict")
    ]
    keep_aliases = [f"kept_{i}" for i in range(len(keep))]
    rules_df = _normalize_rules(rules_df)
    url = coalesce(col("url").cast("string"), lit(""))
    parsed_df = pages_df.select(
        *map(named, keep),
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)),
        regexp_extract(url, _HOST_AND_PATH, 2),
    ).toDF(*keep_aliases, "host", "path")

    exploded_df = parsed_df.select(
        "*",
        posexplode_outer(_url_lookup_expressions(rules_df)).alias(
            "place", "expression"
        ),
    )
    hashed_df = exploded_df.withColumn("digest", sha2("expression", 256)).drop(
        "expression"
    )
    lookup_df = rules_df.groupBy(_digest_prefix("digest", prefix_bytes)).agg(
        collect_set(
            struct(F.length("rule").alias("length"), "verdict", "rule", "digest")
        ).alias("candidates")
    )
    joined_df = lookup_join(
        hashed_df.select("*", _digest_prefix("digest", prefix_bytes)),
        lookup_df,
        "short_digest",
    )
    best_match = array_max(
        F.filter("candidates", lambda candidate: candidate["digest"] == col("digest"))
    )
    classified_df = joined_df.groupBy(*keep_aliases, "host", "path").agg(
        F.max(best_match).alias("winner"),
        expr("count_if(coalesce(place, 0) = 0) AS copies"),
    )
    verdict = coalesce("winner.verdict", lit(default))
    return (
        repeat_rows(classified_df, "copies")
        .select(*keep_aliases, "host", "path", "winner.rule", verdict)
        .toDF(*keep, "host", "path", "rule", "verdict")
    )


def _normalize_rules(rules_df: DataFrame) -> DataFrame:
    valid_df = rules_df.where(col("verdict").isin(*VERDICTS) & (col("host") != ""))
    normalized_df = valid_df.select(
        "verdict",
        _lower_ascii(col("host")).alias("host"),
        expr("coalesce(path, '') AS path"),
    )
    return normalized_df.selectExpr(
        "*", "host || path AS rule", "sha2(host || path, 256) AS digest"
    )


def _url_lookup_expressions(rules_df: DataFrame) -> Column:
    """Build a URL's lookup expressions, limited to the host label counts and path lengths that occur in the rules.

    The size of both collected lists is bounded by the length of the longest rule.
    """
    label_counts, path_lengths = rules_df.selectExpr(
        "collect_set(size(split(host, '[.]')))", "collect_set(length(path))"
    ).first()
    url_label_count = size(split("host", "[.]"))
    label_counts = F.filter(
        lit(sorted(label_counts)).cast("array<int>"),
        lambda count: count <= url_label_count,
    )
    path_lengths = F.filter(
        lit(sorted(path_lengths)).cast("array<int>"),
        lambda length: length <= F.length("path"),
    )

    def build_suffix_expressions(label_count: Column) -> Column:
        host_suffix = call_function(
            "substring_index", col("host"), lit("."), -label_count
        )
        return transform(
            path_lengths, lambda length: concat(host_suffix, left("path", length))
        )

    return flatten(transform(label_counts, build_suffix_expressions))
