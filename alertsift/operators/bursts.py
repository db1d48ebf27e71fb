"""Burst features: activity counts per source and clock hour.

An alert's counts cover its whole hour, including later alerts, so they are final only once all of that hour's alerts
have arrived.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, isnotnull, struct, when

from alertsift.functions.text import parse_decimal
from alertsift.functions.times import hour_key
from alertsift.operators.features import RULE_FEATURES, rule_features
from alertsift.operators.skew import find_skewed_keys
from alertsift.session import get_shuffle_partitions

BURST_FEATURES = ("src_hourly_count", "src_distinct_dstport_hour", "pair_hourly_count")
# These leak the label: they mostly identify where labelled attacks were staged, so a model would overfit to the lab.
LEAKY_FEATURES = ("is_nmap", "src_private", "dst_private")
FOREST_FEATURES = tuple(
    name for name in (*RULE_FEATURES, *BURST_FEATURES) if name not in LEAKY_FEATURES
)

SOURCE_HOUR_KEY = ["srcip", "hour_key"]
PAIR_HOUR_KEY = [*SOURCE_HOUR_KEY, "dstip"]

# 4,096 HyperLogLog registers give a standard error of 1.6%, and near-exact counts at low cardinality.
SKETCH_BITS = 12

_HAS_SOURCE_AND_HOUR = "srcip != '' AND hour_key IS NOT NULL"


def _with_hour_and_port(events_df: DataFrame) -> DataFrame:
    return events_df.selectExpr(
        "*", f"{hour_key('ts')} AS hour_key", f"{parse_decimal('dstport')} AS port"
    )


def select_source_activity(events_df: DataFrame, *also: str) -> DataFrame:
    """Select the source, hour, destination and numeric port of alerts that have a source and a timestamp."""
    return (
        _with_hour_and_port(events_df)
        .where(_HAS_SOURCE_AND_HOUR)
        .selectExpr(*PAIR_HOUR_KEY, "port", *also)
    )


def with_burst_features(events_df: DataFrame) -> DataFrame:
    """Add the ``BURST_FEATURES`` with a single shuffle of the rows. Alerts without a source or a timestamp get zeros.

    A non-skewed source-hour is counted with window functions in one task. A skewed one is salted by destination, which
    keeps its pair counts correct, and a skewed source-destination pair is salted further by id. Counts that salting
    invalidates come from ``_with_skewed_key_counts`` instead.
    """
    df = _with_skewed_key_counts(_with_hour_and_port(events_df))
    salt_expr = f"""CASE
        WHEN ({_HAS_SOURCE_AND_HOUR}) IS NOT TRUE THEN xxhash64(id)
        WHEN _alerts IS NULL THEN xxhash64(srcip, hour_key)
        WHEN _pair_alerts IS NULL THEN xxhash64(srcip, hour_key, dstip)
        ELSE xxhash64(id) END"""
    port_window = "PARTITION BY _lane, srcip, hour_key ORDER BY port NULLS LAST"
    dstip_window = "PARTITION BY _lane, srcip, hour_key ORDER BY dstip"
    unbounded_window = (
        f"{dstip_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    counts_df = (
        df.selectExpr("*", f"{salt_expr} AS _lane")
        .selectExpr(
            "*", f"if(port IS NULL, 0, dense_rank() OVER ({port_window})) AS _port_rank"
        )
        .selectExpr(
            "*",
            f"count(*) OVER ({unbounded_window}) AS _in_lane",
            f"max(_port_rank) OVER ({unbounded_window}) AS _ports_in_lane",
            f"count(*) OVER ({dstip_window}) - rank() OVER ({dstip_window}) + 1 AS _pair_in_lane",
        )
    )
    return counts_df.selectExpr(
        *(f"`{name}`" for name in events_df.columns),
        f"if({_HAS_SOURCE_AND_HOUR}, coalesce(_alerts, _in_lane), 0) AS src_hourly_count",
        f"if({_HAS_SOURCE_AND_HOUR}, coalesce(_ports, _ports_in_lane), 0) AS src_distinct_dstport_hour",
        f"if({_HAS_SOURCE_AND_HOUR} AND dstip IS NOT NULL, coalesce(_pair_alerts, _pair_in_lane), 0) AS pair_hourly_count",
    )


def _with_skewed_key_counts(df: DataFrame) -> DataFrame:
    """Join exact, pre-aggregated counts for skewed source-hours and their most frequent source-destination pairs.

    Both broadcast tables have at most a few rows per shuffle partition.
    """
    valid_df = df.where(_HAS_SOURCE_AND_HOUR)
    skewed_keys_df = find_skewed_keys(valid_df, SOURCE_HOUR_KEY)
    if skewed_keys_df is None:
        return df.selectExpr(
            "*",
            *(
                f"bigint(NULL) AS {name}"
                for name in ("_alerts", "_ports", "_pair_alerts")
            ),
        )
    skewed_df = valid_df.join(broadcast(skewed_keys_df), SOURCE_HOUR_KEY, "left_semi")
    source_counts_df = skewed_df.groupBy(SOURCE_HOUR_KEY).agg(
        expr("count(*) AS _alerts"), expr("count(DISTINCT port) AS _ports")
    )
    # A struct join key makes the join null-safe for missing destinations.
    pair_key = struct(*PAIR_HOUR_KEY)
    pair_counts_df = skewed_df.groupBy(pair_key.alias("_pair")).agg(
        expr("count(*) AS _pair_alerts")
    )
    top_pairs_df = pair_counts_df.orderBy(desc("_pair_alerts")).limit(
        4 * get_shuffle_partitions(df.sparkSession)
    )
    return (
        df.join(broadcast(source_counts_df), SOURCE_HOUR_KEY, "left")
        .withColumn("_pair", when(isnotnull("_alerts"), pair_key))
        .join(broadcast(top_pairs_df), "_pair", "left")
    )


def burst_features(events_df: DataFrame) -> DataFrame:
    """Return only ``id`` and the ``BURST_FEATURES``."""
    return with_burst_features(
        events_df.selectExpr("id", "ts", "srcip", "dstip", "dstport")
    ).select("id", *BURST_FEATURES)


def alert_features(
    events_df: DataFrame, also: Mapping[str, str] | None = None
) -> DataFrame:
    """Return ``id``, ``ts``, all rule and burst features and the named SQL expressions in ``also``.

    The feature sets are computed on the same rows, so no join between them is needed.
    """
    extra_exprs = [f"{sql} AS {name}" for name, sql in (also or {}).items()]
    features_df = with_burst_features(
        rule_features(events_df, "ts", "srcip", "dstip", "dstport", *extra_exprs)
    )
    return features_df.selectExpr(
        "id", "ts", *RULE_FEATURES, *BURST_FEATURES, *(also or ())
    )


def approx_distinct_ports(events_df: DataFrame) -> DataFrame:
    """Count alerts and estimate distinct ports per source and hour, using an HLL sketch of a few KB per group."""
    sketch_expr = (
        f"hll_sketch_agg(if(port IS NULL, NULL, xxhash64(port)), {SKETCH_BITS})"
    )
    return (
        select_source_activity(events_df)
        .groupBy(SOURCE_HOUR_KEY)
        .agg(
            expr("count(*) AS n"),
            expr(f"hll_sketch_estimate({sketch_expr}) AS distinct_ports"),
        )
    )
