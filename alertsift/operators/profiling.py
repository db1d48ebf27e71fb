"""Basic data profiling for any table, based on the columns in its schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from alertsift.operators.groups import union_all

ADDRESS_COLUMNS = ("source_ip", "destination_ip")


def _line(
    section: str, item: str = "NULL", n: str = "NULL", value: str = "NULL"
) -> list[str]:
    return [
        f"'{section}' AS section",
        f"string({item}) AS item",
        f"bigint({n}) AS n",
        f"double({value}) AS value",
    ]


def profile_table(df: DataFrame, newest: int = 5, top_addresses: int = 10) -> DataFrame:
    """Return ``(section, item, n, value)`` rows with the row count and any timestamp, bucket, score and IP stats."""
    metrics = [_line("rows", n="count(*)")]
    section_dfs = []
    if "ts" in df.columns:
        metrics += [_line("ts_min", "min(ts)"), _line("ts_max", "max(ts)")]
    if {"ts", "id"} <= set(df.columns):
        section_dfs.append(
            df.orderBy(desc("ts"), "id").limit(newest).selectExpr(_line("newest", "id"))
        )
    if "risk_bucket" in df.columns:
        bucket_counts_df = (
            df.fillna("UNBUCKETED", ["risk_bucket"]).groupBy("risk_bucket").count()
        )
        section_dfs.append(
            bucket_counts_df.selectExpr(_line("bucket", "risk_bucket", "count"))
        )
    if "risk_score" in df.columns:
        metrics += [
            _line("score", f"'{agg_func}'", value=f"round({agg_func}(risk_score), 3)")
            for agg_func in ("avg", "min", "max")
        ]
        metrics.append(_line("score", "'scored'", "count(risk_score)"))
        metrics.append(_line("score", "'unscored'", "count(*) - count(risk_score)"))
    for column in (name for name in ADDRESS_COLUMNS if name in df.columns):
        top_addresses_df = (
            df.groupBy(column)
            .count()
            .orderBy(desc("count"), column)
            .limit(top_addresses)
        )
        section_dfs.append(top_addresses_df.selectExpr(_line(column, column, "count")))
    metric_structs = ", ".join(f"struct({', '.join(metric)})" for metric in metrics)
    return union_all(
        [
            df.selectExpr(f"array({metric_structs}) AS figures").selectExpr(
                "inline(figures)"
            ),
            *section_dfs,
        ]
    )


def describe_columns(df: DataFrame) -> str:
    """Format the column names and data types as a single line."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
