"""Enrich alerts with attack techniques from a manually maintained lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from alertsift.functions.text import to_flag, strip_whitespace
from alertsift.operators.keyed import first_per_key
from alertsift.operators.skew import lookup_join, estimate_row_bytes

TECHNIQUE_COLUMNS = ("technique_id", "tactic", "technique", "subtechnique")
REQUIRED_COLUMNS = TECHNIQUE_COLUMNS[:3]


def missing_id() -> str:
    """Return a SQL flag that is 1 if the technique id is null, blank or the string 'null'."""
    return to_flag(
        f"technique_id IS NULL OR {strip_whitespace('technique_id')} = '' OR lower(technique_id) = 'null'"
    )


def missing_any(available_columns: Sequence[str] = REQUIRED_COLUMNS) -> str:
    """Return a SQL flag that is 1 if any of the ``REQUIRED_COLUMNS`` is absent, null or empty."""
    return to_flag(
        " OR ".join(
            f"coalesce({name}, '') = ''" if name in available_columns else "true"
            for name in REQUIRED_COLUMNS
        )
    )


def with_techniques(alerts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join ``TECHNIQUE_COLUMNS`` on rule description. For duplicate keys, use the smallest entry (nulls last)."""
    entries = lookup.where("desc_key IS NOT NULL").selectExpr(
        "desc_key AS _described", *TECHNIQUE_COLUMNS
    )
    size_bytes = entries.selectExpr(
        f"coalesce(sum({estimate_row_bytes(entries.schema)}), 0)"
    ).first()[0]
    sort_keys = ", ".join(f"isnull({name}), {name}" for name in TECHNIQUE_COLUMNS)
    deduplicated = first_per_key(entries, ["_described"], f"struct({sort_keys})")
    keyed_alerts = alerts.withColumn(
        "_described", expr(f"lower({strip_whitespace('rule_description')})")
    )
    return lookup_join(keyed_alerts, deduplicated, "_described", size_bytes).drop(
        "_described"
    )


def with_missing_technique_flag(df: DataFrame, strict: bool) -> DataFrame:
    """Add the ``mitre_missing`` feature if absent, checking all required columns if ``strict``, else only the id."""
    if "mitre_missing" in df.columns or not (strict or "technique_id" in df.columns):
        return df
    return df.selectExpr(
        "*", f"{missing_any(df.columns) if strict else missing_id()} AS mitre_missing"
    )
