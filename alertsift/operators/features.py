"""Row-level model features, computed independently for each alert."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from alertsift.functions.addresses import with_address_features
from alertsift.functions.text import to_flag, parse_leading_integer, quoted
from alertsift.functions.times import time_label

# Keywords in a rule description that indicate a threat or a service.
THREAT_KEYWORDS = ("malware", "exploit", "brute", "ransom", "shellcode")
SERVICE_KEYWORDS = {
    "is_nmap": ("nmap",),
    "is_ssh": ("ssh",),
    "is_brute": ("brute",),
    "is_dns": ("dns",),
    "is_http": ("http ", "http-", "http:"),
    "is_https": ("https",),
}
PROTOCOL_CODES = {"tcp": 1, "udp": 2, "icmp": 3, "http": 4}
# Matches the prefix of an IP address in 10/8, 192.168/16 or 172.16/12.
PRIVATE_PREFIX = r"^(?:10|192\.168|172\.(?:1[6-9]|2[0-9]|3[01]))\."

RULE_FEATURES = (
    "rule_level",
    "dst_port",
    "is_suricata",
    "is_ssh",
    "is_nmap",
    *(f"kw_{keyword}" for keyword in THREAT_KEYWORDS),
    "proto_code",
    "hour",
    "src_private",
    "dst_private",
)
ADDRESS_FEATURES = ("srcip_int", "dstip_int", "src_private", "dst_private")

# Candidate column names for the source and destination IP addresses, in order of preference.
SOURCE_COLUMNS = ("srcip", "source_ip", "src_ip")
DESTINATION_COLUMNS = ("dstip", "destination_ip", "dst_ip")


def _with_lowered_description(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "lower(rule_description) AS _described")


def _contains_any_keyword(*keywords: str) -> str:
    return " OR ".join(
        f"contains(_described, {quoted(keyword)})" for keyword in keywords
    )


def rule_features(events: DataFrame, *also: str) -> DataFrame:
    """Select ``id``, the 14 ``RULE_FEATURES`` and any columns in ``also``. Private-IP flags only check the prefix."""
    in_suricata_group = "contains(lower(array_join(rule_groups, ' ')), 'suricata')"
    protocol_cases = " ".join(
        f"WHEN '{name}' THEN {code}" for name, code in PROTOCOL_CODES.items()
    )
    hour_expr = f"if(ts IS NULL, NULL, coalesce({parse_leading_integer('substr(ts, 12, 2)')}, 0))"
    return _with_lowered_description(events).selectExpr(
        "id",
        "coalesce(rule_level, 0) AS rule_level",
        f"{parse_leading_integer('dstport')} AS dst_port",
        to_flag(f"{in_suricata_group} OR contains(lower(location), '/suricata/')")
        + " AS is_suricata",
        to_flag(
            f"{_contains_any_keyword('ssh')} OR startswith(_described, 'pam:') OR dstport = '22'"
        )
        + " AS is_ssh",
        f"{to_flag(_contains_any_keyword('nmap'))} AS is_nmap",
        *(
            f"{to_flag(_contains_any_keyword(keyword))} AS kw_{keyword}"
            for keyword in THREAT_KEYWORDS
        ),
        f"CASE lower(proto) {protocol_cases} ELSE 0 END AS proto_code",
        f"{hour_expr} AS hour",
        to_flag(f"srcip RLIKE {quoted(PRIVATE_PREFIX)}") + " AS src_private",
        to_flag(f"dstip RLIKE {quoted(PRIVATE_PREFIX)}") + " AS dst_private",
        *also,
    )


def with_endpoint_features(df: DataFrame) -> DataFrame:
    """Add ``ADDRESS_FEATURES`` from the available IP columns, skipping endpoints that already have an integer IP."""
    output_columns = {}
    for prefix, candidates in {
        "src": SOURCE_COLUMNS,
        "dst": DESTINATION_COLUMNS,
    }.items():
        ip_column = next((name for name in candidates if name in df.columns), None)
        if ip_column and f"{prefix}ip_int" not in df.columns:
            output_columns[ip_column] = (f"{prefix}ip_int", f"{prefix}_private")
    return with_address_features(
        df.drop(*(private_column for _, private_column in output_columns.values())),
        output_columns,
    )


def service_features(events: DataFrame) -> DataFrame:
    """Build the wide feature set: descriptive columns, integer ports, service flags and validated private-IP flags."""
    return _with_lowered_description(with_endpoint_features(events)).selectExpr(
        "id",
        "ts",
        "rule_level",
        "rule_description",
        "srcip AS source_ip",
        "dstip AS destination_ip",
        f"{parse_leading_integer('srcport')} AS src_port",
        f"{parse_leading_integer('dstport')} AS dst_port",
        "proto",
        "agent_id",
        "agent_name",
        "decoder_name",
        *(
            f"{to_flag(_contains_any_keyword(*keywords))} AS {name}"
            for name, keywords in SERVICE_KEYWORDS.items()
        ),
        "src_private",
        "dst_private",
    )


def service_feature_exprs() -> dict[str, str]:
    """Return SQL expressions for the ``service_features`` that ``rule_features`` lacks, to pass as extra columns."""
    return {
        "rule_description": "rule_description",
        "source_ip": "srcip",
        "destination_ip": "dstip",
        "src_port": parse_leading_integer("srcport"),
        **{name: name for name in ("proto", "agent_id", "agent_name", "decoder_name")},
        **{
            name: to_flag(_contains_any_keyword(*keywords))
            for name, keywords in SERVICE_KEYWORDS.items()
            if name not in RULE_FEATURES
        },
    }


def with_online_features(alerts: DataFrame) -> DataFrame:
    """Add the features that online scoring can derive from the six triage columns."""
    feature_exprs = (
        f"{to_flag(_contains_any_keyword('nmap'))} AS is_nmap",
        f"int(right({time_label('ts', 'hour')}, 2)) AS hour",
    )
    return (
        _with_lowered_description(with_endpoint_features(alerts))
        .selectExpr("*", *feature_exprs)
        .drop("_described")
    )


def with_expected_columns(df: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Add any missing columns that a model expects as null integers."""
    return df.selectExpr(
        "*",
        *(
            f"int(NULL) AS `{name}`"
            for name in expected_columns
            if name not in df.columns
        ),
    )


def online_features(alerts: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Select ``id`` and exactly the requested features. Features that can't be derived are null."""
    return with_expected_columns(with_online_features(alerts), feature_names).select(
        "id", *feature_names
    )
