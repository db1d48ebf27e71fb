"""DuckDB reference queries for the feature plans."""

from collections.abc import Sequence
from ipaddress import ip_network

from alertsift.functions.addresses import (
    PRIVATE_V4_CIDRS,
    PRIVATE_V6_CIDRS,
    GLOBAL_V4_CIDRS,
    GLOBAL_V6_CIDRS,
)
from alertsift.plans.inputs_sql import (
    WHITE_SPACE,
    decimal_number,
    leading_integer,
    valid_time,
)


def _contains_any_keyword(*keywords: str) -> str:
    return (
        "coalesce("
        + " OR ".join(
            f"lower(rule_description) LIKE '%{keyword}%'" for keyword in keywords
        )
        + ", false)::INT"
    )


def _has_private_prefix(address: str) -> str:
    prefixes = ("10.", "192.168.", *(f"172.{octet}." for octet in range(16, 32)))
    return (
        "coalesce("
        + " OR ".join(f"{address} LIKE '{prefix}%'" for prefix in prefixes)
        + ", false)::INT"
    )


def rule_features(events: str) -> str:
    keyword_flags = (
        f"{_contains_any_keyword(keyword)} AS kw_{keyword}"
        for keyword in ("malware", "exploit", "brute", "ransom", "shellcode")
    )
    return f"""
    SELECT id, coalesce(rule_level, 0) AS rule_level, {leading_integer("dstport")} AS dst_port,
        coalesce(len([g FOR g IN rule_groups IF g ILIKE '%suricata%']) > 0 OR location ILIKE '%/suricata/%', false)::INT
            AS is_suricata,
        coalesce(rule_description ILIKE '%ssh%' OR rule_description ILIKE 'pam:%' OR dstport = '22', false)::INT
            AS is_ssh,
        {_contains_any_keyword("nmap")} AS is_nmap, {", ".join(keyword_flags)},
        coalesce(list_position(['tcp', 'udp', 'icmp', 'http'], lower(proto)), 0)::INT AS proto_code,
        CASE WHEN ts IS NOT NULL THEN coalesce({leading_integer("ts[12:13]")}, 0) END AS hour,
        {_has_private_prefix("srcip")} AS src_private, {_has_private_prefix("dstip")} AS dst_private
    FROM {events}"""


def burst_features(events: str) -> str:
    count_or_zero = "CASE WHEN srcip <> '' AND ts IS NOT NULL THEN {} ELSE 0 END".format
    return f"""
    SELECT id, {count_or_zero("count(*) OVER source_hour")} AS src_hourly_count,
        {count_or_zero(f"count(DISTINCT {decimal_number('dstport')}) OVER source_hour")} AS src_distinct_dstport_hour,
        {count_or_zero("count(dstip) OVER (PARTITION BY srcip, ts[:13], dstip)")} AS pair_hourly_count
    FROM {events} WINDOW source_hour AS (PARTITION BY srcip, ts[:13])"""


def forest_features(events: str) -> str:
    return f"""(
    SELECT * EXCLUDE (is_nmap, src_private, dst_private)
    FROM ({rule_features(events)}) JOIN ({burst_features(events)}) USING (id))"""


def _is_private(
    ip_int: str, private_cidrs: Sequence[str], global_cidrs: Sequence[str]
) -> str:
    def in_any_cidr(cidrs: Sequence[str]) -> str:
        ranges = (
            f"BETWEEN '{int(net[0])}'::UHUGEINT AND '{int(net[-1])}'::UHUGEINT"
            for net in map(ip_network, cidrs)
        )
        return " OR ".join(f"{ip_int} {ip_range}" for ip_range in ranges)

    return f"({in_any_cidr(private_cidrs)}) AND NOT ({in_any_cidr(global_cidrs)})"


def with_address_features(relation: str, src_column: str, dst_column: str) -> str:
    """Return a subquery adding ``srcip_int``, ``dstip_int``, ``src_private`` and ``dst_private`` to ``relation``."""
    return f"""(
    WITH addressed AS MATERIALIZED (SELECT * FROM {relation}),
    texts AS (
        SELECT address, contains(address, ':') AS is_v6,
            CASE WHEN is_v6 THEN regexp_replace(address, '%[^%/]+$', '') ELSE address END AS bare,
            string_split(string_split(bare, ':')[-1], '.') AS octets,
            CASE WHEN len(octets) = 4 AND len([o FOR o IN octets IF try_cast(o AS UTINYINT)::VARCHAR = o]) = 4
                THEN list_reduce([try_cast(o AS UTINYINT)::UHUGEINT FOR o IN octets],
                    lambda a, b: a * 256::UHUGEINT + b)
            END AS quad,
            string_split(CASE WHEN quad IS NULL THEN bare ELSE regexp_replace(bare, '[^:]+$', '0:0') END, '::')
                AS halves,
            coalesce(string_split(nullif(halves[1], ''), ':'), []) AS head,
            coalesce(string_split(nullif(halves[2], ''), ':'), []) AS tail,
            CASE WHEN len(halves) = 1 THEN head WHEN len(halves) = 2 AND len(head) + len(tail) < 8
                THEN head || ['0' FOR i IN range(8 - len(head) - len(tail))] || tail END AS hextets
        FROM (SELECT {src_column} AS address FROM addressed UNION SELECT {dst_column} FROM addressed)
    ), numbers AS (
        SELECT address, is_v6, CASE WHEN NOT is_v6 THEN quad
            WHEN len(hextets) = 8 AND len([h FOR h IN hextets IF regexp_full_match(h, '[0-9a-fA-F]{{1,4}}')]) = 8
            THEN list_reduce([try_cast('0x' || h AS INT)::UHUGEINT FOR h IN hextets],
                lambda a, b: a * 65536::UHUGEINT + b) + coalesce(quad, 0::UHUGEINT) END AS number
        FROM texts
    ), parsed AS (
        SELECT address, number::VARCHAR::DOUBLE AS as_double, CASE
            WHEN NOT is_v6 OR number >> 32 = 65535
            THEN {_is_private("(number & 4294967295::UHUGEINT)", PRIVATE_V4_CIDRS, GLOBAL_V4_CIDRS)}
            ELSE {_is_private("number", PRIVATE_V6_CIDRS, GLOBAL_V6_CIDRS)} END::INT AS is_private
        FROM numbers
    )
    SELECT r.*, s.as_double AS srcip_int, d.as_double AS dstip_int, s.is_private AS src_private,
        d.is_private AS dst_private
    FROM addressed r LEFT JOIN parsed s ON s.address = r.{src_column} LEFT JOIN parsed d ON d.address = r.{dst_column})"""


def online_features(alerts: str) -> str:
    return f"""
    SELECT id, rule_level, NULL::INT AS dst_port, {_contains_any_keyword("nmap")} AS is_nmap, src_private, dst_private,
        hour({valid_time("ts")})::INT AS hour, srcip_int, dstip_int
    FROM {with_address_features(alerts, "source_ip", "destination_ip")}"""


EVENTS_WITH_ADDRESS_FEATURES = with_address_features("alert_events", "srcip", "dstip")

REFRESH_RULE_FEATURES = rule_features("alert_events")

REFRESH_SERVICE_FEATURES = f"""
SELECT id, ts, rule_level, rule_description, srcip AS source_ip, dstip AS destination_ip,
    {leading_integer("srcport")} AS src_port, {leading_integer("dstport")} AS dst_port,
    proto, agent_id, agent_name, decoder_name,
    {_contains_any_keyword("nmap")} AS is_nmap, {_contains_any_keyword("ssh")} AS is_ssh, {_contains_any_keyword("brute")} AS is_brute,
    {_contains_any_keyword("dns")} AS is_dns, {_contains_any_keyword("http ", "http-", "http:")} AS is_http, {_contains_any_keyword("https")} AS is_https,
    src_private, dst_private
FROM {EVENTS_WITH_ADDRESS_FEATURES}"""

UPDATE_BURST_FEATURES = burst_features("alert_events")

IP_ADDRESS_FEATURES = f"SELECT id, srcip_int, dstip_int, src_private, dst_private FROM {EVENTS_WITH_ADDRESS_FEATURES}"

ONLINE_FEATURES = online_features("alert_staging")

ENRICH_TECHNIQUES = f"""
SELECT id, technique_id, tactic, technique, subtechnique,
    coalesce(trim(technique_id, {WHITE_SPACE}) = '' OR lower(technique_id) = 'null', true)::INT AS missing_id,
    (NOT coalesce(technique_id <> '' AND tactic <> '' AND technique <> '', false))::INT AS missing_any
FROM alert_events LEFT JOIN technique_lookup ON desc_key = lower(trim(rule_description, {WHITE_SPACE}))
QUALIFY row_number() OVER (PARTITION BY id ORDER BY technique_id, tactic, technique, subtechnique) = 1"""

# The exact distinct counts that ``approx_port_spread`` estimates.
EXACT_PORT_SPREAD = f"""
SELECT srcip, ts[:13] AS hour_key, count(*) AS n, count(DISTINCT {decimal_number("dstport")}) AS distinct_ports
FROM alert_events WHERE srcip <> '' AND ts IS NOT NULL GROUP BY ALL"""
