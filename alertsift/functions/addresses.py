"""IPv4 and IPv6 validation, numeric conversion and private-range checks using built-in expressions."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from ipaddress import ip_network

from pyspark.sql import DataFrame

from alertsift.functions.text import full_match, quoted

# Special-purpose CIDR blocks that are not globally reachable, and the globally reachable exceptions within them.
PRIVATE_V4_CIDRS = (
    "0.0.0.0/8",
    "10.0.0.0/8",
    "127.0.0.0/8",
    "169.254.0.0/16",
    "172.16.0.0/12",
    "192.0.0.0/24",
    "192.0.2.0/24",
    "192.168.0.0/16",
    "198.18.0.0/15",
    "198.51.100.0/24",
    "203.0.113.0/24",
    "240.0.0.0/4",
)
GLOBAL_V4_CIDRS = ("192.0.0.9/32", "192.0.0.10/32")
PRIVATE_V6_CIDRS = (
    "::/128",
    "::1/128",
    "64:ff9b:1::/48",
    "100::/64",
    "2001::/23",
    "2001:db8::/32",
    "2002::/16",
    "fc00::/7",
    "fe80::/10",
)
GLOBAL_V6_CIDRS = (
    "2001:1::1/128",
    "2001:1::2/128",
    "2001:3::/32",
    "2001:4:112::/48",
    "2001:20::/28",
    "2001:30::/28",
)

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_DOTTED_QUAD = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_HEXTET = "[0-9A-F]{1,4}"
_OPTIONAL_HEXTETS = f"(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?"
_IPV6_WITH_ZONE = r"\A([0-9A-Fa-f:.]+)(?:%[^%/]+)?\z"


def with_address_features(
    df: DataFrame, address_columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add two columns per IP address column: the address as a double, and a 1/0 flag for private addresses.

    ``address_columns`` maps each input column to its two output column names. Both outputs are null for invalid
    addresses. Equivalent notations of an address produce the same values.
    """
    parse_exprs, feature_exprs = {}, []
    for address_col, (number_col, private_col) in address_columns.items():
        v4_col = f"_{number_col}_v4"
        v6_col = f"_{number_col}_v6"
        parse_exprs |= {
            v4_col: ipv4_to_number(address_col),
            v6_col: ipv6_to_hex(address_col),
        }
        # Parse as a hexadecimal float so all 128 bits are rounded to the nearest double in one step.
        feature_exprs.append(
            f"coalesce(double({v4_col}), double('0x' || {v6_col} || 'p0')) AS {number_col}"
        )
        feature_exprs.append(f"int({_is_private(v4_col, v6_col)}) AS {private_col}")
    parsed_df = df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in parse_exprs.items())
    )
    return parsed_df.selectExpr("*", *feature_exprs).drop(*parse_exprs)


def ipv4_to_number(text: str) -> str:
    """Convert a dotted-quad IPv4 address to an integer. Invalid input, including leading zeros, yields null."""
    number_expr = rf"aggregate(split({text}, r'\.'), 0L, (number, octet) -> number * 256 + bigint(octet))"
    return f"if({full_match(text, _DOTTED_QUAD)}, {number_expr}, NULL)"


def ipv6_to_hex(text: str) -> str:
    """Normalize an IPv6 address in any standard notation to 32 uppercase hex digits. Invalid input yields null."""
    tail = "substring_index(v6, ':', -1)"
    tail_hex = (
        f"regexp_replace(lpad(hex({ipv4_to_number(tail)}), 8, '0'), '^....', '$0:')"
    )
    num_omitted = "8 - regexp_count(v6, '[^:]+')"
    is_compressed = f"{full_match('v6', f'{_OPTIONAL_HEXTETS}::{_OPTIONAL_HEXTETS}')} AND {num_omitted} > 0"
    is_expanded = full_match("v6", f"{_HEXTET}(?::{_HEXTET}){{7}}")
    steps = (
        f"translate(regexp_extract(v6, {quoted(_IPV6_WITH_ZONE)}, 1), 'abcdef', 'ABCDEF')",
        f"coalesce(left(v6, length(v6) - length({tail})) || {tail_hex}, v6)",
        f"if({is_compressed}, btrim(replace(v6, '::', repeat(':0', {num_omitted}) || ':'), ':'), v6)",
        f"if({is_expanded}, array_join(transform(split(v6, ':'), part -> lpad(part, 4, '0')), ''), NULL)",
    )
    # Transforming a single-element array binds each step's result to a lambda variable, avoiding re-evaluation.
    normalized = reduce(
        lambda acc, step: f"transform({acc}, v6 -> {step})", steps, f"array({text})"
    )
    return f"if(contains({text}, ':'), {normalized}[0], NULL)"


def _is_private(v4: str, v6: str) -> str:
    is_private_v4 = f"{_v4_in_cidrs(v4, PRIVATE_V4_CIDRS)} AND NOT {_v4_in_cidrs(v4, GLOBAL_V4_CIDRS)}"
    private_v6_pattern = f"^(?!{_hex_prefixes(GLOBAL_V6_CIDRS, GLOBAL_V4_CIDRS)})(?:{_hex_prefixes(PRIVATE_V6_CIDRS, PRIVATE_V4_CIDRS)})"
    return f"if({v6} IS NULL, {is_private_v4}, {v6} RLIKE '{private_v6_pattern}')"


def _v4_in_cidrs(number: str, cidrs: Sequence[str]) -> str:
    prefixes_by_host_bits = defaultdict(list)
    for network in map(ip_network, cidrs):
        host_bits = 32 - network.prefixlen
        prefixes_by_host_bits[host_bits].append(f"{int(network[0]) >> host_bits}L")
    conditions = (
        f"array_contains(array({', '.join(prefixes)}), shiftright({number}, {bits}))"
        for bits, prefixes in prefixes_by_host_bits.items()
    )
    return f"({' OR '.join(conditions)})"


def _hex_prefixes(v6_cidrs: Sequence[str], v4_cidrs: Sequence[str]) -> str:
    """Build a regex alternation of hex prefixes for the IPv6 CIDRs and the IPv4 CIDRs mapped into ::ffff:0:0/96."""
    mapped_cidrs = (
        f"::ffff:{network[0]}/{96 + network.prefixlen}"
        for network in map(ip_network, v4_cidrs)
    )
    networks = map(ip_network, (*v6_cidrs, *mapped_cidrs))
    nibble_aligned = (
        subnet
        for network in networks
        for subnet in network.subnets(-network.prefixlen % 4)
    )
    return "|".join(
        f"{int(subnet[0]):032X}"[: subnet.prefixlen // 4] for subnet in nibble_aligned
    )
