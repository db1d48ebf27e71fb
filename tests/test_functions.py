"""Tests for row-level expressions against Python's standard library and hand-computed results."""

import ipaddress
import json
import random

import pytest

from alertsift.functions import addresses, buckets, text
from alertsift.functions.json_values import with_json_object
from alertsift.functions.times import TimeWindow, time_label
from tests import hostile


def evaluate_expr(frame, sql, values, sql_type="string"):
    return [
        row[0] for row in frame(f"x {sql_type}", *zip(values)).selectExpr(sql).collect()
    ]


def test_parse_leading_integer(frame):
    cases = {
        "22/tcp": 22,
        "any": 0,
        " +7x": 7,
        "-1": -1,
        "022": 22,
        "80.9": 80,
        " ": 0,
        "": None,
        None: None,
    }
    assert evaluate_expr(frame, text.parse_leading_integer("x"), cases) == list(
        cases.values()
    )


def test_parse_decimal(frame):
    cases = {
        "022": 22.0,
        " -80.50 ": -80.5,
        "22/tcp": None,
        "1e3": None,
        "NaN": None,
        "1d": None,
        "": None,
        ".": None,
    }
    assert evaluate_expr(frame, text.parse_decimal("x"), cases) == list(cases.values())


def test_strip_whitespace_removes_only_ascii_whitespace(frame):
    values = ["a", "\t a b\r\n", "a\x0b", "\x0ca", "\xa0a\xa0", "\x00a", "é ", "", " "]
    assert evaluate_expr(frame, text.strip_whitespace("x"), values) == [
        value.strip(text.ASCII_WHITESPACE) for value in values
    ]


def test_literals_round_trip_through_sql_parser(spark):
    strings = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "\\u0041",
        "\\%",
        "a\nb\0",
        "\U0001f600",
        "''",
    ]
    numbers = [0.1, -1e-320, 1e308, float("inf")]
    row = (
        spark.range(1)
        .selectExpr(*map(text.quoted, strings), *map(text.double, numbers))
        .first()
    )
    assert list(row) == strings + numbers


@pytest.mark.parametrize(
    "pattern, expected",
    [
        ("A_C", [True, True, False]),
        ("a%c", [True, True, True]),
        ("a\\", [False, True, False]),
    ],
)
def test_contains_pattern_supports_wildcards(frame, pattern, expected):
    assert (
        evaluate_expr(
            frame, text.contains_pattern("x", pattern), ["xAbC", "a\\c", "ac"]
        )
        == expected
    )


def test_time_label_is_null_for_invalid_timestamps(frame):
    cases = {
        "2024-02-29T23:59:59.9+0200": "2024-02-29 23:59",
        "2025-03-09T02:30:00Z": "2025-03-09 02:30",
        "2025-02-29T00:00:00Z": None,
        "2025-03-01T24:00:00Z": None,
        "2025-03-01T10:00:60Z": None,
        "2025-03-01T10:00": None,
    }
    assert evaluate_expr(frame, time_label("x", "minute"), cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "until", ["2025-03-12T12:00:00", "2025-03-12T02:30:09.5Z", "2025-03-12", None]
)
@pytest.mark.parametrize("since", ["2025-03-12T02:00:00.999", "2025-03-05"])
def test_time_window_compares_at_second_precision(frame, since, until):
    expected = [
        ts is not None
        and since[:19] <= ts[:19]
        and (not until or ts[:19] <= until[:19])
        for ts in hostile.TIMES
    ]
    assert (
        evaluate_expr(
            frame, f"({TimeWindow(since, until).holds('x')}) IS TRUE", hostile.TIMES
        )
        == expected
    )


def test_risk_bucket_cutoffs(frame):
    scores = [0.9, 0.7, 0.4, 0.39, None, float("nan")]
    assert evaluate_expr(
        frame, buckets.REPORT_CUTOFFS.bucket("x"), scores, "double"
    ) == [*buckets.BUCKETS, "Low", "Low"]
    raised_cutoffs = buckets.INCREMENTAL_CUTOFFS.raised_to(0.95)
    assert evaluate_expr(
        frame, raised_cutoffs.bucket("x"), [0.96, 0.91, 0.89], "double"
    ) == ["High", "High", "Low"]
    assert (
        buckets.INCREMENTAL_CUTOFFS.raised_to(0.2)
        == buckets.INCREMENTAL_CUTOFFS.raised_to(None)
        == buckets.INCREMENTAL_CUTOFFS
    )


def generate_mutations(originals, alphabet, count):
    """Yield randomly mutated copies of the given strings as synthetic fuzz inputs."""
    rng = random.Random(1)
    for _ in range(count):
        original = rng.choice(originals)
        pos = rng.randrange(len(original) + 1)
        yield original[:pos] + rng.choice(["", *alphabet]) + original[
            pos + rng.randrange(3) :
        ]


def expected_address(ip_string):
    try:
        address = ipaddress.ip_address(ip_string)
    except ValueError:
        return None, None
    effective_address = getattr(address, "ipv4_mapped", None) or address
    in_private_range, in_global_range = (
        any(effective_address in ipaddress.ip_network(cidr) for cidr in cidrs)
        for cidrs in (
            addresses.PRIVATE_V4_CIDRS + addresses.PRIVATE_V6_CIDRS,
            addresses.GLOBAL_V4_CIDRS + addresses.GLOBAL_V6_CIDRS,
        )
    )
    return float(int(address)), int(in_private_range and not in_global_range)


def test_address_features_match_standard_library(frame):
    ip_strings = []
    cidrs = (
        addresses.PRIVATE_V4_CIDRS
        + addresses.GLOBAL_V4_CIDRS
        + addresses.PRIVATE_V6_CIDRS
        + addresses.GLOBAL_V6_CIDRS
    )
    for network in map(ipaddress.ip_network, cidrs):
        for ip_number in (
            int(network[0]) - 1,
            int(network[0]),
            int(network[-1]),
            int(network[-1]) + 1,
        ):
            boundary = type(network[0])(ip_number % 2**network.max_prefixlen)
            ip_strings += [
                str(boundary),
                boundary.exploded.upper(),
                f"::ffff:{boundary}",
                f"{boundary}%zone",
            ]
    ip_strings += [
        *generate_mutations(ip_strings, "0f:.% ", 2000),
        *hostile.ADDRESSES,
        "1:" * 5000,
    ]
    df = addresses.with_address_features(
        frame("x string", *zip(ip_strings)).repartition(2), {"x": ("number", "private")}
    )
    actual = {
        ip_string: (ip_number, is_private)
        for ip_string, ip_number, is_private in df.collect()
    }
    assert actual == {
        ip_string: expected_address(ip_string) for ip_string in ip_strings
    }


def is_json_object(line):
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


def test_json_validation_matches_standard_library(frame):
    original = '{"id":"a\\n","rule":{"level":10,"groups":["x",null]},"mail":true,"rate":-1.5e3}'
    lines = [
        line.strip()
        for line in (
            *generate_mutations([original], "{}[]\",:'\\0 \t", 2000),
            *hostile.LINES,
        )
    ]
    actual = (
        with_json_object(frame("line string", *zip(lines)), "line")
        .select("line", "is_object")
        .collect()
    )
    assert dict(actual) == {line: is_json_object(line) for line in lines}
