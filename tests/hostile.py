"""Generate a copy of the small dataset with synthetic edge-case values injected."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from alertsift.sources.catalog import SCHEMAS

TIMES = [
    None,
    "",
    "x",
    "2025-02-29T10:00:00Z",
    "2024-02-29T10:00:00Z",
    "2025-03-09T02:30:00Z",
    "2025-03-05T24:00:00Z",
    "2025-03-05T23:59:60Z",
    "2025-03-05 10:00:00",
    "2025-3-5T1:2:3",
    "2025-03-05T 7:00:00",
    "2025-03-05T-1:00:00",
    "2025-03-12T12:00:00.999Z",
    "2025-03-12T12:00:01Z",
    "2025-03-12T03:00:00.5+0000",
    "2025-03-12T02:00:00",
    "2025-03-12T02:30:00Z",
    "2025-03-12T02:30:10Z",
    "２０２５-03-05T10:00:00Z",
]
ADDRESSES = [
    None,
    "",
    "::",
    "::1",
    "1::",
    "1:2:3:4:5:6:7::",
    "1::2:3:4:5:6:7:8",
    "::ffff:10.0.0.1",
    "::FFFF:808:808",
    "fe80::1%eth0",
    "fe80::1%",
    "1.2.3.4%eth0",
    "64:ff9b::1.2.3.04",
    "2001:1::1",
    "2001:2::1",
    "2001:30::5",
    ":::",
    ":1::2",
    "192.0.0.9",
    "192.0.0.8",
    "255.255.255.255",
    "256.1.1.1",
    "1.2.3.4\n",
    "10.",
    "(null)",
    "(missing)",
    "100.64.7.1",
    "１.2.3.4",
]
PORTS = [
    None,
    "",
    "22",
    "+22",
    "-0",
    "0",
    "22.",
    ".5",
    "1e3",
    "NaN",
    "22 ",
    " 22",
    "2 2",
    "70000",
    "٢٢",
    "22\n",
    "0x16",
]
DESCRIPTIONS = [
    None,
    "",
    " ",
    "PAM: x",
    " pam: x",
    "http:",
    "HTTP\nPROXY",
    "http_proxy",
    'say "hi", \\',
    "a\r\nb",
    "${env:HOME}",
    "ÄRGER Nmap",
    "\U0001f600",
    "￿",
    "\tSSHD: wrong secret offered to the mail relay ",
]
SCORES = [None, 0.0, 1.0, 0.32, 0.9, 0.7, 0.4, 1e-300]
BUCKETS = [None, "", "critical", "Critical", "High", "UNBUCKETED"]

# Deliberately malformed and unusual feed lines.
LINES = [
    "",
    "\x0b\x0c",
    "{}",
    "{ }",
    '{"id":""}',
    '{"id":7}',
    '{"id":"t"}]',
    '{"id":"t"},{"id":"u"}',
    '{"id":"t"},1]',
    "{'id':'t'}",
    '"{}"',
    '{"id":"ü","full_log":null,"_hash":"old","a.b":1,"":2}',
    '{"id":"s",\n"rule":"text","data":[1]}',
    *(
        json.dumps(
            {
                "id": f"typed-{i}",
                "rule": {"level": level, "mail": mail, "groups": groups},
            }
        )
        for i, (level, mail, groups) in enumerate(
            [
                (-3, [], "one"),
                ("-3", {}, ""),
                (5.0, "0", 7),
                ("007", 0.0, None),
                (2**40, [0], ["a", None, 3]),
            ]
        )
    ),
]
BUNDLES = [
    "",
    "[]",
    '{"alerts":{}}',
    '{"alerts":"[{}]"}',
    '{"alerts":[{}]} x',
    '{"alerts":[{},null,1,"{}",[{}],{"user":""},{"destination_port":"022"},{"destination_port":22},{"srcip":null}]}',
]

EDGE_CASES_BY_COLUMN = {
    "ts": TIMES,
    "rule_description": DESCRIPTIONS,
    "rule_level": [None, 0, -1, 15],
    "rule_id": [None, ""],
    "rule_groups": [None, [], [None], ["suri", "cata"], ["x", "SURICATA"]],
    "risk_score": SCORES,
    "risk_bucket": BUCKETS,
    "technique_id": [None, "", "\t", "Null", " null"],
    "desc_key": [None, "", "pam: x", "ärger nmap"],
    "line": LINES,
    "body": BUNDLES,
    **dict.fromkeys(("proto", "agent_name"), [None, "", "missing", "TCP "]),
    **dict.fromkeys(("srcport", "dstport"), PORTS),
    **dict.fromkeys(
        ("srcip", "dstip", "agent_ip", "source_ip", "destination_ip"), ADDRESSES
    ),
}
INPUT_TABLES = [
    name
    for name in (*SCHEMAS, "analyst_survey")
    if name not in ("scores_anomaly", "scores_online")
]
FLOOD_EVENT = {
    "srcip": "203.0.113.9",
    "dstip": "10.0.0.1",
    "ts": "2025-03-12T02:15:00Z",
    "rule_description": "ssh flood",
}


def write_edge_case_tables(source: Path, target: Path) -> None:
    rng = random.Random(0)
    for name in INPUT_TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        for column in (
            column for column in table.column_names if column in EDGE_CASES_BY_COLUMN
        ):
            values = EDGE_CASES_BY_COLUMN[column]
            for i, row in enumerate(
                rng.sample(rows, min(len(rows), max(len(values), len(rows) // 4)))
            ):
                row[column] = values[i % len(values)]
        if name == "alert_events":
            for row in rows[::3]:
                row.update(FLOOD_EVENT)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
