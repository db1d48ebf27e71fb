"""Tests for the ingestion jobs. All feed lines, including the malformed ones, are synthetic."""

import hashlib
import json

import pytest

from alertsift.functions.json_values import MAX_STRING_LENGTH
from alertsift.operators import parsing
from alertsift.operators.questionnaire import analyst_styles
from alertsift.operators.techniques import with_techniques
from alertsift.sources import feeds
from tests.support import assert_rows_equal, make_events_df


def counts(report):
    return report.inserted, report.skipped, report.bad


def test_field_coverage_counts_valid_lines_exceeding_parser_string_limit(spark):
    suffixes_expr = r"""array('\\"é","data":{"srcip":""}}', '","data":{"srcip":"b"}}', '\\q"}', '"} junk')"""
    line_expr = f"""concat('{{"id":"a","full_log":"', repeat('x', int(id) + {MAX_STRING_LENGTH + 1}), {suffixes_expr}[int(id)])"""
    coverage_df = parsing.field_coverage(
        spark.range(0, 4, 1, 2).selectExpr(f"{line_expr} AS line")
    ).where("n_present > 0")
    expected = [
        ("top", "id", 2, 2),
        ("top", "full_log", 2, 2),
        ("top", "data", 2, 2),
        ("data", "srcip", 2, 1),
    ]
    assert_rows_equal(coverage_df.drop("share"), expected)


def test_joins_techniques_from_csv_lookup(spark, tmp_path):
    (tmp_path / "lookup.csv").write_text(
        'desc_key,technique_id,tactic,technique,subtechnique,url\n"a, ""b""",X2,t,n,,\n"a, ""b""",X1,t,n,,\n'
    )
    lookup_df = feeds.read_technique_csv(spark, str(tmp_path / "lookup.csv"))
    enriched_df = with_techniques(
        make_events_df(spark, {"rule_description": ' A, "B"\t'}, {}), lookup_df
    )
    assert_rows_equal(
        enriched_df.select("id", "technique_id"), [("0", "X1"), ("1", None)]
    )


def test_questionnaire_error_lists_missing_columns(frame):
    with pytest.raises(ValueError, match="statement_2_2, statement_2_3"):
        analyst_styles(
            frame("response_no bigint, analyst_id string, statement_2_1 string")
        )
