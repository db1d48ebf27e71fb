"""Parse raw feeds into typed rows. Malformed input is tagged with a ``reason`` and never fails a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2

from alertsift.functions.json_values import (
    JSON_ROOT,
    MAX_STRING_LENGTH,
    JsonValue,
    with_json_object,
    truncate_long_strings,
)
from alertsift.functions.text import quoted, strip_whitespace
from alertsift.operators.groups import union_with_tag
from alertsift.operators.keyed import BatchIds, first_per_key, exclude_processed
from alertsift.sources.field_map import NETWORK_EVENT_MAP, STANDARD_MAP, FieldMap
from alertsift.sources.scratch import truncate_lineage, create_literal_df

NOT_AN_OBJECT = "not one JSON object"
TOO_LONG = "too long for the JSON parser"
NO_ID = "no id"
NO_ALERT_LIST = "no alerts list"

NETWORK_FIELDS = ("srcip", "dstip", "srcport", "dstport", "proto")

BUNDLE_RECORD_MAP = FieldMap(
    columns=(
        "rule_description",
        "srcip",
        "ts",
        "agent_name",
        "proto",
        "user_name",
        "destination_port",
    ),
    paths={
        "ts": "timestamp",
        "user_name": "user",
        **{
            name: name
            for name in (
                "rule_description",
                "srcip",
                "agent_name",
                "proto",
                "destination_port",
            )
        },
    },
    types={"destination_port": "int"},
)


def _drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("line", F.expr(strip_whitespace("line"))).where(
        "line != ''"
    )


def _parse_failure_reason(column: str) -> str:
    return f"if(startswith({column}, '{{') AND length({column}) > {MAX_STRING_LENGTH}, '{TOO_LONG}', '{NOT_AN_OBJECT}')"


def parse_alert_lines(
    lines_df: DataFrame, field_map: FieldMap = STANDARD_MAP
) -> DataFrame:
    """Parse each non-blank ``line`` into an ``id`` and a flat ``alert``, or a ``reason`` and ``text`` if invalid."""
    if "id" not in field_map.columns:
        raise ValueError("a field map for alerts needs an id column")
    origin_struct = f"struct({', '.join(f'`{name}`' for name in lines_df.columns if name != 'line')}) AS _origin"
    json_df = with_json_object(_drop_blank_lines(lines_df), "line")
    is_valid = "is_object AND coalesce(id, '') != ''"
    return field_map.flatten(
        json_df, JSON_ROOT, origin_struct, "line AS _line", "is_object"
    ).selectExpr(
        "_origin.*",
        f"if({is_valid}, NULL, if(is_object, '{NO_ID}', {_parse_failure_reason('_line')})) AS reason",
        f"if({is_valid}, NULL, _line) AS text",
        f"if({is_valid}, id, NULL) AS id",
        f"struct({', '.join(f'`{name}`' for name in field_map.columns)}) AS alert",
    )


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that contain a valid alert."""
    return parsed_df.where("id IS NOT NULL")


def first_alert_per_id(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate by ``id``, keeping the ``alert`` from the first valid line."""
    return first_per_key(
        filter_valid_lines(parsed_df).select("id", "line_no", "alert"),
        ["id"],
        "line_no",
    )


def select_new_alerts(
    parsed_df: DataFrame, stored_df: DataFrame | None = None
) -> DataFrame:
    """Return the alerts to insert: those from ``first_alert_per_id`` that are not already stored."""
    deduplicated_df = first_alert_per_id(parsed_df)
    return (
        deduplicated_df
        if stored_df is None
        else exclude_processed(deduplicated_df, stored_df)
    ).select("alert.*")


def collect_rejected_lines(
    parsed_df: DataFrame,
    origin: str,
    position: str = "NULL",
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate rejected lines per origin and ``group_by`` key, with their reason, first position and count."""
    return (
        parsed_df.where("reason IS NOT NULL")
        .groupBy(F.expr(f"string({origin}) AS origin"), "text", "reason", *group_by)
        .agg(
            F.expr(f"string(min({position})) AS position"), F.expr("count(*) AS copies")
        )
        .selectExpr(
            "origin",
            "sha2(text, 256) AS text_hash",
            "position",
            "reason",
            "copies",
            "text",
            *group_by,
        )
    )


def build_load_report(lines_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Count, per file, the lines that a load would insert, skip as duplicates and reject as invalid."""
    stripped_df = lines_df.withColumn("line", F.expr(strip_whitespace("line")))
    ids_df = truncate_lineage(
        with_json_object(stripped_df, "line").selectExpr(
            "file_name",
            "line_no",
            "line != '' AS is_filled",
            f"if(is_object, nullif({JSON_ROOT.at('id').string()}, ''), NULL) AS id",
        )
    )
    valid_df = filter_valid_lines(ids_df)
    inserts_df = exclude_processed(
        first_per_key(valid_df, ["id"], "line_no"),
        BatchIds.of(valid_df).candidates_in(stored_df),
    )
    flags_df = ids_df.selectExpr(
        "file_name", "is_filled", "id IS NOT NULL AS is_good", "false AS is_inserted"
    ).union(inserts_df.selectExpr("file_name", "false", "false", "true"))
    return flags_df.groupBy("file_name").agg(
        F.expr("count_if(is_filled) AS n_lines"),
        F.expr("count_if(is_inserted) AS inserted"),
        F.expr("count_if(is_good) - count_if(is_inserted) AS skipped"),
        F.expr("count_if(is_filled) - count_if(is_good) AS bad"),
    )


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate lines by their stripped text, returning each line's hash and occurrence count.

    JSON objects also get their ``archived`` form. Lines that are too long to parse keep their text in ``too_long``.
    """
    distinct_lines_df = (
        _drop_blank_lines(lines_df)
        .groupBy("line")
        .agg(F.expr("min(line_no) AS first_line_no"), F.expr("count(*) AS copies"))
        .withColumn("line_hash", sha2("line", 256))
    )
    return with_json_object(distinct_lines_df, "line").selectExpr(
        "line_hash",
        "first_line_no",
        "copies",
        f"{JSON_ROOT.at('id').string()} AS id",
        "is_object",
        f"if(is_object, {_with_hash_field()}, NULL) AS archived",
        f"if(NOT is_object AND {_parse_failure_reason('line')} = '{TOO_LONG}', line, NULL) AS too_long",
    )


def _with_hash_field() -> str:
    """Build SQL that inserts ``_hash`` into the raw line, preserving its key order, number formats and escapes."""
    without_old_hash = f"to_json(map_filter({JSON_ROOT.get('map<string, variant>')}, (key, value) -> key != '_hash'))"
    json_text = f"if({JSON_ROOT.at('_hash').present()}, {without_old_hash}, line)"
    # Valid JSON only has raw line breaks between tokens, so they can safely be replaced with spaces.
    members = rf"replace(replace(substr({json_text}, 2), '\n', ' '), '\r', ' ')"
    separator = rf"if({json_text} RLIKE r'^\{{\s*\}}', '', ',')"
    return f"""concat('{{"_hash":"', line_hash, '"', {separator}, {members})"""


def parse_sensor_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-blank sensor lines into typed network events, with the stripped ``text`` and a ``reason`` if invalid."""
    reason_expr = f"if(is_object, NULL, {_parse_failure_reason('line')}) AS reason"
    json_df = with_json_object(_drop_blank_lines(lines_df), "line")
    return NETWORK_EVENT_MAP.flatten(
        json_df, JSON_ROOT, "sensor", "line AS text", reason_expr
    )


def parse_bundles(bundles_df: DataFrame) -> DataFrame:
    """Parse each export document into an array of ``records``, or a ``reason`` and the raw ``text`` if invalid."""
    json_df = with_json_object(
        bundles_df.withColumn("text", F.expr(strip_whitespace("body"))), "text"
    ).withColumn(
        "records",
        F.expr(f"if(is_object, {JSON_ROOT.at('alerts').get('array<variant>')}, NULL)"),
    )
    return json_df.selectExpr(
        "bundle_no",
        "records",
        f"if(records IS NULL, if(is_object, '{NO_ALERT_LIST}', {_parse_failure_reason('text')}), NULL) AS reason",
        "if(records IS NULL, body, NULL) AS text",
    )


def bundle_alerts(parsed_df: DataFrame) -> DataFrame:
    """Return distinct records with their count in ``copies``. Records have no id, so a content hash is used."""
    record = JsonValue("record")
    columns = BUNDLE_RECORD_MAP.columns
    content_json = f"to_json(array({', '.join(f'string({name})' for name in columns)}))"
    records_df = parsed_df.selectExpr("explode(records) AS record").where(
        f"{record.get('struct<>')} IS NOT NULL"
    )
    return (
        BUNDLE_RECORD_MAP.flatten(records_df, record)
        .groupBy(*columns)
        .agg(F.expr("count(*) AS copies"))
        .selectExpr(f"sha2({content_json}, 256) AS id", "*")
    )


def field_coverage(lines_df: DataFrame) -> DataFrame:
    """Count the distinct objects in which each top-level key and ``data`` network field is present, and non-empty.

    Objects are reduced to a hash and key lists before the shuffle, then counted per combination of key lists. Values
    are only checked for emptiness, so long strings are truncated and lines too long for the parser still count.
    """
    map_type = "map<string, string>"
    network_map = f"map_filter(data, (key, value) -> key IN ({', '.join(map(quoted, NETWORK_FIELDS))}))"
    key_list_exprs = {
        f"{scope}_{metric}": f"map_keys({map_expr})"
        for scope, fields in {"top": "top", "data": network_map}.items()
        for metric, map_expr in {
            "present": fields,
            "filled": f"map_filter({fields}, (key, value) -> value != '')",
        }.items()
    }
    key_list_counts_df = truncate_lineage(
        with_json_object(
            _drop_blank_lines(lines_df).selectExpr(
                "line", f"{truncate_long_strings('line')} AS outline"
            ),
            "outline",
        )
        .where("is_object")
        .selectExpr(
            "line",
            f"{JSON_ROOT.get(map_type)} AS top",
            f"{JSON_ROOT.at('data').get(map_type)} AS data",
        )
        .selectExpr(
            "unhex(sha2(line, 256))",
            *(f"{expr} AS {name}" for name, expr in key_list_exprs.items()),
        )
        .distinct()
        .groupBy(*key_list_exprs)
        .count()
    )
    total_objects = key_list_counts_df.selectExpr("coalesce(sum(count), 0)").first()[0]
    observed_fields_df = union_with_tag(
        {
            scope: key_list_counts_df.selectExpr(
                f"explode({scope}_present) AS field",
                "count",
                f"{scope}_filled AS filled",
            )
            for scope in ("top", "data")
        },
        "scope",
    )
    default_fields_df = create_literal_df(
        lines_df.sparkSession,
        [("data", name, 0, []) for name in NETWORK_FIELDS],
        observed_fields_df.schema,
    )
    return (
        observed_fields_df.union(default_fields_df)
        .groupBy("scope", "field")
        .agg(
            F.expr("sum(count) AS n_present"),
            F.expr("sum(if(array_contains(filled, field), count, 0)) AS n_filled"),
        )
        .selectExpr("*", f"try_divide(n_present, {total_objects}) AS share")
    )
