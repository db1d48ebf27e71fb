"""Strict JSON validation and typed value extraction using Spark's variant type."""

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from alertsift.functions.text import to_flag, full_match, quoted

# JSON serializations of the variant values treated as false.
_FALSY = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


@dataclass(frozen=True)
class JsonValue:
    """A JSON path into a variant. Accessors return SQL that is null if the path is missing or cannot be traversed."""

    variant: str
    path: str = "$"

    @classmethod
    def constant(cls, value: str | int | None) -> "JsonValue":
        return cls(f"parse_json({quoted(json.dumps(value))})")

    def at(self, dotted_path: str) -> "JsonValue":
        return self.below(dotted_path.split("."))

    def below(self, keys: Iterable[str]) -> "JsonValue":
        return JsonValue(
            self.variant, self.path + "".join(f'["{key}"]' for key in keys)
        )

    def get(self, sql_type: str = "variant") -> str:
        if (self.path, sql_type) == ("$", "variant"):
            return self.variant
        return (
            f"try_variant_get({self.variant}, {quoted(self.path)}, {quoted(sql_type)})"
        )

    def present(self) -> str:
        """Check whether the key exists, even if its value is JSON null."""
        return f"({self.get()} IS NOT NULL)"

    def kind(self) -> str:
        return f"schema_of_variant({self.get()})"

    def text(self) -> str:
        """Cast any value to a string, so that a port sent as 22 or "22" gives the same result."""
        return self.get("string")

    def string(self) -> str:
        """Extract the value if it is a JSON string, otherwise null."""
        return f"if({self.kind()} = 'STRING', {self.text()}, NULL)"

    def integer(self) -> str:
        """Cast a JSON integer or digit string to a 32-bit integer. Other values and overflow yield null."""
        is_integer = (
            f"{self.kind()} = 'BIGINT' OR {full_match(self.string(), '[0-9]+')}"
        )
        return f"if({is_integer}, try_cast({self.text()} AS INT), NULL)"

    def flag(self) -> str:
        """Map missing, null, false, zero and empty values to 0, and everything else to 1."""
        return to_flag(
            f"to_json({self.get()}) NOT IN ({', '.join(map(quoted, _FALSY))})"
        )

    def text_list(self) -> str:
        """Extract an array of strings, wrapping a scalar string in a single-element array."""
        return f"coalesce({self.get('array<string>')}, if({self.kind()} = 'STRING', array({self.text()}), NULL))"


@dataclass(frozen=True)
class JsonText:
    """A JSON value that has already been extracted as a string."""

    sql: str

    def text(self) -> str:
        return self.sql


class JsonFields:
    """Extracts multiple paths from a document with one struct cast, instead of traversing from the root for each.

    Fields in ``text_paths`` only support ``text``; those in ``variant_paths`` remain variants.
    """

    def __init__(
        self,
        document: JsonValue,
        text_paths: Iterable[str],
        variant_paths: Iterable[str],
    ):
        self._places: dict[tuple[str, ...], JsonValue | JsonText] = {}
        paths = {tuple(path.split(".")): True for path in text_paths} | {
            tuple(path.split(".")): False for path in variant_paths
        }
        self.sql = f"{document.get(self._layout(paths, (), '_fields'))} AS _fields"

    def at(self, dotted_path: str) -> JsonValue | JsonText:
        return self._places[tuple(dotted_path.split("."))]

    def _layout(
        self, paths: dict[tuple[str, ...], bool], prefix: tuple[str, ...], sql: str
    ) -> str:
        """Return the SQL type of the node at ``prefix`` and register an accessor for each requested path.

        ``paths`` maps each path, relative to the node, to whether it can be extracted as a string.
        """
        if paths == {(): True}:
            self._places[prefix] = JsonText(sql)
            return "string"
        keys = sorted({path[0] for path in paths if path})
        # Fall back to variant: a struct can't hold the node's own value or distinguish keys that differ only in case.
        if () in paths or len({key.lower() for key in keys}) < len(keys):
            self._places |= {
                prefix + path: JsonValue(sql).below(path) for path in paths
            }
            return "variant"
        struct_fields = []
        for key in keys:
            child_paths = {
                path[1:]: as_text for path, as_text in paths.items() if path[0] == key
            }
            struct_fields.append(
                f"`{key}`: {self._layout(child_paths, (*prefix, key), f'{sql}.`{key}`')}"
            )
        return f"struct<{', '.join(struct_fields)}>"


JSON_ROOT = JsonValue("_json", "$[0]")
# Spark's JSON parser rejects string values longer than this many characters.
MAX_STRING_LENGTH = 20_000_000
# Matches one literal or escaped character in a JSON string. Keys are limited to 50,000 characters.
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_TRUNCATED_STRING_LENGTH = 100_000


def truncate_long_strings(text: str) -> str:
    """Truncate long strings in a JSON document that exceeds the parser's limit, preserving its keys and structure."""
    pattern = f'"({_JSON_CHAR_PATTERN}{{0,{_TRUNCATED_STRING_LENGTH}}}+){_JSON_CHAR_PATTERN}*+"'
    return f"""if(octet_length({text}) > {MAX_STRING_LENGTH}, regexp_replace({text}, {quoted(pattern)}, '"$1"'), {text})"""


def with_json_object(df: DataFrame, column: str) -> DataFrame:
    """Parse a whitespace-stripped column and add ``is_object``, which is true if it holds exactly one JSON object.

    Use ``JSON_ROOT`` to access the parsed object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is wrapped in an
    array with its own hash as a sentinel second element, which the parser only reaches if nothing follows the object.
    Objects with duplicate keys are ambiguous and treated as invalid.
    """
    wrapped = f"concat('[', {column}, ',', xxhash64({column}), ']')"
    parsed = f"if(startswith({column}, '{{'), try_parse_json({wrapped}), NULL)"
    sentinel_matches = (
        f"{JsonValue('_json', '$[1]').get('bigint')} <=> xxhash64({column})"
    )
    # Filters on a generator's output are not pushed down, so downstream predicates can't make Spark parse a line twice.
    return df.selectExpr("*", f"explode(array({parsed})) AS _json").selectExpr(
        "*", f"{sentinel_matches} AS is_object"
    )
