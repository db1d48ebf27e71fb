"""SQL expressions for cleaning, parsing and matching raw text."""

ASCII_WHITESPACE = " \t\n\x0b\f\r"


def quoted(text: str) -> str:
    """Return a SQL string literal. ``${`` is also escaped to prevent Spark's variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        + "'"
    )


def double(number: float) -> str:
    """Return a SQL double literal with no loss of precision."""
    return f"double('{float(number)!r}')"


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire string matches the regex. Unlike ``$``, this does not allow a trailing newline."""
    return f"({text} RLIKE {quoted(rf'\A(?:{pattern})\z')})"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace, including the tabs and newlines that ``trim`` would leave."""
    # btrim decodes the entire string, so only call it when either end may have whitespace.
    needs_trim = " OR ".join(
        [
            f"ascii({text}) <= 32",
            *(f"endswith({text}, {quoted(char)})" for char in ASCII_WHITESPACE),
        ]
    )
    return f"if({needs_trim}, btrim({text}, {quoted(ASCII_WHITESPACE)}), {text})"


def to_flag(condition: str) -> str:
    """Convert a condition to 1 if it is true, or 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def parse_leading_integer(text: str) -> str:
    """Parse a string's leading integer: '22/tcp' yields 22 and 'any' yields 0. Null, '' and overflow yield null."""
    digits = f"regexp_extract({text}, '^ *([+-]?[0-9]+)', 1)"
    return (
        f"if({text} != '', try_cast(coalesce(nullif({digits}, ''), '0') AS INT), NULL)"
    )


def parse_decimal(text: str) -> str:
    """Parse a decimal string as a double, so '022' and '22.0' compare equal. Any other input yields null."""
    is_number = full_match(text, r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *")
    # Adding zero normalizes -0.0 to 0.0.
    return f"if({is_number}, try_cast({text} AS DOUBLE) + 0D, NULL)"


def contains_pattern(text: str, pattern: str) -> str:
    """Match a substring case-insensitively, treating ``%`` and ``_`` as SQL LIKE wildcards."""
    like_pattern = "%" + pattern.replace("\\", "\\\\") + "%"
    return f"(lower({text}) LIKE lower({quoted(like_pattern)}))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide two expressions, yielding 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
