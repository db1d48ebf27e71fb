"""CSV and JSON Lines exports for external tools. Each export fails if its output directory already exists."""

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str) -> int:
    """Write RFC 4180 CSV with a header and return the row count. Null is an empty field; an empty string is ``""``."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return df.count()


def write_report_csv(summary: DataFrame, path: str, *order) -> int:
    """Write a small summary as a single sorted CSV file and return the row count."""
    return write_csv(summary.repartition(1).sortWithinPartitions(*order), path)


def write_json_lines(json_df: DataFrame, path: str) -> None:
    """Write a single column of JSON strings, one per line."""
    json_df.write.text(path)
