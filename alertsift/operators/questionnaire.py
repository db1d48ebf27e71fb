"""Scoring for the analyst working-style questionnaire."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# The statement columns that count towards each working style.
ANALYTIC_STATEMENTS = ("statement_2_1", "statement_2_4", "statement_2_5")
INTUITIVE_STATEMENTS = ("statement_2_2", "statement_2_3")


def _agreement_score(statement_columns: Sequence[str]) -> str:
    """Build SQL that sums the answers: 1 for 'True', 0 for 'False' and 0.5 (undecided) for anything else."""
    return " + ".join(
        f"CASE {name} WHEN 'True' THEN 1D WHEN 'False' THEN 0D ELSE 0.5D END"
        for name in statement_columns
    )


def analyst_styles(responses: DataFrame) -> DataFrame:
    """Compute each response's two scores, derive its ``style`` from their difference and add the count per style."""
    if missing_columns := sorted(
        {*ANALYTIC_STATEMENTS, *INTUITIVE_STATEMENTS} - set(responses.columns)
    ):
        raise ValueError(
            f"the questionnaire lacks the columns: {', '.join(missing_columns)}"
        )
    style_expr = "CASE WHEN balance > 1 THEN 'Analytic' WHEN balance < -1 THEN 'Intuitive' ELSE 'Balanced' END"
    classified_df = (
        responses.selectExpr(
            "response_no",
            "analyst_id",
            f"{_agreement_score(ANALYTIC_STATEMENTS)} AS analytic_score",
            f"{_agreement_score(INTUITIVE_STATEMENTS)} AS intuitive_score",
        )
        .selectExpr("*", "analytic_score - intuitive_score AS balance")
        .selectExpr("*", f"{style_expr} AS style")
    )
    style_counts_df = classified_df.groupBy("style").agg(
        expr("count(*) AS style_count")
    )
    return classified_df.join(broadcast(style_counts_df), "style").selectExpr(
        *classified_df.columns, "style_count"
    )
