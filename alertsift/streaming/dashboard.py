"""Keep the dashboard's tables up to date from a stream of raw log lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from alertsift.functions.buckets import ONLINE_CUTOFFS, Ladder
from alertsift.jobs.ingest import load_alert_lines
from alertsift.jobs.scoring import score_new_rows
from alertsift.jobs.summaries import update_cases
from alertsift.ml.scoring import Model
from alertsift.operators.alerts import to_alerts
from alertsift.sources.feeds import add_line_numbers
from alertsift.sources.field_map import STANDARD_MAP, FieldMap
from alertsift.sources.warehouse import Warehouse
from alertsift.streaming.runner import StreamOptions, start
from alertsift.streaming.scoring import score_alert_batch


def keep_dashboard(
    warehouse: Warehouse,
    model: Model,
    lines: DataFrame,
    options: StreamOptions,
    field_map: FieldMap = STANDARD_MAP,
    ladder: Ladder = ONLINE_CUTOFFS,
) -> StreamingQuery:
    """Load each micro-batch, publish a score for every unscored alert in storage, and update the case table.

    The last two steps read incrementally from the event table rather than the micro-batch. They therefore also cover
    historical alerts and those loaded by batch jobs, and after a restart each resumes from its own last commit.
    """
    events_table = warehouse.table("alert_events")
    scores_table = warehouse.scores("published")

    def update_scores_and_cases() -> None:
        score_new_rows(
            events_table,
            scores_table,
            lambda unscored_df: score_alert_batch(
                to_alerts(unscored_df), model, ladder
            ),
        )
        update_cases(warehouse, scores_table)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        load_alert_lines(warehouse, add_line_numbers(batch_df), field_map)
        update_scores_and_cases()

    update_scores_and_cases()
    return start(lines, write_batch, options)
