"""Hard negative mining for contrastive training: find rows with another label that score almost as high as a positive.

Negatives that outscore the positive are often mislabelled, and those far below it provide no training signal. Each
(anchor, positive) pair therefore takes the top rows from a score window just below the positive's score. Scores are
inner products of quantised vectors, so both scores and ties are deterministic across machines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from alertsift.llm.score_windows import (
    UNBOUNDED,
    TreeLimits,
    WindowIndex,
    build_window_index,
)
from alertsift.operators.keyed import first_per_key
from alertsift.sources.scratch import stored, work_tables


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the number of ``positives`` per anchor, ``negatives`` per positive, and the score window.

    The window spans ``low_percent`` to ``high_percent`` of the positive's score, inclusive. Each embedding component x
    is quantised to floor(``scale`` * x).
    """

    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: int = 256

    def __post_init__(self):
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.low_percent <= self.high_percent <= 200
        ):
            raise ValueError(
                "counts and scale must be positive, and the window must lie between 0 and 200 percent"
            )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    sizes: TreeLimits = TreeLimits(),
) -> DataFrame:
    """Mine training triplets by exact search over rows of ``vec_id``, ``embedding`` and an integer ``label``.

    The result has ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. An anchor's positives are the top-scoring other rows with the same label. Rows are ranked by
    descending score, with ties broken by smallest id. If fewer rows qualify than requested, all of them are returned;
    a positive with a score below zero has an empty window.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated by
    id, keeping the smallest by label and vector. Short vectors are zero-padded. Other columns are ignored, whatever
    their names, and empty input gives empty output. Vectors whose scores would overflow 64 bits are rejected.
    """
    with work_tables(embeddings.sparkSession, "negatives") as store:
        rows = store(_quantise_embeddings(embeddings, is_anchor, config.scale))
        index = build_window_index(rows.drop("is_anchor"), sizes, store)
        anchors = store(rows.where("is_anchor"))
        positives = index.search(
            store(_positive_search_windows(index, anchors, config.positives)),
            config.positives,
            same_label=True,
        )
        windows = (
            positives.selectExpr("key AS vec_id", "found_id", "score")
            .join(anchors, "vec_id")
            .selectExpr(
                "struct(vec_id AS anchor_id, found_id AS positive_id, score AS positive_score) AS key",
                *anchors.columns,
                f"bigint(ceil(cast(score AS DECIMAL(20)) * {config.low_percent} / 100)) AS low",
                f"bigint(floor(cast(score AS DECIMAL(20)) * {config.high_percent} / 100)) AS high",
            )
        )
        triplets = index.search(windows, config.negatives, same_label=False).selectExpr(
            *("key.anchor_id", "key.positive_id", "rank", "found_id AS negative_id"),
            *("key.positive_score", "score AS negative_score"),
        )
        return stored(triplets)


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    typed_df = embeddings.select(
        col("vec_id").cast("long"),
        col("label").cast("long"),
        col("embedding").cast("array<double>"),
        is_anchor.alias("is_anchor"),
    )
    valid_df = typed_df.where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    rows = valid_df.selectExpr(
        "vec_id",
        "label",
        f"transform(embedding, x -> floor({scale} * x)) AS vector",
        "is_anchor",
    )
    return first_per_key(rows, ["vec_id"], "struct(label, vector, is_anchor)")


def _positive_search_windows(
    index: WindowIndex, anchors: DataFrame, k: int
) -> DataFrame:
    """Build a score window per anchor, using the k-th best match in its own partition as the lower bound.

    The true top k score at least this high, so the bound limits the full search to an annulus. At most k anchors per
    label and partition have no lower bound, so even the most frequent label is not a hot key among them.
    """
    unbounded = anchors.selectExpr(
        "*", "vec_id AS key", f"{-UNBOUNDED} AS low", f"{UNBOUNDED} AS high"
    )
    lower_bounds = index.search(
        unbounded, k, same_label=True, own_part_only=True
    ).where(f"rank = {k}")
    return unbounded.join(lower_bounds, "key", "left").withColumn(
        "low", coalesce("score", "low")
    )
