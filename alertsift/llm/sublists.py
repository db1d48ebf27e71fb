"""Split long posting lists on the executors to keep the rows scanned per query stable as the table grows.

The graph's centroids are fitted on a single bounded sample, so their posting lists grow with the table. Each long list
therefore gets its own balanced centroids, fitted on a bounded sample of that list. They are stored in a table with one
row per list, which is joined to that list's vectors and queries and never collected to the Spark driver.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from alertsift.llm.centroids import (
    SAMPLES_PER_LIST,
    to_scaled_matrix,
    fit_balanced_centroids,
    split_into_chunks,
    l2_normalize,
)
from alertsift.llm.ragged import RaggedArray
from alertsift.sources.scratch import create_literal_df, pinned, stored

# Lists with more postings than this are split into sublists of about half this size.
LIST_ROWS = 1024
_BATCH_ROWS = 8192


@dataclass(frozen=True)
class SublistCentroids:
    """The IDs (``numbers``) and ``centroids`` of the split lists. An unsplit list has a single sublist, 0."""

    numbers: tuple[int, ...] = ()
    centroids: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        entries: DataFrame,
        list_sizes: np.ndarray,
        list_rows: int,
        sample_rows: int,
        min_samples: int,
    ) -> Self:
        """Fit centroids for each long ``list`` on at most about ``sample_rows`` rows of ``vec_id`` and ``embedding``.

        A centroid is kept only if ``min_samples`` sampled vectors are nearest to it, so no query probes an empty sublist.
        """
        samples_per_sublist = max(SAMPLES_PER_LIST, 3 * min_samples)
        fractions = [
            (list_id, min(2 * samples_per_sublist / list_rows, sample_rows / size))
            for list_id, size in enumerate(list_sizes.tolist())
            if size > list_rows
        ]
        if not fractions:
            return cls()

        def fit_list_centroids(sample: pa.Table) -> pa.Table:
            points = l2_normalize(
                to_scaled_matrix(sample.sort_by("vec_id")["embedding"])
            )
            centroids = fit_balanced_centroids(
                points, max(len(points) // samples_per_sublist, 1)
            )
            cluster_sizes = np.bincount(
                _nearest_centroids(points, centroids, 1)[:, 0], minlength=len(centroids)
            )
            valid_centroids = centroids[
                cluster_sizes >= min(min_samples, cluster_sizes.max())
            ]
            return pa.table(
                {"list": sample["list"][:1], "centroids": [valid_centroids.tobytes()]}
            )

        fractions_df = broadcast(
            create_literal_df(entries.sparkSession, fractions, "list int, share double")
        )
        sample_df = entries.join(fractions_df, "list").where(
            xxhash64("list", "vec_id") / 2.0**64 + 0.5 <= col("share")
        )
        centroids_df = stored(
            sample_df.groupBy("list").applyInArrow(
                fit_list_centroids, "list int, centroids binary"
            )
        )
        return cls(
            tuple(list_id for (list_id,) in centroids_df.select("list").collect()),
            centroids_df,
        )

    def nearest(self, entries: DataFrame, k: int | None = None) -> DataFrame:
        """Add the ``k`` nearest ``sublists`` within each entry's list (all by default), nearest first."""
        is_split = col("list").isin(list(self.numbers))
        columns = entries.columns
        unsplit_df = entries.where(~is_split).selectExpr("*", "array(0) AS sublists")
        if not self.numbers:
            return unsplit_df

        def assign_sublists(rows: pa.Table, list_centroids: pa.Table) -> pa.Table:
            points = l2_normalize(to_scaled_matrix(rows["embedding"]))
            centroids = np.frombuffer(
                list_centroids["centroids"][0].as_py(), np.float32
            ).reshape(-1, points.shape[1])
            nearest_ids = _nearest_centroids(points, centroids, k)
            sublists = RaggedArray.of_lengths(
                nearest_ids.ravel(), np.full(len(nearest_ids), nearest_ids.shape[1])
            )
            return rows.select(columns).append_column("sublists", sublists.to_list())

        # Salt each list's entries to spread them across tasks, and replicate the centroids for each salt value.
        split_df = entries.where(is_split)
        salt_counts = broadcast(
            pinned(
                split_df.groupBy("list").agg(
                    expr(f"ceil(count(*) / {_BATCH_ROWS}) AS turns")
                )
            )
        )
        salted_df = split_df.join(salt_counts, "list").selectExpr(
            *columns, "pmod(xxhash64(vec_id), turns) AS turn"
        )
        explode_salts = "explode(sequence(0L, turns - 1)) AS turn"
        salted_centroids = self.centroids.join(salt_counts, "list").selectExpr(
            "list", "centroids", explode_salts
        )
        cogrouped = salted_df.groupBy("list", "turn").cogroup(
            salted_centroids.groupBy("list", "turn")
        )
        return cogrouped.applyInArrow(
            assign_sublists, unsplit_df.schema.toNullable()
        ).union(unsplit_df)

    def entered(self, entries: DataFrame, k: int) -> DataFrame:
        """Explode each entry into one row per ``sublist`` among its ``k`` nearest."""
        return self.nearest(entries, k).selectExpr(
            *entries.columns, "explode(sublists) AS sublist"
        )


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int | None
) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids.

    Ties go to the lowest index for any ``k``, so a query probes the sublist where identical vectors were indexed.
    """
    results = []
    for chunk in split_into_chunks(points):
        cosines = chunk @ centroids.T
        ranked_ids = (
            cosines.argmax(axis=1, keepdims=True)
            if k == 1
            else np.argsort(-cosines, axis=1, kind="stable")
        )
        results.append(ranked_ids[:, :k].astype(np.int32))
    return np.concatenate(results)
