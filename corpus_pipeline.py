"""From raw documents to token ids: drop junk, abuse, near copies and benchmark leaks, then encode what is left.

Each stage takes the Spark session, the previous stage's output and the input table directory. Filter stages return
rows unchanged, including any extra columns. They treat null text as empty and give duplicate rows the same result,
until the near-duplicate stage keeps only one of them. Empty input produces empty output. Every stage processes each
text in full, regardless of length, so a task needs up to about 100 bytes of memory per character of its longest text.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from alertsift.llm import plans
from alertsift.llm.columns import filter_preserving_columns
from alertsift.llm.decontamination import decontaminate
from alertsift.llm.jaccard import drop_near_duplicates
from alertsift.operators.skew import repartition_if_small
from alertsift.session import build_session
from alertsift.sources.catalog import read_table
from alertsift.sources.scratch import stored, work_tables


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    model = plans.train_quality_model(spark, sf_dir)
    return filter_preserving_columns(
        repartition_if_small(docs),
        lambda df: model.score(df).where(col("score") >= plans.QUALITY_THRESHOLD),
    )


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    model = plans.train_toxicity_model(spark, sf_dir)
    return filter_preserving_columns(
        repartition_if_small(docs),
        lambda df: model.score(df).where(col("score") < plans.TOXICITY_THRESHOLD),
    )


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(repartition_if_small(docs), words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased item from the benchmark in ``sf_dir``."""
    return decontaminate(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as little-endian 32-bit token ids, with digests of the ids and of their decoded text."""
    return plans.encode_with_digests(
        repartition_if_small(docs), plans.read_vocabulary()
    )


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet.

    Intermediate results are written to the shared scratch directory and deleted at the end. The final result is
    written to the new directory ``out`` if given, and otherwise stays in the scratch directory.
    """
    docs, (*filter_stages, (_, final_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with work_tables(spark, "stages") as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), out)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("out", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables, args.out)


if __name__ == "__main__":
    main()
