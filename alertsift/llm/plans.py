"""Pipelines that run the corpus operators on the full tables of a data directory, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, octet_length, sha2

from alertsift.llm import bpe
from alertsift.llm.count_models import score_texts
from alertsift.llm.decontamination import summarize_contamination
from alertsift.llm.exact_copies import mark_duplicates, remove_whitespace
from alertsift.llm.hard_negatives import mine_hard_negatives
from alertsift.llm.jaccard import jaccard_components
from alertsift.llm.naive_bayes import LinearTextModel
from alertsift.llm.neighbours import find_neighbours
from alertsift.llm.periodic_runs import find_runs
from alertsift.llm.ppm import fit_ppm, plain_words
from alertsift.llm.quality import fit_quality
from alertsift.llm.sharding import build_manifest, assign_shard
from alertsift.llm.toxicity import fit_toxicity
from alertsift.llm.unigram import fit_unigram
from alertsift.llm.urls import classify_urls, create_rules_df
from alertsift.operators.skew import repartition_if_small
from alertsift.sources.catalog import read_table
from alertsift.sources.scratch import stored, work_tables

TOKENIZER_FILE = "byte_bpe_50k.json"
# Minimum scores for a text to be classified as toxic and to pass the quality filter, respectively.
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def held_out(fold: int) -> Column:
    """Flag documents excluded from training: those in ``fold`` (one of five deterministic folds) or with a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == fold, lit(True)).alias(
        "held_out"
    )


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> LinearTextModel:
    """Train the toxicity classifier on the labelled documents, holding out fold 0."""
    return fit_toxicity(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> LinearTextModel:
    """Train the quality classifier on the labelled documents, holding out fold 0."""
    return fit_quality(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~held_out(0))


def _predict(model: LinearTextModel, docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return model.score(docs, ["doc_id"]).select(
        "doc_id", held_out(0), "score", predicted
    )


def encode_with_digests(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Return each document's token count, SHA-256 digests of its token ids and decoded text, and the packed ids."""
    return bpe.round_trip(docs, vocabulary, ["doc_id"]).selectExpr(
        "doc_id",
        "octet_length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, its longest run, and digests of all runs and of the collapsed text.

    Ties for the longest run go to the first. ``exponent_milli`` is that run's number of repetitions, in thousandths.
    """
    longest_run = "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1) AS longest"
    serialized_runs = r"array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')), '')"
    return (
        find_runs(docs, keep=["doc_id"])
        .selectExpr("*", longest_run)
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.*",
            "1000 * longest.length div longest.period AS exponent_milli",
            f"sha2({serialized_runs}, 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def mine_training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine positives and their hard negatives for every embedding whose id is divisible by 100."""
    return mine_hard_negatives(embeddings, col("vec_id") % 100 == 0)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a PPM model and a unigram baseline, trained without fold 1."""
    docs = read_texts(spark, data_dir)
    training_docs = docs.where(~held_out(1))
    scored = score_texts(
        docs, fit_unigram(training_docs), fit_ppm(training_docs, prepare=plain_words)
    )
    return scored.select(
        "doc_id",
        held_out(1),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score"),
        expr("-score * log2(10) / (n_bytes + 1) AS bits_per_byte"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of near-duplicates (0.9 Jaccard similarity on 3-word shingles)."""
    return jaccard_components(read_texts(spark, data_dir), words=3, threshold=0.9)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    return _predict(
        train_toxicity_model(spark, data_dir),
        read_texts(spark, data_dir),
        TOXICITY_THRESHOLD,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked and report the matching rule. Pages that match no rule are allowed."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Return each document's shard, slot, size and checksum, and the shard it would get if one more were added.

    The size is the text's UTF-8 byte length plus an eight-byte header. Null texts are treated as empty.
    """
    content = coalesce(col("text").cast("binary"), lit(b""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return build_manifest(records, "doc_id", num_shards).select(
        *records.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        assign_shard("doc_id", num_shards + 1).alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    return _predict(
        train_quality_model(spark, data_dir),
        read_texts(spark, data_dir),
        QUALITY_THRESHOLD,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, reporting the closest match and its position."""
    return summarize_contamination(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_with_digests(
        read_texts(spark, data_dir), read_vocabulary(tokenizer_dir)
    ).drop("ids")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark which document to keep in each group."""
    with work_tables(spark, "copies") as materialize:
        marked = mark_duplicates(
            read_texts(spark, data_dir),
            remove_whitespace(),
            ["doc_id"],
            spill=materialize,
        )
        digest = sha2("content", 256).alias("text_sha256")
        return stored(marked.select("doc_id", "keep_id", "group_size", "kept", digest))
