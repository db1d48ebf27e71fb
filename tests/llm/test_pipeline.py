"""Test the corpus pipeline, in which each stage runs on the output of the previous one."""

import shutil
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col, concat, expr, lit, repeat

import corpus_pipeline
from alertsift.sources.scratch import get_scratch_dir, stored
from tests.llm.support import token_digests
from tests.support import assert_rows_equal

COPY, NEAR_COPY, LEAK, JUNK, TOXIC = range(10_000, 10_005)
TABLES = ("documents", "labels", "benchmark")


@pytest.fixture(scope="module")
def planted(medium_dir, tmp_path_factory):
    """Write a test dataset and return its directory and the IDs of its clean documents.

    The dataset includes edge-case rows, conflicting column names and a synthetic case for each stage.
    """
    data_dir = tmp_path_factory.mktemp("planted")
    docs, labels, benchmark = (
        pd.read_parquet(f"{medium_dir}/{name}.parquet") for name in TABLES
    )
    labelled = docs.merge(labels)
    clean_docs = labelled[(labelled.quality == 1) & (labelled.toxic == 0)]
    long_texts = clean_docs.text[clean_docs.n_chars > 3_000].tolist()
    cases = {
        COPY: long_texts[0],
        NEAR_COPY: long_texts[1].replace(" ", " anew ", 2),
        LEAK: f"{long_texts[2][:900]} {benchmark.text[0]} {long_texts[3][:900]}",
        JUNK: long_texts[4].upper().replace(" ", "!! "),
        TOXIC: " ".join(
            labelled.text[(labelled.quality == 1) & (labelled.toxic == 1)][:4]
        ),
        10_005: None,
        10_006: "",
        None: "a row without an id",
    }
    synthetic_docs = pd.DataFrame(
        {"doc_id": pd.array(list(cases), "Int64"), "text": list(cases.values())}
    )
    all_docs = pd.concat([docs, docs[:5], synthetic_docs]).assign(
        score="mine", row_key="mine", ids="mine"
    )
    all_docs.to_parquet(data_dir / "documents.parquet", index=False)
    for name in ("labels", "benchmark"):
        shutil.copy(f"{medium_dir}/{name}.parquet", data_dir)
    return str(data_dir), set(clean_docs.doc_id)


def test_each_stage_drops_expected_rows_and_remaining_rows_are_encoded(
    spark, planted, library_ids, monkeypatch
):
    data_dir, clean_ids = planted
    stage_inputs, schemas = [], []

    def stage_spy(stage, spark, docs_df, tables_dir):
        stage_inputs.append(set(docs_df.collect()))
        schemas.append(docs_df.schema)
        return stage(spark, docs_df, tables_dir)

    stages = [
        (name, partial(stage_spy, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded_rows = corpus_pipeline.run(spark, data_dir).collect()

    assert schemas == schemas[:1] * len(stages) and not list(
        Path(get_scratch_dir(spark)).glob("stages-*")
    )
    assert all(after <= before for before, after in zip(stage_inputs, stage_inputs[1:]))
    dropped_ids = [
        {row.doc_id for row in before - after}
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    case_ids = {COPY, NEAR_COPY, LEAK, JUNK, TOXIC}
    assert [ids & case_ids for ids in dropped_ids] == [
        {JUNK},
        {TOXIC},
        {COPY, NEAR_COPY},
        {LEAK},
    ]
    assert len((dropped_ids[0] | dropped_ids[1]) & clean_ids) <= len(clean_ids) / 100
    assert len(encoded_rows) == len(stage_inputs[-1])
    expected = {
        (row.doc_id, *token_digests(row.text, library_ids(row.text)))
        for row in stage_inputs[-1]
    }
    assert {row[:4] for row in encoded_rows} == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_empty_output(spark, small_dir, name, stage):
    assert (
        stage(
            spark,
            spark.read.parquet(f"{small_dir}/documents.parquet").limit(0),
            small_dir,
        ).collect()
        == []
    )


@pytest.fixture(scope="module")
def very_long(spark, small_dir):
    """Return a DataFrame with one 50 MB text: a repeated clean document followed by a benchmark item."""
    docs, labels, benchmark = (
        pd.read_parquet(f"{small_dir}/{name}.parquet") for name in TABLES
    )
    clean_text = (
        max(
            docs.merge(labels)
            .query("quality == 1 and toxic == 0 and n_chars < 3000")
            .text,
            key=len,
        )
        + " "
    )
    text = concat(
        repeat(lit(clean_text), expr(f"int(id) + {50_000_000 // len(clean_text)}")),
        lit(benchmark.text[0]),
    )
    return stored(
        spark.range(1, 2, 1, 1).select(col("id").alias("doc_id"), text.alias("text"))
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_very_long_text_is_not_truncated(spark, small_dir, very_long, name, stage):
    digest_expr = "decoded_sha256" if name == "tokenization" else "sha2(text, 256)"
    expected = (
        [] if name == "decontamination" else very_long.selectExpr("sha2(text, 256)")
    )
    assert_rows_equal(
        stage(spark, very_long, small_dir).selectExpr(digest_expr), expected
    )


def test_drops_reworded_benchmark_item_with_no_shared_bigrams(spark, docs_of, tmp_path):
    # The benchmark item is synthetic. The contaminated text has all of its words, but no two are close together.
    item_words = [f"q{i}" for i in range(7)]
    pd.DataFrame({"item_id": [1], "text": [" ".join(item_words)]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )
    uncontaminated_df = corpus_pipeline.keep_uncontaminated(
        spark, docs_of(" um er ".join(item_words), "harmless"), str(tmp_path)
    )
    assert_rows_equal(uncontaminated_df.select("text"), [("harmless",)])
