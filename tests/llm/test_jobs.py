"""End-to-end tests for the jobs and the pipeline on a full corpus and an empty one."""

import html
import re
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rxmart.definitions import definition_sql
from rxmart.llm import jobs
from rxmart.llm.__main__ import main
from rxmart.scratch import stage
from tests.llm.support import table, with_clashing_columns
from tests.support import assert_tables_equal, data_dir, collect_rows, run_jobs

TABLES = ("documents", "labels", "benchmark", "embeddings", "pages", "conversations")
JOBS_WITH_DEFINITIONS = (
    "near_copy_groups",
    "repeated_passages",
    "nearest_vectors",
    "benchmark_leaks",
)
JOBS = {job.__name__: job for job in jobs.JOBS}


def read_input_table(name):
    return pq.read_table(Path(data_dir("sf0.01")) / f"{name}.parquet")


@pytest.fixture(scope="module")
def results(spark):
    return run_jobs(spark, JOBS, data_dir("sf0.01"))


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_reference_sql(results, name):
    with duckdb.connect() as connection:
        for dataset in TABLES:
            connection.register(dataset, read_input_table(dataset))
        assert_tables_equal(
            results[name].result(), pa.table(connection.sql(definition_sql(name)))
        )


def test_quality_is_predicted_for_held_out_documents(results):
    scores = results["quality_scores"].result().to_pandas()
    holdout = scores[scores.held_out].merge(read_input_table("labels").to_pandas())
    assert (
        len(scores) == read_input_table("documents").num_rows
        and scores.score.between(0, 1).all()
    )
    assert (holdout.predicted == holdout.quality).mean() > 0.95
    assert (holdout.predicted[holdout.quality == 0] == 0).mean() > 0.75


def test_low_quality_text_has_higher_perplexity(results):
    scored = pd.merge(
        results["pseudo_likelihoods"].result().to_pandas(),
        read_input_table("labels").to_pandas(),
    )
    low_quality_median, high_quality_median = scored.groupby(
        "quality"
    ).perplexity.median()
    assert low_quality_median > 2 * high_quality_median


def test_each_source_is_within_one_document_of_target(results):
    sources = results["source_mix"].result().to_pandas().groupby("source")
    assert (
        (sources.taken.sum() - sources.target.max()).abs() <= sources["size"].max()
    ).all()
    assert sources.target.max().sum() == pytest.approx(sources["size"].sum().sum())


def test_page_texts_match_article_content(results):
    texts = results["page_texts"].result().to_pandas().set_index("page_id").text
    for page in read_input_table("pages").to_pylist():
        article = re.search(r"(?s)<article>(.*)</article>", page["html"])[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        ]
        assert texts[page["page_id"]] == "\n".join(filter(None, blocks))


def test_cli_runs_job(results, tmp_path):
    main(["page_texts", data_dir("sf0.01"), str(tmp_path / "texts")])
    assert_tables_equal(
        pq.read_table(tmp_path / "texts"), results["page_texts"].result()
    )


def test_empty_corpus_returns_empty_results(spark, results, tmp_path):
    for name in TABLES:
        pq.write_table(read_input_table(name).slice(0, 0), tmp_path / f"{name}.parquet")
    empty_results = run_jobs(
        spark, {"pipeline": corpus_pipeline.run, **JOBS}, str(tmp_path)
    )
    assert {future.result().num_rows for future in empty_results.values()} == {0}
    for name in JOBS:
        assert (
            empty_results[name].result().schema.names
            == results[name].result().schema.names
        )


def test_each_pipeline_stage_produces_expected_output(spark):
    input_dir = data_dir("sf0.01")
    labelled = (
        read_input_table("labels")
        .join(read_input_table("documents"), "doc_id")
        .sort_by("doc_id")
        .to_pylist()
    )
    good_docs = [
        row["text"].split()
        for row in labelled
        if row["quality"] and row["n_chars"] > 2500
    ]
    bad_doc = next(row["text"].split() for row in labelled if "###" in row["text"])
    # Reversing the word order gives synthetic documents of the same quality that duplicate nothing.
    a, b, c, d, low_quality = (
        " ".join(reversed(tokens)) for tokens in [*good_docs[:4], bad_doc]
    )
    benchmark_item = read_input_table("benchmark")["text"][0].as_py().title()
    texts = {
        -9: a,
        -8: low_quality,
        -7: f"{a} The end.",
        -6: f"{c}\n{' '.join(a.split()[100:160])}",
        -5: f"{d} {benchmark_item}",
    }
    rows = [(n, text, None, None, len(text)) for n, text in texts.items()]
    rows += [
        (-4, None, None, None, None),
        (-3, "", "en", "s", 0),
        (None, b, "en", "s", 1),
        rows[0],
    ]
    docs_df = jobs.read_table(spark, input_dir, "documents")
    docs_df = with_clashing_columns(
        docs_df.union(table(spark, docs_df.schema.toDDL(), rows))
    )
    expected_dtypes, outputs = docs_df.dtypes, []
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = stage(run_stage(spark, docs_df, input_dir), "stage")
        synthetic_rows = collect_rows(
            docs_df.where("doc_id <= -5"), "doc_id", "text", "n_chars"
        )
        outputs.append({doc_id: rest for doc_id, *rest in synthetic_rows})

    assert [sorted(ids) for ids in outputs[:4]] == [
        [-9, -7, -6, -5],
        *[[-9, -6, -5]] * 2,
        [-9, -6],
    ]
    assert outputs[4] == {-9: [a, len(a)], -6: [c, len(c)]}
    assert sorted(collect_rows(docs_df.where("doc_id = -9"), "epoch")) == [
        (0,),
        (1,),
        (2,),
    ]
