"""Tests for the predefined corpus jobs and the pipeline on realistic, edge-case and empty data."""

import subprocess
import sys
import zlib
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from salestrata.llm import queries, queries_sql
from salestrata.llm.corpus import read_documents, read_labels, materialise
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.texts import abusive, make_docs_df, prose


def write_corpus(folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels_df = docs.sparkSession.createDataFrame(
        labels, "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.exact_copies, queries_sql.EXACT_DEDUP_SQL),
        (queries.repeated_passages, queries_sql.SUBSTRING_DEDUP_SQL),
    ],
    ids=["exact_copies", "repeated_passages"],
)
def test_job_matches_reference_sql(spark, medium_extract, job, statement):
    assert_matches_sql(job(spark, medium_extract), medium_extract, statement)


@pytest.mark.parametrize(
    "job, name",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tmp_path, medium_extract, job, name
):
    scored = sorted(job(spark, medium_extract).collect())
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scored
    )
    labels = dict(read_labels(spark, medium_extract, name).collect())
    held_out = {
        row.doc_id: row.predicted
        for row in scored
        if row.held_out and row.doc_id in labels
    }
    assert sum(
        labels[n] == predicted for n, predicted in held_out.items()
    ) >= 0.95 * len(held_out)

    flipped_labels = [
        (n, *[label ^ (n in held_out)] * 2) for n, label in labels.items()
    ]
    folder = write_corpus(
        tmp_path, read_documents(spark, medium_extract), flipped_labels
    )
    assert [r.score for r in sorted(job(spark, folder).collect())] == [
        r.score for r in scored
    ]


def test_language_model_beats_unigram_baseline_on_held_out_docs(spark, small_extract):
    held_out_df = queries.compute_likelihood_scores(spark, small_extract).filter(
        "held_out"
    )
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.98 * base_score


@pytest.mark.parametrize(
    "job",
    [
        queries.source_mix,
        queries.sentence_pieces,
        queries.token_corpus,
        queries.quality_verdicts,
        queries.near_copies,
    ],
)
def test_job_returns_one_row_per_document(spark, small_extract, job):
    doc_ids_df = read_documents(spark, small_extract).select("doc_id")
    assert_same_rows(
        [row[:1] for row in job(spark, small_extract).collect()], doc_ids_df
    )


def test_model_unpickles_without_package_installed(spark, small_extract):
    pickled_model = cloudpickle.dumps(
        queries.train_toxicity_model(spark, small_extract)
    )
    script = "import pickle, sys; sys.modules['salestrata'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=pickled_model, check=True)


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path):
    clean = {n: prose(n, 80).lower().replace(".", "") for n in range(100)}
    toxic = {n: abusive(n) for n in range(100, 140)}
    texts = (
        clean
        | toxic
        | {200: clean[1], 300: clean[2].replace(" ", "\n").replace("a", "A")}
    )
    docs = make_docs_df(
        spark, [(n, text, "ab"[n % 10 == 0]) for n, text in texts.items()]
    )
    folder = write_corpus(tmp_path, docs, [(n, 1, int(n in toxic)) for n in range(130)])

    stage_counts = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, folder))
        stage_counts.append(Counter(row.doc_id for row in docs.collect()))

    assert stage_counts[0] == Counter([*clean, 200, 300])
    assert stage_counts[0] - stage_counts[1] == Counter([1])
    assert stage_counts[1] - stage_counts[2] == Counter([300])
    assert {stage_counts[3][n] for n in stage_counts[2] if n % 10 == 0} == {3}
    assert (
        stage_counts[3].keys() < stage_counts[2].keys()
        and stage_counts[4] == stage_counts[3]
    )


def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, docs, rows):
    folder = write_corpus(
        tmp_path, docs, [(None, 1, 1), (1, None, None), (3, 1, 0), (3, 1, 0)]
    )
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert bool(encoded) == bool(rows)
    assert all(row.round_trip and row.n_pieces == len(row.ids) > 0 for row in encoded)
