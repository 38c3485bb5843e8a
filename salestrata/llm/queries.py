"""Predefined corpus jobs that take a SparkSession and a folder of ``documents`` and ``labels``.

A fixed fraction of the documents, flagged ``held_out``, is excluded from training and reserved for
evaluation. Tokenizer files are loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, lpad, sha2, size

from salestrata.llm.corpus import (
    in_fold,
    read_documents,
    read_labels,
    text_or_empty,
    words,
)
from salestrata.llm.exact_dedup import mark_exact_duplicates
from salestrata.llm.language_model import fit_language_model, score_likelihood
from salestrata.llm.line_quality import fit_line_quality, score_quality
from salestrata.llm.mixing import Mixture, round_robin_weights, mix_sources
from salestrata.llm.piece_model import PieceModel
from salestrata.llm.pieces import encode_and_decode
from salestrata.llm.quality_rules import apply_quality_rules, fit_ngram_quality
from salestrata.llm.simhash import group_near_duplicates
from salestrata.llm.substrings import remove_repeated_passages
from salestrata.llm.token_files import read_token_files, write_token_files
from salestrata.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from salestrata.sources.folders import Folder

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
PASSAGE_WORDS = 50
END_OF_DOCUMENT_ID = 2


def _get_tokenizer_path(filename: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _is_held_out() -> Column:
    return in_fold(0, 5).alias("held_out")


def _read_training_labels(
    spark: SparkSession, folder: str, label_name: str
) -> DataFrame:
    return read_labels(spark, folder, label_name).filter(~_is_held_out())


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(), "score", predicted)


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    return fit_toxicity(
        read_documents(spark, folder), _read_training_labels(spark, folder, "toxic")
    )


def build_standard_mixture(docs: DataFrame) -> Mixture:
    """Build a corpus-sized mixture with round-robin source weights 1, 2, 3 and at most three epochs."""
    return mix_sources(docs, round_robin_weights([1, 2, 3]), budget=1.0, max_epochs=3)


def encode_with_round_trip_check(docs: DataFrame) -> DataFrame:
    """Encode each text as SentencePiece ids and flag whether they decode to the original text."""
    model = PieceModel.load(_get_tokenizer_path("piece_bpe_32k.model"))
    return encode_and_decode(docs.select("doc_id", "text"), model).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_pieces"),
        (col("decoded") == text_or_empty()).alias("round_trip"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document by the weighted source mixture."""
    return build_standard_mixture(read_documents(spark, folder)).usage()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    scored = score_toxicity(
        read_documents(spark, folder), train_toxicity_model(spark, folder)
    )
    return _select_predictions(scored, TOXICITY_THRESHOLD)


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with a round-trip check."""
    return encode_with_round_trip_check(read_documents(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id in each group as kept."""
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    docs = read_documents(spark, folder).select("doc_id", "text", digest)
    marked = mark_exact_duplicates(docs, keep="largest", with_text=False)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def compute_likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on 6/7 of the corpus."""
    docs = read_documents(spark, folder)
    is_held_out = in_fold(2, 7)
    model = fit_language_model(docs.filter(~is_held_out))
    return score_likelihood(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove long passages found in earlier documents and return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, folder).select("doc_id", "text"), PASSAGE_WORDS
    )
    return deduplicated.withColumn("kept", words(text_or_empty())).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def token_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read them back to report each document's offset and checksum."""
    output_folder = Folder.scratch(spark)
    tokenizer_path = _get_tokenizer_path("byte_bpe_50k.json")
    write_token_files(
        read_documents(spark, folder), output_folder, tokenizer_path, END_OF_DOCUMENT_ID
    )
    encoded_docs = read_token_files(output_folder)
    return encoded_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by the expected fraction of its content in good-quality lines."""
    docs = read_documents(spark, folder)
    model = fit_line_quality(docs, _read_training_labels(spark, folder, "quality"))
    return _select_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document passes the quality rules, along with the underlying metrics."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    model = fit_ngram_quality(docs, _read_training_labels(spark, folder, "quality"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = apply_quality_rules(docs, model)
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "probability")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(
        read_documents(spark, folder), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")
