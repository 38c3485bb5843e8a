"""Lexicons for the toxicity features: a fixed English word list and stems learnt from labels.

A stem matches longer words by prefix. A stem that ends in a space matches only that exact word.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestrata.llm.batches import (
    EncodedTerms,
    to_numpy_mask,
    get_segment_ids,
    slice_batches,
    split_words,
)
from salestrata.llm.fitting import log_loss, minimise, sigmoid

# Common abusive English words, by category.
ABUSE = {
    "insults": """
        coward creep cretin disgusting dumb fool freak idiot idiots ignorant imbecile jerk liar
        loser losers moron morons pathetic scum stupid trash ugly vermin worthless
    """.split(),
    "profanity": """
        arse ass asshole bastard bitch bullshit crap damn dick fuck fucked fucker fucking piss
        prick shit shitty wanker
    """.split(),
    "threats": "choke destroy hate hurt kill murder punch shoot stab strangle".split(),
}
# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON_WORDS = """
    you your youre yours yourself yourselves u ur
    du dich dir dein deine euch euer
    tu toi ton tes vous votre vos
    tú tus usted ustedes vosotros
""".split()

_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_EDGE_PUNCTUATION = (
    string.punctuation.replace("$", "").replace("@", "") + "¡¿«»‘’“”„…–—"
)
_REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_OBFUSCATION_PATTERN = rf"\pL[013457@$!*._]+\pL|^[$@]\pL|{_REPEATED_LETTER_PATTERN}"
_STEM_LENGTHS = range(4, 10)
_MIN_TOXIC_TEXTS = 2
_L1_PENALTY = 1.0
_MIN_WEIGHT = 0.2


@dataclass(frozen=True)
class NormalisedWords:
    """Lowercased, deobfuscated words: ``1d!ot,`` and ``idiooot`` both become ``idiot``."""

    plain: pa.Array
    disguised: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> NormalisedWords:
        trimmed = pc.utf8_trim(pc.utf8_lower(words), _EDGE_PUNCTUATION)
        is_suspect = pc.or_(
            pc.invert(pc.utf8_is_alpha(trimmed)),
            pc.match_substring_regex(trimmed, _REPEATED_LETTER_PATTERN),
        )
        suspect_words = trimmed.filter(is_suspect)
        cleaned = pa.array(
            [_deobfuscate(word) for word in suspect_words.to_pylist()], trimmed.type
        )
        is_obfuscated = pc.replace_with_mask(
            is_suspect,
            is_suspect,
            pc.match_substring_regex(suspect_words, _OBFUSCATION_PATTERN),
        )
        return cls(
            pc.replace_with_mask(trimmed, is_suspect, cleaned),
            to_numpy_mask(is_obfuscated),
        )

    def among(self, words: Sequence[str]) -> np.ndarray:
        return to_numpy_mask(pc.is_in(self.plain, pa.array(words, self.plain.type)))

    def stems(self) -> Iterator[pa.Array]:
        """Yield one array of stems per stem length, with null where a word has no such stem."""
        padded = pc.binary_join_element_wise(self.plain.cast(pa.string()), "", " ")
        word_lengths = pc.utf8_length(self.plain).to_numpy()
        for length in _STEM_LENGTHS:
            prefixes = pc.utf8_slice_codeunits(padded, 0, length)
            yield pc.if_else(
                (word_lengths > length) | (word_lengths == length - 1), prefixes, None
            )

    def weights(self, stem_weights: Mapping[str, float]) -> np.ndarray:
        """Return the sum of each word's stem weights."""
        known = pa.array(list(stem_weights), pa.string())
        weights = np.array([*stem_weights.values(), 0.0])
        indices = (
            pc.index_in(stems, known).fill_null(-1).to_numpy() for stems in self.stems()
        )
        return sum(weights[idx] for idx in indices)


def _deobfuscate(word: str) -> str:
    return re.sub(
        r"(.)\1\1+", r"\1", re.sub(r"[\W\d_]", "", word.translate(_LEETSPEAK_TABLE))
    )


def _is_in_lexicon(normalised: NormalisedWords) -> np.ndarray:
    return normalised.among([word for category in ABUSE.values() for word in category])


def count_lexicon_matches(sample_df: DataFrame) -> pa.Table:
    """Count lexicon matches per text in a bounded labelled sample.

    The result has ``draw``, ``label`` and the match count ``listed``, sorted by ``draw``.
    """

    def count_matches(batches):
        for batch in slice_batches(batches):
            words = EncodedTerms.of(*split_words(batch["text"]))
            match_counts = words.totals(
                _is_in_lexicon(NormalisedWords.of(words.distinct))
            )
            yield batch.drop_columns("text").append_column(
                "listed", pa.array(match_counts)
            )

    return (
        sample_df.mapInArrow(count_matches, "draw long, label int, listed long")
        .toArrow()
        .sort_by("draw")
    )


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Count stem occurrences per labelled text, excluding words in the fixed lexicon."""
    for batch in slice_batches(batches):
        words = EncodedTerms.of(*split_words(batch["text"]))
        normalised = NormalisedWords.of(words.distinct)
        text_ids = get_segment_ids(words.offsets)
        in_lexicon = _is_in_lexicon(normalised)
        texts = pa.table(batch).select(["draw", "label"])
        for stems in normalised.stems():
            encoded = stems.dictionary_encode()
            stem_ids = np.where(
                in_lexicon, -1, encoded.indices.fill_null(-1).to_numpy()
            )[words.codes]
            pair_keys = (stem_ids.astype(np.int64) * len(batch) + text_ids)[
                stem_ids >= 0
            ]
            pair_keys, counts = np.unique(pair_keys, return_counts=True)
            stem_idx, text_idx = np.divmod(pair_keys, len(batch))
            rows = texts.take(text_idx).append_column(
                "stem", encoded.dictionary.take(stem_idx)
            )
            yield rows.append_column("uses", [counts])


def count_candidate_stems(sample_df: DataFrame) -> pa.Table:
    """Return per-text counts of the stems associated with label 1 in a bounded labelled sample."""

    def aggregate_labels(batches):
        for stem_counts in _count_stems(batches):
            by_stem = stem_counts.group_by("stem", use_threads=False)
            by_stem = by_stem.aggregate([("label", "sum"), ("label", "count")])
            yield from by_stem.select(["stem", "label_sum", "label_count"]).to_batches()

    candidates_df = (
        sample_df.mapInArrow(
            aggregate_labels, "stem string, label_sum long, label_count long"
        )
        .groupBy("stem")
        .agg(F.sum("label_sum").alias("toxic"), F.sum("label_count").alias("texts"))
        .filter(f"toxic >= {_MIN_TOXIC_TEXTS} AND 3 * toxic > texts")
        .select("stem")
    )
    candidates = candidates_df.toArrow()["stem"].combine_chunks().cast(pa.string())

    def count_candidates(batches):
        for stem_counts in _count_stems(batches):
            yield from stem_counts.filter(
                pc.is_in(stem_counts["stem"], candidates)
            ).to_batches()

    schema = "draw long, label int, stem string, uses long"
    stem_counts = sample_df.mapInArrow(count_candidates, schema).toArrow()
    return stem_counts.sort_by([("stem", "ascending"), ("draw", "ascending")])


def fit_stem_weights(stem_counts: pa.Table, texts: pa.Table) -> dict[str, float]:
    """Fit a non-negative lasso logistic regression and return the weights of the selected stems.

    ``texts`` must be sorted by ``draw`` and hold each text's ``label`` and lexicon match count,
    ``listed``. The L1 penalty favours a stem shared by many texts over the harmless words of one
    heavily duplicated text. Weights are parameterised as squares, which keeps them non-negative
    and makes the penalty smooth.
    """
    encoded = stem_counts["stem"].combine_chunks().dictionary_encode()
    stems = encoded.dictionary
    stem_ids = encoded.indices.to_numpy()
    counts = stem_counts["uses"].to_numpy()
    text_ids = np.searchsorted(texts["draw"].to_numpy(), stem_counts["draw"].to_numpy())
    y_true = texts["label"].to_numpy()
    match_counts = texts["listed"].to_numpy()

    def objective(parameters):
        roots, (lexicon_weight, intercept) = parameters[:-2], parameters[-2:]
        stem_scores = np.bincount(text_ids, roots[stem_ids] ** 2 * counts, len(y_true))
        logits = stem_scores + lexicon_weight * match_counts + intercept
        errors = sigmoid(logits) - y_true
        base_params = parameters[-2:]
        weight_grads = (
            np.bincount(stem_ids, errors[text_ids] * counts, len(stems)) + _L1_PENALTY
        )
        loss = (
            log_loss(logits, y_true)
            + _L1_PENALTY * roots @ roots
            + base_params @ base_params / 20
        )
        return loss, np.append(
            2 * roots * weight_grads,
            [errors @ match_counts, errors.sum()] + base_params / 10,
        )

    # A square root initialised to zero has zero gradient, which excludes stems with low support.
    has_support = (
        np.bincount(stem_ids, y_true[text_ids], len(stems)) >= _MIN_TOXIC_TEXTS
    )
    weights = (
        minimise(objective, np.append(0.1 * has_support, [0, 0]), steps=200)[:-2] ** 2
    )
    return {
        stem: w
        for stem, w in zip(stems.to_pylist(), weights.tolist())
        if w >= _MIN_WEIGHT
    }
