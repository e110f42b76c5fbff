"""Toxicity scoring that is robust to misspelled insults and inserted characters.

A string-kernel SVM (see :mod:`~holdbook.llm.string_kernel`) scores each sentence of a text.
Logistic regression on the amount and density of abuse then combines the sentence margins into one
score per text. Even clean sentences add a little abuse, so the amount is the maximum over any
contiguous span after subtracting a per-word allowance. Length alone thus never makes a text toxic.

The SVM is trained on labelled sentences. For text-level labels, every sentence of a clean text is
a negative example, and the sentences of a toxic text that contain its most predictive words are
positive examples. The remaining sentences of a toxic text may be benign and are excluded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress, repeat
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdbook.llm.arrays import (
    batch_ranges,
    sizes_to_bounds,
    byte_view,
    segment_ids,
    run_bounds,
    segment_sums,
)
from holdbook.llm.frames import bounded_sample
from holdbook.llm.memory import reclaim_memory
from holdbook.llm.sentences import BATCH_BYTES, Sentences, split_sentences
from holdbook.llm.string_kernel import Landmarks, SentenceSvm, fit_svm
from holdbook.operators.joins import lookup_join
from holdbook.session import materialize

THRESHOLD = 0.5
MAX_SENTENCES = 24_000

# A word counts as predictive once it occurs in this many toxic texts and no clean ones, or has an
# equivalent smoothed toxic rate.
_PRIOR_PSEUDOCOUNT = 6
_MAX_BLAMED_WORDS_PER_TEXT = 4

# Only augment a word with misspellings if at least this share of toxic labels is attributed to it.
# A rarer word may be a spurious match, and its misspellings would be learned as insults.
_MIN_EVIDENCE_SHARE = 1 / 300
_MISSPELLINGS_PER_WORD = 12

# A sentence's abuse score is its margin in excess of the benign margin, capped at a maximum.
# Softplus smoothing keeps texts without abuse ranked by how close they are to the benign margin.
_BENIGN_MARGIN = -0.5
_MAX_ABUSE_SCORE = 2.0
_SMOOTHING_SCALE = 0.03

# Sum abuse scores as integer millionths so that other texts in the batch cannot affect the result.
_MILLION = 10**6
# Concatenate clean texts in groups of these sizes to give calibration long negative examples.
_CONCAT_TEXT_COUNTS = (8, 64, 512)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]{1,1000}[.!?\n]*")
_WORD_CACHE_SIZE = 400_000


class ToxicityModel(NamedTuple):
    """A fitted toxicity model. ``allowance`` is the abuse score subtracted per word of a span."""

    svm: SentenceSvm
    allowance: float
    calibration: np.ndarray


def _margins_to_abuse_scores(margins: np.ndarray) -> np.ndarray:
    excess = (
        np.logaddexp(0, (margins - _BENIGN_MARGIN) / _SMOOTHING_SCALE)
        * _SMOOTHING_SCALE
    )
    return np.minimum(excess, _MAX_ABUSE_SCORE)


def _max_subarray_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each text's maximum subarray sum, floored at 0 (Page's CUSUM, 1954)."""
    scaled = np.rint(values * _MILLION).astype(np.int64)
    # Subtract the previous text's positive sum at each boundary to reset the running minimum.
    positive_sums = segment_sums(np.maximum(scaled, 0), bounds)
    prefix_sums = np.cumsum(
        np.insert(scaled, bounds[:-1], -np.append(0, positive_sums)[:-1])
    )
    cusum = prefix_sums - np.minimum.accumulate(prefix_sums)
    return (
        np.maximum.reduceat(cusum, bounds[:-1] + np.arange(len(positive_sums)))
        / _MILLION
    )


def _build_text_features(
    abuse_scores: np.ndarray,
    word_counts: np.ndarray,
    text_bounds: np.ndarray,
    allowance: float,
) -> np.ndarray:
    """Build each text's features: an intercept and the log1p of its abuse amount and density."""
    amount = _max_subarray_sums(abuse_scores - allowance * word_counts, text_bounds)
    per_hundred_words = 100 * amount / (segment_sums(word_counts, text_bounds) + 1)
    return np.column_stack(
        [np.ones_like(amount), *np.log1p([amount, per_hundred_words])]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _calibrate(
    features: np.ndarray, labels: np.ndarray, ridge: float = 0.1
) -> np.ndarray:
    """Fit an L2-regularised logistic regression with Newton's method.

    An extra empty, clean example is appended so that a model without labels predicts non-toxic.
    """
    features = np.vstack([features, np.eye(1, features.shape[1])])
    labels = np.append(labels, 0)
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (labels - probs) - ridge * weights
        hessian = (features.T * probs * (1 - probs)) @ features
        weights += np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
    return weights


def _attribute_toxic_labels(
    text_ids: np.ndarray, word_ids: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the indices of the distinct (text, word) pairs that toxic labels are attributed to.

    Each toxic text contributes its most predictive word, plus a few more if they are strongly
    predictive. The cap stops rare words in a heavily duplicated text from outranking real insults.
    """
    in_toxic_text = is_toxic[text_ids]
    base_rate = in_toxic_text.sum() / max(len(in_toxic_text), 1)
    toxic_counts = np.bincount(word_ids, in_toxic_text)
    total_counts = np.bincount(word_ids)
    toxic_rate = (toxic_counts + _PRIOR_PSEUDOCOUNT * base_rate) / (
        total_counts + _PRIOR_PSEUDOCOUNT
    )
    pair_indices = np.flatnonzero(in_toxic_text)
    pair_indices = pair_indices[
        np.lexsort((-toxic_rate[word_ids[pair_indices]], text_ids[pair_indices]))
    ]
    bounds = run_bounds(text_ids[pair_indices])
    rank = np.arange(len(pair_indices)) - np.repeat(bounds[:-1], np.diff(bounds))
    is_predictive = toxic_rate[word_ids[pair_indices]] >= (1 + base_rate) / 2
    return pair_indices[
        (rank == 0) | is_predictive & (rank < _MAX_BLAMED_WORDS_PER_TEXT)
    ]


def _generate_misspellings(words: list[str], rng: np.random.Generator) -> set[str]:
    """Generate misspellings of ``words`` by inserting, duplicating or deleting one letter."""
    alphabet = sorted(set("".join(words)))
    misspellings = set()
    for word in (word for word in words if len(word) > 3):
        for pos in rng.integers(1, len(word) - 1, _MISSPELLINGS_PER_WORD // 3):
            random_char = alphabet[rng.integers(len(alphabet))]
            edits = (random_char + word[pos], 2 * word[pos], "")
            misspellings.update(word[:pos] + edit + word[pos + 1 :] for edit in edits)
    return misspellings


def _top_k_positive_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` positive values, largest value first."""
    top_indices = np.argsort(-values, kind="stable")[:k]
    return top_indices[values[top_indices] > 0]


def _collect_word_evidence(
    sentences: Sentences, sentence_text_ids: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-word attribution counts, per-word clean text counts and an abusive sentence mask.

    A word's attribution count is the number of toxic texts whose label is attributed to it.
    """
    vocabulary, tokens, bounds = sentences
    vocab_size = max(len(vocabulary), 1)
    pair_keys = np.repeat(sentence_text_ids * vocab_size, np.diff(bounds))
    pair_keys += tokens
    pair_keys.sort()
    pair_keys = pair_keys[run_bounds(pair_keys)[:-1]]
    text_ids = (pair_keys // vocab_size).astype(np.int32)
    word_ids = (pair_keys % vocab_size).astype(np.int32)
    attributed = _attribute_toxic_labels(text_ids, word_ids, is_toxic)
    attribution_counts = np.bincount(word_ids[attributed], minlength=len(vocabulary))

    token_indices = np.flatnonzero((attribution_counts > 0)[tokens])
    sentence_ids = np.searchsorted(bounds, token_indices, "right") - 1
    is_abusive = np.zeros(len(sentence_text_ids), bool)
    is_abusive[
        sentence_ids[
            np.isin(
                sentence_text_ids[sentence_ids] * vocab_size + tokens[token_indices],
                pair_keys[attributed],
            )
        ]
    ] = True
    return (
        attribution_counts,
        np.bincount(word_ids[~is_toxic[text_ids]], minlength=len(vocabulary)),
        is_abusive,
    )


def _fit_calibration(
    abuse_scores: np.ndarray,
    word_counts: np.ndarray,
    text_bounds: np.ndarray,
    is_toxic: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Fit the per-word allowance and the logistic regression weights.

    The allowance is the geometric mean of the abuse per word in clean texts and in toxic texts.
    """
    is_clean = np.repeat(~is_toxic, np.diff(text_bounds))
    rates = [
        abuse_scores[mask].sum() / max(word_counts[mask].sum(), 1)
        for mask in (is_clean, ~is_clean)
    ]
    allowance = float(np.sqrt(np.prod(rates)))
    clean_bounds = sizes_to_bounds(np.diff(text_bounds)[~is_toxic])
    features = [_build_text_features(abuse_scores, word_counts, text_bounds, allowance)]
    for count in _CONCAT_TEXT_COUNTS:
        concat_bounds = np.append(clean_bounds[:-1:count], clean_bounds[-1])
        features.append(
            _build_text_features(
                abuse_scores[is_clean], word_counts[is_clean], concat_bounds, allowance
            )
        )
    features = np.vstack(features)
    return allowance, _calibrate(
        features, np.pad(is_toxic, (0, len(features) - len(is_toxic)))
    )


def fit_model(
    texts: pa.Array,
    is_toxic: np.ndarray,
    num_landmarks: int = 512,
    max_sentences: int = MAX_SENTENCES,
) -> ToxicityModel:
    """Train on in-memory texts. Half the landmarks are insults, half are similar benign words."""
    sentences, text_bounds = split_sentences(texts)
    # The remaining steps run in NumPy, which cannot reuse memory held by Arrow's allocator.
    pa.default_memory_pool().release_unused()
    vocabulary, tokens, bounds = sentences
    rng = np.random.default_rng(0)
    sentence_text_ids = segment_ids(np.diff(text_bounds))
    attribution_counts, clean_counts, is_abusive = _collect_word_evidence(
        sentences, sentence_text_ids, is_toxic
    )

    insult_ids = _top_k_positive_indices(attribution_counts, num_landmarks // 2)
    insults = vocabulary.take(insult_ids).to_pylist()
    kernel = Landmarks(insults).kernel(vocabulary)
    similarity = np.concatenate([rows.max(axis=1, initial=0) for rows in kernel])
    similar_ids = _top_k_positive_indices(
        similarity * np.sqrt(clean_counts), num_landmarks - len(insults)
    )
    landmarks = Landmarks(sorted({*insults, *vocabulary.take(similar_ids).to_pylist()}))

    # Half the negatives are sampled at random; half are hard negatives, most similar to an insult.
    random_keys = rng.random(len(is_abusive))
    hardness = segment_sums(similarity[tokens] ** 2, bounds)
    positives = _top_k_positive_indices(random_keys * is_abusive, max_sentences // 2)
    is_clean = ~is_toxic[sentence_text_ids]
    sample_size = max_sentences // 4
    negatives = np.union1d(
        _top_k_positive_indices(random_keys * is_clean, sample_size),
        _top_k_positive_indices(hardness * is_clean, sample_size),
    )
    benign_words = vocabulary.filter(
        (clean_counts > 0) & (similarity > 0.01)
    ).to_pylist()
    frequent_insults = vocabulary.take(
        insult_ids[
            attribution_counts[insult_ids] >= _MIN_EVIDENCE_SHARE * is_toxic.sum()
        ]
    ).to_pylist()
    misspellings = sorted(
        _generate_misspellings(frequent_insults, rng).difference(benign_words)
    )
    examples = sentences.take(np.append(negatives, positives)).with_words(misspellings)
    svm = fit_svm(
        examples, np.arange(len(examples.bounds) - 1) >= len(negatives), landmarks
    )

    abuse_scores = _margins_to_abuse_scores(
        segment_sums(svm.word_scores(vocabulary)[tokens], bounds) + svm.bias
    )
    return ToxicityModel(
        svm, *_fit_calibration(abuse_scores, np.diff(bounds), text_bounds, is_toxic)
    )


def _sample_sentences(text: str, max_bytes: int) -> str:
    """Return ``text`` if it fits in ``max_bytes``, else a sentence sample of about that size."""
    size = len(text.encode())
    if size <= max_bytes:
        return text
    rng = Random(size)
    keep_mask = (rng.random() < max_bytes / size for _ in repeat(None))
    return "\n".join(compress(_SENTENCE_PATTERN.findall(text), keep_mask))


def _sample_doc_ids(
    doc_sizes: DataFrame, max_texts: int, max_bytes: int
) -> list[tuple]:
    """Sample ``(doc_id, toxic)`` pairs within both limits, without bias by text length."""
    rows = bounded_sample(doc_sizes, "doc_id", max_texts).collect()
    within_budget = np.cumsum([row.size for row in rows]) <= max_bytes
    return [(row.doc_id, row.toxic) for row in compress(rows, within_budget)]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 5_000,
    max_bytes: int = 2**24,
    max_text_bytes: int = 2**18,
    max_sentences: int = MAX_SENTENCES,
) -> ToxicityModel:
    """Train on the ``text`` of ``docs`` whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Training uses a sample of at most ``max_texts`` texts and ``max_bytes`` in total, with up to a
    third of each limit used for toxic texts. Texts longer than ``max_text_bytes`` are downsampled
    by sentence to about that size. The SVM is fitted on at most ``max_sentences`` sentences of the
    sample, half per class. Null labels are ignored, and an id with conflicting labels counts as
    toxic. Without toxic examples, the model classifies nothing as toxic.
    """

    @F.arrow_udf("string")
    def downsample_texts(texts: pa.Array) -> pa.Array:
        sampled = (_sample_sentences(text.as_py(), max_text_bytes) for text in texts)
        return pa.array(sampled, pa.string())

    doc_labels = (
        labels.groupBy("doc_id").agg(F.expr("max(toxic) = 1 AS toxic")).dropna()
    )
    texts = docs.filter("text IS NOT NULL").selectExpr(
        "doc_id", "make_valid_utf8(text) AS text"
    )
    sizes = texts.selectExpr(
        "doc_id", f"least(octet_length(text), {max_text_bytes}) AS size"
    )
    labelled = materialize(lookup_join(sizes, doc_labels, ["doc_id"], "inner"))
    sampled_ids = _sample_doc_ids(
        labelled.filter("toxic"), max_texts // 3, max_bytes // 3
    )
    sampled_ids += _sample_doc_ids(
        labelled.filter("NOT toxic"), max_texts * 2 // 3, max_bytes * 2 // 3
    )
    sampled_ids_df = docs.sparkSession.createDataFrame(
        sampled_ids, labelled.select("doc_id", "toxic").schema
    )
    sample = (
        texts.join(F.broadcast(sampled_ids_df), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .withColumn("text", downsample_texts("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    is_toxic = np.array(sample["toxic"], bool)
    return fit_model(
        sample["text"].combine_chunks(), is_toxic, max_sentences=max_sentences
    )


def score_texts(
    model: ToxicityModel, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Yield the scores for each batch of texts, caching the kernel score of each distinct word."""
    cache: dict[str, float] = {}
    for texts in batches:
        scores = np.empty(len(texts))
        for start, end in batch_ranges(byte_view(texts)[1], BATCH_BYTES):
            sentences, text_bounds = split_sentences(texts.slice(start, end - start))
            words = sentences.vocabulary.to_numpy(zero_copy_only=False)
            word_scores = np.fromiter(
                map(cache.get, words, repeat(np.nan)), float, len(words)
            )
            is_uncached = np.isnan(word_scores)
            word_scores[is_uncached] = model.svm.word_scores(
                sentences.vocabulary.filter(is_uncached)
            )
            if len(cache) > _WORD_CACHE_SIZE:
                cache.clear()
            cache.update(zip(words[is_uncached], word_scores[is_uncached].tolist()))
            margins = (
                segment_sums(word_scores[sentences.words], sentences.bounds)
                + model.svm.bias
            )
            word_counts = np.diff(sentences.bounds)
            features = _build_text_features(
                _margins_to_abuse_scores(margins),
                word_counts,
                text_bounds,
                model.allowance,
            )
            scores[start:end] = _sigmoid(features @ model.calibration)
        yield pa.array(scores)


def toxicity_score(model: ToxicityModel, column: str = "text") -> Column:
    """Return the probability that each text is toxic, independent of all other rows.

    Null and empty texts score as having no abuse. Long texts are scored by their most abusive span.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reclaim_memory()
        return score_texts(model, batches)

    return score(F.make_valid_utf8(column))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``, preserving all columns and duplicates.

    Empty input returns an empty DataFrame.
    """
    return docs.filter(toxicity_score(model) < threshold)
