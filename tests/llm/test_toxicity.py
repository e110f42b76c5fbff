"""Tests for the string kernel against its definition and the classifier on held-out texts.

The insults and their surrounding texts are synthetic test data.
"""

from __future__ import annotations

import math
import string
import tracemalloc
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from holdbook.llm import jobs
from holdbook.llm.sentences import split_sentences
from holdbook.llm.string_kernel import DECAY, SUBSEQUENCE_LENGTH, MAX_GAPS, Landmarks
from holdbook.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_texts,
    toxicity_score,
    train_toxicity,
)
from tests.llm.corpora import documents, generate_prose, table, with_conflicting_columns

INSULTS = ("nitwit", "dunderhead", "blockhead", "numbskull")


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def generate_sentence(rng: Random, word: str = "") -> str:
    return f"{generate_prose(rng, 5)} {word} {generate_prose(rng, 5)}"


def reference_kernel(left: str, right: str) -> float:
    def extract_features(word: str) -> Counter:
        weights, padded = Counter(), f"^{word}$"
        for start in range(len(padded)):
            candidates = range(
                start + 1, min(start + SUBSEQUENCE_LENGTH + MAX_GAPS, len(padded))
            )
            for rest in combinations(candidates, SUBSEQUENCE_LENGTH - 1):
                gaps = rest[-1] - start + 1 - SUBSEQUENCE_LENGTH
                weights["".join(padded[i] for i in (start, *rest))] += DECAY**gaps
        return weights

    left_vec = extract_features(left)
    right_vec = extract_features(right)
    norm_product = math.hypot(*left_vec.values()) * math.hypot(*right_vec.values())
    return (
        sum(left_vec[key] * right_vec[key] for key in left_vec) / (norm_product or 1)
    ) ** 2


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (n, generate_sentence(rng, "" if n % 5 else INSULTS[n % 4])) for n in range(600)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(600)]
    rows += [rows[0], (600, None), (601, ""), (None, "nitwit")]
    label_rows += [
        label_rows[1],
        (5, 0),
        (600, 1),
        (601, 1),
        (602, 1),
        (3, None),
        (None, 1),
    ]
    return train_toxicity(
        with_conflicting_columns(documents(spark, rows), "toxic"),
        labels(spark, label_rows),
    )


def test_kernel_matches_reference():
    landmarks = ["nitwit", "banana", "été", "a"]
    words = [*landmarks, "nitxwit", "ntwit", "", "bananana", "𝔵nitwit", "other"]
    actual = np.concatenate(list(Landmarks(landmarks).kernel(pa.array(words))))
    expected = [
        [reference_kernel(word, landmark) for landmark in landmarks] for word in words
    ]
    assert np.allclose(actual, expected, atol=1e-6)


def test_kernel_does_not_truncate_long_words():
    landmarks = ["banana", "nitwit"]
    words = ["nitwit", "ba" + "na" * 33_000 + "nitwit" * 900, "an"]
    actual = np.concatenate(list(Landmarks(landmarks).kernel(pa.array(words))))
    expected = [
        [reference_kernel(word, landmark) for landmark in landmarks] for word in words
    ]
    assert np.allclose(actual, expected, rtol=1e-6, atol=0)


def test_scoring_text_without_spaces_uses_bounded_memory(model):
    texts = pa.array(
        ["".join(Random(3).choices(string.ascii_lowercase, k=2_000_000)) + " nitwit"]
    )
    tracemalloc.start()
    try:
        [scores] = score_texts(model, iter([texts]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert scores[0].as_py() >= THRESHOLD
    assert peak_bytes < 160 * 2**20


def test_nystroem_features_reproduce_landmark_kernel():
    landmarks = Landmarks(["nitwit", "nitwits", "halfwit", "blockhead", "dunderhead"])
    kernel = np.concatenate(list(landmarks.kernel(pa.array(landmarks.words))))
    features = kernel @ landmarks.whitening()
    assert np.allclose(features @ features.T, kernel, atol=1e-4)


def test_splits_sentences_and_normalises_spelling():
    texts = pa.array(["You N.i-t_wit! What a\nn i t w i t, no?", None, " ", "b c"])
    (vocabulary, word_ids, bounds), text_bounds = split_sentences(texts)
    words = vocabulary.take(word_ids).to_pylist()
    assert [words[a:b] for a, b in zip(bounds, bounds[1:])] == [
        ["you", "nitwit"],
        ["what", "a"],
        ["nitwit", "no"],
        ["bc"],
    ]
    assert text_bounds.tolist() == [0, 3, 3, 3, 4]


def test_repeated_letters_collapse_to_two_within_each_word():
    (vocabulary, word_ids, _), _ = split_sentences(
        pa.array(["fOoOo-ol too oo ooops 12 zzzz 𐐨𐐨𐐨"])
    )
    assert vocabulary.take(word_ids).to_pylist() == [
        "fool",
        "too",
        "oo",
        "oops",
        "",
        "zz",
        "𐐨𐐨𐐨",
    ]


def test_detects_insults_with_inserted_or_repeated_letters(model):
    rng = Random(2)
    obfuscated = [
        generate_sentence(rng, word[:i] + insertion + word[i:])
        for word in INSULTS
        for i in range(1, len(word))
        for insertion in ("x", 6 * word[i])
    ]
    [scores] = score_texts(model, iter([pa.array(obfuscated)]))
    assert scores.to_numpy().min() >= THRESHOLD


def test_drops_obfuscated_insults_and_keeps_clean_rows(spark, model):
    rng = Random(1)
    obfuscated = [
        "NITWIT",
        "n i t w i t",
        "n.i.t.w.i.t",
        "dunderxhead",
        "blockkhead",
        "numbsk*ll",
    ]
    toxic = [generate_sentence(rng, word) for word in obfuscated]
    toxic.append(" " * 3_000_000 + "you blockhead")
    clean = [generate_sentence(rng) for _ in range(200)] + [
        None,
        "",
        "?!",
        generate_prose(rng, 50_000),
    ]
    rows = [*enumerate(clean), (0, clean[0]), (None, clean[1])]
    docs_df = with_conflicting_columns(
        documents(spark, rows + [(-1, text) for text in toxic]), "score"
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert drop_toxic(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("marks", [[], [(1, 0)]], ids=["no labels", "only clean ones"])
def test_model_trained_without_toxic_labels_flags_nothing(spark, marks):
    docs_df = documents(spark, [(1, "fine words"), (2, "nitwit"), (3, None)])
    scores = docs_df.select(
        toxicity_score(train_toxicity(docs_df, labels(spark, marks)))
    ).collect()
    assert all(0 < score < 0.5 for (score,) in scores)


def test_score_matches_brute_force_search_over_sentence_spans(model):
    rng = Random(6)
    strict_model = model._replace(allowance=0.05)
    word_lists = [
        rng.choices([*INSULTS, *[""] * 9], k=n) for n in (0, 1, 5, 20, 20, 40)
    ]
    texts = [
        "\n".join(generate_sentence(rng, word) for word in words)
        for words in word_lists
    ]
    [scores] = score_texts(strict_model, iter([pa.array(texts)]))
    for text, score in zip(texts, scores.to_pylist()):
        (vocabulary, word_ids, bounds), _ = split_sentences(pa.array([text]))
        weights = model.svm.word_scores(vocabulary)[word_ids]
        net_scores = [
            min(
                2,
                0.03
                * np.logaddexp(0, (sum(weights[a:b]) + model.svm.bias + 0.5) / 0.03),
            )
            - strict_model.allowance * (b - a)
            for a, b in zip(bounds, bounds[1:])
        ]
        max_span_sum = max(
            [
                0,
                *(
                    sum(net_scores[a:b])
                    for a, b in combinations(range(len(net_scores) + 1), 2)
                ),
            ]
        )
        features = [
            1,
            math.log1p(max_span_sum),
            math.log1p(100 * max_span_sum / (len(word_ids) + 1)),
        ]
        assert score == pytest.approx(
            1 / (1 + math.exp(-model.calibration @ features)), abs=1e-4
        )


def test_model_trained_on_long_texts_separates_toxic_from_clean(spark):
    rng = Random(7)

    def generate_text(is_toxic: bool) -> str:
        words = rng.choices([*INSULTS * is_toxic, *[""] * 30], k=300)
        return "\n".join(generate_sentence(rng, word) for word in words)

    docs_df = documents(spark, [(n, generate_text(n < 20)) for n in range(60)])
    labels_df = labels(spark, [(n, int(n < 20)) for n in range(60)])
    fitted_model = train_toxicity(docs_df, labels_df, max_text_bytes=8_000)
    [scores] = score_texts(
        fitted_model, iter([pa.array([generate_text(True), generate_text(False)])])
    )
    assert scores[0].as_py() >= THRESHOLD > scores[1].as_py()


def test_classifies_held_out_documents_accurately_regardless_of_length(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    fitted_model = jobs.toxicity_model(spark, data_dir)
    docs_df = jobs.read_table(spark, data_dir, "documents")
    scored_df = docs_df.filter("crc32(string(doc_id)) % 5 = 0").withColumn(
        "score", toxicity_score(fitted_model)
    )
    predictions = scored_df.join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    confusion_matrix = Counter(
        (row.toxic, row.score >= THRESHOLD) for row in predictions
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )

    clean_text = "\n".join(
        row.text
        for row in sorted(predictions)
        if not row.toxic and row.score < THRESHOLD
    )
    toxic_text = max(predictions, key=lambda row: row.score).text
    batches = score_texts(
        fitted_model,
        iter([pa.array([clean_text, f"{clean_text}\n{toxic_text}\n{clean_text}"])]),
    )
    clean_score, mixed_score = next(batches).to_pylist()
    assert len(clean_text) > 2**20 and clean_score < THRESHOLD <= mixed_score
