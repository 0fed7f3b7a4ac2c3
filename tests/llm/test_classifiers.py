from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    INSULTS,
    documents,
    collect_sorted_by_id,
    labels,
    random_text,
    perturb_text,
    read_column_by_id,
)
from tests.support import index_by_key, collect_rows, values
from touchline.llm.labels import stratified_sample
from touchline.llm.quality import QualityModel, train_quality, with_quality
from touchline.llm.queries import quality_scores, toxicity_scores
from touchline.llm.toxicity import (
    ToxicityModel,
    fit_noisy_or,
    train_toxicity,
    with_toxicity,
)
from touchline.sources.scratch import ScratchSpace


def test_model_trained_on_document_labels_locates_toxic_span_in_long_text(spark):
    texts = [
        f"{random_text(n)} {INSULTS[n % 3] * (n % 5 == 0)} {random_text(n + 5000)}"
        for n in range(400)
    ]
    labels_df = labels(spark, "toxic", ((n, int(n % 5 == 0)) for n in range(400)))
    model = train_toxicity(documents(spark, texts), labels_df)

    unseen_texts = [
        f"{random_text(900, 20_000)}. Ça va, you BLOCKHEADS! {random_text(901)}",
        random_text(902, 2000),
    ]
    toxic_row, clean_row = collect_rows(
        with_toxicity(documents(spark, unseen_texts), model).orderBy("doc_id")
    )
    assert [
        toxic_row["text"][span["start"] : span["end"]]
        for span in toxic_row["offending"]
    ] == ["Ça va, you BLOCKHEADS"]
    assert (toxic_row["predicted"], clean_row["predicted"], clean_row["offending"]) == (
        1,
        0,
        [],
    )


def fit_model(toxic_texts, clean_texts):
    targets = [1] * len(toxic_texts) + [0] * len(clean_texts)
    return fit_noisy_or(
        pa.table(
            {
                "text": toxic_texts + clean_texts,
                "label": targets,
                "weight": np.ones(len(targets)),
            }
        )
    )


def predict_labels(model, texts):
    return model.assess(pa.array(texts)).field("predicted").to_pylist()


def text_with_inserted_words(seed, words, interval):
    """Generate text in which each entry of `words` follows `interval` random words."""
    return " ".join(
        f"{random_text(f'{seed} {i}', interval)} {word}" for i, word in enumerate(words)
    )


def test_insults_that_only_cooccur_in_training_are_detected_individually():
    toxic_texts = [
        text_with_inserted_words(n, [INSULTS[0], INSULTS[1 + n % 2]], 30)
        for n in range(40)
    ]
    model = fit_model(toxic_texts, [random_text(n) for n in range(300)])
    assert predict_labels(
        model, [text_with_inserted_words("new", [insult], 200) for insult in INSULTS]
    ) == [1, 1, 1]
    assert not any(predict_labels(model, [random_text(n) for n in range(1000, 1200)]))


def test_ambiguous_word_toxicity_depends_on_density_not_text_length():
    toxic_texts = [
        text_with_inserted_words(n, ["donkey"] * (3 + n % 4), 25) for n in range(60)
    ]
    model = fit_model(
        toxic_texts,
        [
            text_with_inserted_words(n, ["donkey" * (n % 5 == 0)], 150)
            for n in range(100, 400)
        ],
    )
    assert predict_labels(
        model,
        [
            text_with_inserted_words("dense", ["donkey"] * 4, 20),
            text_with_inserted_words("long", ["donkey"] * 20, 1000),
        ],
    ) == [1, 0]


def test_toxic_near_duplicates_do_not_make_rare_words_toxic():
    near_duplicates = [
        f"{perturb_text(random_text('copied'), 1, n)} visit quaint Zanzibar in June. {INSULTS[0]}"
        for n in range(15)
    ]
    model = fit_model(
        near_duplicates
        + [text_with_inserted_words(n, INSULTS[:1], 60) for n in range(40)],
        [random_text(n) for n in range(300)],
    )
    assert predict_labels(model, ["Zanzibar", INSULTS[0]]) == [0, 1]


@pytest.mark.parametrize("toxic", [[""], ["", "?!"], ["x" * 100_000] * 2])
def test_degenerate_toxic_examples_do_not_cause_false_positives(toxic):
    assert predict_labels(
        fit_model(toxic, [random_text(n) for n in range(20)] + [""]),
        [random_text(99), ""],
    ) == [0, 0]


def test_sentence_scores_combine_by_noisy_or():
    bias_only_model = ToxicityModel(
        np.empty(0, np.uint64), np.empty(0), bias=np.log(1 / 3)
    )
    predictions = bias_only_model.assess(
        pa.array(["", "One", "One. Two...", "One!\nTwo?! Three"])
    ).to_pylist()
    assert [row["score"] for row in predictions] == pytest.approx(
        [1 - 0.75**n_sentences for n_sentences in range(4)]
    )
    assert [(row["predicted"], len(row["offending"])) for row in predictions] == [
        (0, 0),
        (0, 0),
        (0, 0),
        (1, 3),
    ]


@pytest.mark.parametrize(
    ("known", "toxic", "quality"),
    [([], 0, 0.5), ([(0, 0)], 0, 0.0), ([(0, 1)], 1, 1.0)],
)
def test_models_handle_no_labels_or_single_class(spark, known, toxic, quality):
    docs = documents(spark, [random_text(1)])
    assert collect_sorted_by_id(
        with_toxicity(docs, train_toxicity(docs, labels(spark, "toxic", known))),
        "predicted",
    ) == [toxic]
    assert collect_sorted_by_id(
        with_quality(docs, train_quality(docs, labels(spark, "quality", known))),
        "score",
    ) == [quality]


def test_batched_knn_vote_matches_full_sort(monkeypatch):
    monkeypatch.setattr("touchline.llm.quality._COSINES_AT_ONCE", 3000)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 6))
    query_vectors, train_vectors = np.split(
        points / np.linalg.norm(points, axis=1, keepdims=True), [100]
    )
    model = QualityModel(None, train_vectors, rng.integers(0, 2, 500), rng.random(500))
    expected = []
    for similarities in query_vectors @ train_vectors.T:
        nearest = np.argsort(-similarities)[:9]
        expected.append(
            np.average(
                model.labels[nearest],
                weights=model.weights[nearest] * similarities[nearest] ** 2,
            )
        )
    assert model.vote(query_vectors, neighbours=9, sharpness=2) == pytest.approx(
        expected
    )


def test_knn_vote_includes_ties_and_falls_back_to_class_prior():
    model = QualityModel(
        None,
        np.array([[1.0, 0]] * 4 + [[0.6, 0.8]]),
        np.array([1, 0, 0, 0, 1]),
        np.ones(5),
    )
    assert model.vote(
        np.array([[1.0, 0], [-1, 0]]), neighbours=1, sharpness=1
    ).tolist() == [0.25, 0.4]


def test_stratified_sample_caps_each_class_and_assigns_sampling_weights(spark):
    label_rows = [(n, 0) for n in range(40)] + [
        (40, 1),
        (40, 0),
        (41, None),
        (42, 7),
        (99, 1),
        (None, 1),
    ]
    with ScratchSpace(spark) as scratch:
        sample_df = stratified_sample(
            documents(spark, ["text"] * 50),
            labels(spark, "toxic", label_rows),
            "toxic",
            10,
            scratch,
        )
        assert values(sample_df, "label", "weight") == [(0, 4.0)] * 10 + [(1, 1.0)]


@pytest.mark.parametrize(
    ("query", "label", "fold", "least_recall"),
    [
        (toxicity_scores, "toxic", (5, 0), 0.8),
        (quality_scores, "quality", (3, 1), 0.95),
    ],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path, query, label, fold, least_recall
):
    scored = index_by_key(query(spark, sample_dir), "doc_id")
    true_labels = read_column_by_id(sample_dir, "labels", label)
    assert all(
        row["held_out"] == (crc32(str(doc_id).encode()) % fold[0] == fold[1])
        for doc_id, row in scored.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored.values()
    )
    outcomes = np.array(
        [
            (value, scored[doc_id]["predicted"])
            for doc_id, value in true_labels.items()
            if scored[doc_id]["held_out"]
        ]
    )
    assert np.mean(outcomes[:, 0] == outcomes[:, 1]) >= 0.93
    assert all(
        np.mean(outcomes[outcomes[:, 0] == value, 1] == value) >= least_recall
        for value in (0, 1)
    )

    flipped_labels = [
        value ^ scored[doc_id]["held_out"] for doc_id, value in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), label: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rerun_scores = dict(values(query(spark, str(tmp_path)), "doc_id", "score"))
    assert rerun_scores == pytest.approx(
        dict(values(scored.values(), "doc_id", "score"))
    )
