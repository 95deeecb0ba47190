import zlib
from random import Random

import numpy as np
import pytest

from herdpool.llm import quality, queries
from herdpool.llm.additive_model import AdditiveModel, fit_additive_model
from herdpool.llm.expressions import text_or_empty
from herdpool.models.store import load_model, save_model
from tests.llm.corpus import (
    make_documents_df,
    random_sentence,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


def make_labels_df(spark, values):
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, quality int", values)
    )


def held_out_accuracy(label_fn, **options) -> float:
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = label_fn(features).astype(int)
    model = fit_additive_model(features[:3000], labels[:3000], **options)
    return np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:])


def test_main_effect_learns_nonlinear_boundary():
    assert held_out_accuracy(lambda x: np.abs(x[:, 2]) < 0.5, n_pairs=0) > 0.97


def test_learning_an_interaction_requires_a_pairwise_term():
    def has_same_sign(x):
        return x[:, 1] * x[:, 3] > 0

    assert held_out_accuracy(has_same_sign, n_pairs=0) < 0.6
    assert held_out_accuracy(has_same_sign, n_pairs=1) > 0.95


def test_save_and_load_preserves_model_scores(spark, folder):
    features = np.random.default_rng(0).normal(size=(300, 3))
    model = fit_additive_model(features, (features[:, 0] > features[:, 1]).astype(int))
    save_model(spark, model.to_dict(), folder)
    loaded = AdditiveModel.from_dict(load_model(spark, folder))
    assert (loaded.probabilities(features) == model.probabilities(features)).all()


def test_extracts_features_from_short_text(spark):
    docs_df = make_documents_df(spark, [(1, "Go go go 12!\n\nend #.\nend #.")])
    assert docs_df.select(quality.extract_text_features(text_or_empty())).first()[
        0
    ].asDict() == pytest.approx(
        {
            "n_words": 8,
            "bytes_per_word": 27 / 8,
            "words_per_line": 8 / 3,
            "short_words": 1,
            "repeated_words": 3 / 8,
            "stuttered_words": 1 / 8,
            "repeated_lines": 1 / 3,
            "finished_lines": 2 / 3,
            "capitals": 1 / 27,
            "digits": 2 / 27,
            "stops": 2 / 27,
            "exclamations": 1 / 27,
            "symbols": 2 / 27,
        }
    )


def test_held_out_recall_meets_per_class_thresholds(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, folder).collect()
    }
    assert len(scored) == len(read_stored_rows(folder, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scored.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored.values()
    )
    labels = read_stored_rows(folder, "labels", "doc_id", "quality")
    for label in (0, 1):
        held_out = [
            scored[doc_id]
            for doc_id, doc_label in labels
            if doc_label == label and scored[doc_id].held_out
        ]
        assert (
            np.mean([row.predicted == label for row in held_out]) > (0.7, 0.98)[label]
        )


def test_training_and_scoring_handle_edge_case_rows(spark):
    rng = Random(0)
    # The low-quality text is synthetic: prose with its spaces replaced by symbols.
    texts = [
        random_sentence(rng, 30).replace(" ", " " if n % 2 else "$$$ ")
        for n in range(200)
    ]
    edge_cases = [
        (None, texts[1]),
        (300, None),
        (301, ""),
        (1, texts[1]),
        (302, texts[1] * 3 + texts[0] * 3000),
    ]
    docs_df = make_documents_df(spark, [*enumerate(texts), *edge_cases])
    labels_df = make_labels_df(
        spark,
        [
            *((n, n % 2) for n in range(200)),
            (0, 1),
            (1, 1),
            (None, 0),
            (3, None),
            (5, 7),
            (999, 0),
        ],
    )
    model = quality.fit_quality_model(docs_df, labels_df, max_rows=150)
    scored = collect_sorted(quality.score_documents(docs_df, model))
    scores = dict(scored)
    assert (
        len(scored) == 205 and scores[300] == scores[301] and scores[None] == scores[1]
    )
    assert scores[302] < 0.5 and all((scores[n] >= 0.5) == n % 2 for n in range(200))
    filtered_df = quality.filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, score in scored if score >= 0.5
    ]


@pytest.mark.parametrize("marks, score", [([], 1 / 2), ([(1, 1)], 2 / 3)])
def test_keeps_all_documents_when_labels_lack_a_class(spark, marks, score):
    docs_df = make_documents_df(spark, [(1, "a"), (2, None)])
    model = quality.fit_quality_model(docs_df, make_labels_df(spark, marks))
    assert dict(
        collect_sorted(quality.score_documents(docs_df, model))
    ) == pytest.approx({1: score, 2: score})
    assert quality.filter_by_quality(docs_df, model).count() == 2
    assert quality.score_documents(make_documents_df(spark, []), model).count() == 0
