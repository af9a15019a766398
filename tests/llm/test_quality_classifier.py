from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spreadlake.llm import logistic
from spreadlake.llm.corpus import read_corpus_table, row_key
from spreadlake.llm.logistic import (
    LogisticTrainer,
    fit_calibration,
    fit_logistic,
    log_loss,
    sigmoid,
)
from spreadlake.llm.quality_classifier import (
    CoTrainingConfig,
    co_train,
    store_features,
    train_quality_model,
)
from spreadlake.llm.quality_features import (
    VIEWS,
    FeatureSets,
    content_features,
    view_features,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_fit_recovers_known_weights_and_lasso_drops_noise_features():
    rng = np.random.default_rng(0)
    inputs = (rng.random((20_000, 4)) < 0.3).astype(float)
    labels = rng.random(20_000) < sigmoid(inputs @ [2, -1, 0, 0] + 0.5)
    assert fit_logistic(inputs, labels) == pytest.approx([2, -1, 0, 0, 0.5], abs=0.15)
    assert fit_logistic(inputs, labels, lasso=200)[2:4] == pytest.approx(
        [0, 0], abs=0.02
    )


def test_fit_warns_when_not_converged(monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_STEPS", 2)
    with pytest.warns(RuntimeWarning, match="not converged"):
        fit_logistic(np.eye(2), np.array([0, 1]))


def test_calibration_weights_are_non_negative():
    rng = np.random.default_rng(1)
    log_odds = rng.normal(size=(5_000, 2))
    labels = (rng.random(5_000) < sigmoid(log_odds @ [2, -1])).astype(float)
    first_weight, second_weight, _ = fit_calibration(log_odds, labels)
    assert first_weight > 1 and second_weight == 0


def test_learns_all_rare_predictive_words():
    """A third of the rows are positive. Each predictive word occurs in seven of them, just enough to be significant."""
    rows = np.arange(21_000)
    rng = np.random.default_rng(2)
    predictive = (rows[::3], rows[::3] // 3 % 1_000)
    noise = (np.repeat(rows, 20), rng.integers(1_000, 1_500, 420_000))
    model, _ = LogisticTrainer([FeatureSets.of(len(rows), [predictive, noise])]).fit(
        (rows % 3 == 0).astype(float)
    )
    one_hot_features = FeatureSets.of(1_500, [(np.arange(1_500), np.arange(1_500))])
    assert (model.log_odds(one_hot_features) > 0).tolist() == [True] * 1_000 + [
        False
    ] * 500


def reference_co_training(
    texts: list[str], labels: np.ndarray
) -> tuple[np.ndarray, dict[str, int]]:
    """Return probabilities and per-view pseudo-label counts after one in-memory round. Labelled texts must come first."""
    features = view_features(
        pa.array(texts), pa.array([[]] * len(texts), pa.list_(pa.int32()))
    )
    labelled_indices = np.arange(len(labels))
    confidence_threshold = np.log(0.98 / 0.02)

    def train(targets: dict) -> tuple[float, np.ndarray, dict]:
        held_out = np.zeros((len(labels), 2))
        log_odds = {}
        for column, view in enumerate(VIEWS):
            trainer = LogisticTrainer([features[view]])
            for fold in (labelled_indices[start::3] for start in range(3)):
                masked_targets = np.where(
                    np.isin(np.arange(len(texts)), fold), np.nan, targets[view]
                )
                held_out[fold, column] = trainer.fit(masked_targets)[1][fold]
            slope, intercept = fit_calibration(held_out[:, [column]], labels)
            held_out[:, column] = slope * held_out[:, column] + intercept
            log_odds[view] = slope * trainer.fit(targets[view])[1] + intercept
        *weights, bias = fit_calibration(held_out, labels)
        probabilities = sigmoid(np.column_stack([*log_odds.values()]) @ weights + bias)
        return log_loss(held_out @ weights + bias, labels), probabilities, log_odds

    initial_targets = np.append(labels, np.full(len(texts) - len(labels), np.nan))
    loss, _, log_odds = train(dict.fromkeys(VIEWS, initial_targets))
    augmented_targets = {}
    for student, teacher in (VIEWS, VIEWS[::-1]):
        is_pseudo_labelled = (
            np.isnan(initial_targets)
            & (abs(log_odds[teacher]) >= confidence_threshold)
            & (abs(log_odds[student]) < confidence_threshold)
        )
        augmented_targets[student] = np.where(
            is_pseudo_labelled, log_odds[teacher] > 0, initial_targets
        )
    new_loss, probabilities, _ = train(augmented_targets)
    assert new_loss <= loss + 1e-4
    return probabilities, {
        view: np.isfinite(targets).sum() - len(labels)
        for view, targets in augmented_targets.items()
    }


def test_pseudo_labels_and_scores_match_reference_co_training(spark):
    # Synthetic spam: every spam document is full of symbols, and half also contain a spam keyword.
    rows = [
        (
            n,
            generate_text(n, 60)
            + (" ###" * 30 + " jackpot" * (n % 8 == 0)) * (n % 4 == 0),
        )
        for n in range(900)
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "p_toxic"
    )
    config = CoTrainingConfig(metadata=(), n_exchanges=1)
    labels = spark.createDataFrame(
        [(n, int(n % 4 > 0), None) for n in range(400)], LABEL_SCHEMA
    )
    model = train_quality_model(documents, labels, config)
    scored = (
        model.score(documents).orderBy(F.col("doc_id") >= 400, row_key()[1]).toPandas()
    )
    probabilities, n_pseudo_labels = reference_co_training(
        scored.text.tolist(), (scored.doc_id[:400] % 4 > 0).to_numpy(float)
    )
    assert model.n_taught == n_pseudo_labels and n_pseudo_labels["content"] > 100
    assert scored.p_quality.tolist() == pytest.approx(probabilities, abs=1e-3)
    assert (
        scored.columns.is_unique
        and scored.kept.dtype == bool
        and set(scored["an.odd name"]) == {"extra"}
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    documents = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    is_held_out = F.col("doc_id") % 3 == 0
    model = train_quality_model(documents, labels.where(~is_held_out))
    held_out = (
        model.score(documents).join(labels.where(is_held_out), "doc_id").toPandas()
    )
    is_clean = (held_out.quality == 1) & (held_out.toxic == 0)
    assert held_out.kept[is_clean].mean() > 0.98
    # The labels are noisy: one in fifteen documents labelled toxic contains no toxic word.
    assert held_out.kept[held_out.toxic == 1].mean() < 0.1
    assert held_out.kept[held_out.quality == 0].mean() < 0.1
    baseline = train_quality_model(
        documents, labels.where(~is_held_out), CoTrainingConfig(n_exchanges=0)
    )
    assert all(
        model.labels[label].loss <= baseline.labels[label].loss + 2e-4
        for label in model.labels
    )
    assert held_out.score.mean() == pytest.approx(is_clean.mean(), abs=0.02)


def test_noise_free_labels_drop_only_documents_with_a_toxic_word(spark):
    # Every fifth document contains one made-up toxic word.
    rows = [
        (n, generate_text(n, 20 + n % 200) + f" Grumpf{n % 7}!" * (n % 5 == 0))
        for n in range(1500)
    ]
    labels = spark.createDataFrame(
        [(n, 1, int(n % 5 == 0)) for n in range(1000)], LABEL_SCHEMA
    )
    filtered_df = train_quality_model(make_documents_df(spark, rows), labels).keep(
        make_documents_df(spark, rows[1000:])
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(1000, 1500) if n % 5
    ]


def test_content_view_learns_unseen_words_from_page_view_pseudo_labels(spark):
    # Synthetic spam: half of the labelled spam pages contain one keyword; the unlabelled ones contain another.
    def make_page(doc_id):
        is_spam = doc_id % 4 == 0
        word = "casino" if doc_id >= 400 else "jackpot" if doc_id % 8 else ""
        return (
            doc_id,
            generate_text(doc_id, 60) + f" {word}" * is_spam,
            "spam-site" if is_spam else "library",
        )

    schema = "doc_id long, text string, source string"
    documents = spark.createDataFrame(map(make_page, range(1200)), schema)
    labels = spark.createDataFrame(
        [(n, int(n % 4 > 0), 0) for n in range(400)], LABEL_SCHEMA
    )
    unseen_features = content_features(pa.array([generate_text(7000, 60) + " casino"]))
    baseline, co_trained = (
        train_quality_model(documents, labels, CoTrainingConfig(n_exchanges=n))
        for n in (0, 2)
    )
    assert co_trained.n_taught["content"] > 0 == baseline.n_taught["content"]
    before, after = (
        model.labels["quality"].views["content"].log_odds(unseen_features)[0]
        for model in (baseline, co_trained)
    )
    assert before > 0 > after


@pytest.mark.parametrize(
    "labels",
    [[], [(900, None, None), (904, 1, 0), (904, 1, None), (905, 1, 0), (None, 0, 1)]],
)
def test_preserves_edge_case_rows_when_no_negative_label_matches(spark, labels):
    documents = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS).withColumn(
            "lang", F.lit(None).cast("string")
        ),
        "kept",
    )
    model = train_quality_model(documents, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert sort_rows(model.keep(documents).collect()) == sort_rows(documents.collect())


def test_stored_features_give_same_scores_without_rereading_source(spark, tmp_path):
    # Every fifth document contains a made-up toxic word, and one document has more features than fit in a slice.
    rows = [(n, generate_text(n, 40) + " grumpf" * (n % 5 == 0)) for n in range(300)]
    rows += [(300, " ".join(f"w{n}" for n in range(150_000))), *EDGE_CASE_ROWS]
    documents = with_conflicting_columns(
        make_documents_df(spark, rows), "content", "hashed", "label"
    )
    documents.write.parquet(f"{tmp_path}/documents")
    features = store_features(spark.read.parquet(f"{tmp_path}/documents"))
    (tmp_path / "documents").rename(tmp_path / "elsewhere")
    model = co_train(
        features,
        spark.createDataFrame(
            [(n, 1, int(n % 5 == 0)) for n in range(200)], LABEL_SCHEMA
        ),
    )
    stored_scores, direct_scores = (
        sort_rows(
            scored.select("doc_id", "p_quality", "p_toxic", "score", "kept").collect()
        )
        for scored in (model.score_features(features), model.score(documents))
    )
    assert stored_scores == direct_scores and len(stored_scores) == len(rows)
    assert {doc_id for doc_id, *_, is_kept in stored_scores if not is_kept} == set(
        range(0, 300, 5)
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        train_quality_model(empty_df, spark.createDataFrame([(1, 1, 0)], LABEL_SCHEMA))
        .keep(empty_df)
        .count()
        == 0
    )
