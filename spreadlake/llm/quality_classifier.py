"""Quality and toxicity classifier trained with co-training (Blum and Mitchell, 1998).

Each label has two classifiers, one per view: document content and page metadata. In each round,
both score every unlabelled document. When one is confident and the other is not, the confident
prediction becomes a pseudo-label for the other view. Both classifiers are calibrated on held-out
ground-truth labels, and a final regression on those labels blends the two views.
A round's pseudo-labels are accepted for a label only if they do not increase its held-out loss.

Features are computed once for all documents and materialized in shared storage, as is the bounded
training sample. Each label is fitted in a separate task, so the driver holds only the model weights.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlake.llm.arrays import release_memory, is_run_start
from spreadlake.llm.corpus import (
    ROW_KEY,
    arrow_schema,
    row_key,
    settle,
    normalized_text,
    with_arrow_columns,
)
from spreadlake.llm.logistic import (
    LogisticTrainer,
    LinearModel,
    fit_calibration,
    log_loss,
    sigmoid,
)
from spreadlake.llm.quality_features import VIEWS, FeatureSets, view_features

LABELS = ("quality", "toxic")

_N_FOLDS = 3
_ROWS_PER_BATCH = 2_000
# Loss differences smaller than this are convergence noise.
_LOSS_TOLERANCE = 1e-4
# Name of the training sample's target column for each (label, view) pair.
_TARGETS = {(label, view): f"{label}_{view}" for label, view in product(LABELS, VIEWS)}
_FEATURE_SCHEMA = ", ".join(f"{view} array<int>" for view in VIEWS)
_PSEUDO_LABEL_SCHEMA = ", ".join(f"{target} double" for target in _TARGETS.values())
_SCORE_SCHEMA = "p_quality double, p_toxic double, score double, kept boolean"
_MODEL_SCHEMA = (
    "label string, view string, features array<int>, weights array<double>, bias double, "
    "blend array<double>, loss double, n_taught long"
)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. At most `max_labelled` labelled documents are sampled by a hash of their ID,
    and each of the `n_exchanges` rounds adds at most `max_taught` pseudo-labelled documents.
    """

    metadata: Sequence[str] = ("source", "lang")
    max_labelled: int = 20_000
    max_taught: int = 2_000
    n_exchanges: int = 2
    confidence: float = 0.98


class LabelModel(NamedTuple):
    """Calibrated per-view models for one label. `blend` holds the view weights followed by a bias.

    `loss` is the log loss on held-out ground-truth labels, and `n_taught` is the pseudo-label count per view.
    """

    views: dict[str, LinearModel]
    blend: np.ndarray
    loss: float
    n_taught: dict[str, int]

    def view_log_odds(self, rows: dict[str, FeatureSets]) -> dict[str, np.ndarray]:
        return {view: model.log_odds(rows[view]) for view, model in self.views.items()}

    def chance(self, rows: dict[str, FeatureSets]) -> np.ndarray:
        return sigmoid(
            np.column_stack(list(self.view_log_odds(rows).values())) @ self.blend[:-1]
            + self.blend[-1]
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained quality and toxicity classifier."""

    labels: dict[str, LabelModel]
    metadata: Sequence[str]

    @property
    def n_taught(self) -> dict[str, int]:
        """Number of pseudo-labels each view received, summed over all labels."""
        return {
            view: sum(model.n_taught[view] for model in self.labels.values())
            for view in VIEWS
        }

    def _verdicts(self, rows: dict[str, FeatureSets]) -> dict:
        p_quality, p_toxic = (self.labels[label].chance(rows) for label in LABELS)
        is_kept = (p_quality >= 0.5) & (p_toxic <= 0.5)
        return {
            "p_quality": p_quality,
            "p_toxic": p_toxic,
            "score": p_quality * (1 - p_toxic),
            "kept": is_kept,
        }

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `p_quality`, `p_toxic`, `score` (probability of high quality and non-toxic) and `kept`, without a shuffle.

        A row is kept if `p_quality` >= 0.5 and `p_toxic` <= 0.5. Null and empty texts are scored
        normally, and a null or missing metadata column is treated as its own category.
        """
        inputs = normalized_text(), _hash_metadata(documents, self.metadata)
        return with_arrow_columns(
            documents,
            lambda *arrays: self._verdicts(view_features(*arrays)),
            _SCORE_SCHEMA,
            *inputs,
        )

    def score_features(self, features: DataFrame) -> DataFrame:
        """Add the same columns as `score` to the output of `store_features`, without rereading the text."""
        return _with_view_columns(features, self._verdicts, _SCORE_SCHEMA)

    def keep(self, documents: DataFrame) -> DataFrame:
        """Filter to the rows that pass the classifier, preserving the input schema."""
        metadata_columns = [name for name in self.metadata if name in documents.columns]
        scored = self.score(
            documents.select("text", *metadata_columns, F.struct("*").alias("row"))
        )
        return scored.filter("kept").select("row.*")


def _hash_metadata(documents: DataFrame, metadata: Sequence[str]) -> Column:
    values = (
        F.col(name).cast("string") if name in documents.columns else F.lit(None)
        for name in metadata
    )
    return F.array(
        *(F.hash(F.lit(name), value) for name, value in zip(metadata, values))
    ).cast("array<int>")


def store_features(
    documents: DataFrame, metadata: Sequence[str] = CoTrainingConfig.metadata
) -> DataFrame:
    """Materialize each row's `doc_id`, row key and features for both views in shared storage.

    Duplicate rows are preserved, null text is treated as empty, and all other columns are dropped.
    """

    def extract_features(texts: pa.Array, metadata_hashes: pa.Array) -> dict:
        return {
            view: features.to_lists()
            for view, features in view_features(texts, metadata_hashes).items()
        }

    inputs = normalized_text().alias("text"), _hash_metadata(documents, metadata).alias(
        "hashed"
    )
    input_df = documents.select("doc_id", *row_key(), *inputs)
    features = with_arrow_columns(
        input_df, extract_features, _FEATURE_SCHEMA, F.col("text"), F.col("hashed")
    )
    return settle(features.drop("text", "hashed"))


def _with_view_columns(
    features: DataFrame, compute_fn: Callable[[dict], dict], output_schema: str
) -> DataFrame:
    """Add the `output_schema` columns by applying `compute_fn` to the stored per-view features."""

    def compute_batch(*feature_lists: pa.Array) -> dict:
        return compute_fn(dict(zip(VIEWS, map(FeatureSets.from_lists, feature_lists))))

    return with_arrow_columns(
        features, compute_batch, output_schema, *map(F.col, VIEWS)
    )


def _to_feature_batches(sample: pa.Table, view: str) -> list[FeatureSets]:
    return [
        FeatureSets.from_lists(batch[view])
        for batch in sample.to_batches(_ROWS_PER_BATCH)
    ]


def _propose_pseudo_labels(
    model: LabelModel, rows: dict[str, FeatureSets], confidence: float
) -> dict[str, tuple]:
    """Return, per view, each row's pseudo-label from the other view (or NaN) and the view's own certainty."""
    log_odds = model.view_log_odds(rows)
    threshold = np.log(confidence / (1 - confidence))
    proposals = {}
    for student, teacher in permutations(VIEWS):
        is_candidate = (np.abs(log_odds[teacher]) >= threshold) & (
            np.abs(log_odds[student]) < threshold
        )
        pseudo_labels = np.where(is_candidate, log_odds[teacher] > 0, np.nan)
        proposals[student] = pseudo_labels, np.where(
            is_candidate, np.abs(log_odds[student]), np.inf
        )
    return proposals


def _compute_min_certainty(
    models: dict[str, LabelModel], confidence: float, rows: dict[str, FeatureSets]
) -> dict:
    """Return each row's lowest certainty among views eligible for a pseudo-label, or infinity if there are none."""
    proposals = (
        proposal
        for model in models.values()
        for proposal in _propose_pseudo_labels(model, rows, confidence).values()
    )
    return {"certainty": np.min([certainty for _, certainty in proposals], axis=0)}


def _compute_pseudo_labels(
    models: dict[str, LabelModel], confidence: float, rows: dict[str, FeatureSets]
) -> dict:
    """Return the pseudo-labels for each (label, view) pair, keyed by target column."""
    return {
        _TARGETS[label, view]: pseudo_labels
        for label, model in models.items()
        for view, (pseudo_labels, _) in _propose_pseudo_labels(
            model, rows, confidence
        ).items()
    }


def _store_sample(examples: DataFrame, round_index: int, limit: int) -> DataFrame:
    """Materialize up to `limit` examples, tagged with the round that added them (0 for ground-truth labels)."""
    rows = examples.select(
        F.lit(round_index).alias("exchange"), *ROW_KEY, *VIEWS, *_TARGETS.values()
    )
    return settle(rows.orderBy("text_hash", "row_id").limit(limit))


def _fit_label(
    trainers: dict[str, LogisticTrainer],
    y_true: np.ndarray,
    y_pseudo: dict[str, np.ndarray],
) -> LabelModel:
    """Fit each view on the ground-truth labels and its pseudo-labels. Ground-truth rows must come first."""
    labelled_idx = np.flatnonzero(~np.isnan(y_true))
    views = {}
    held_out = np.zeros((len(labelled_idx), len(VIEWS)))
    for view_idx, (view, trainer) in enumerate(trainers.items()):
        labels = np.append(y_true, y_pseudo[view])
        for fold in range(_N_FOLDS):
            masked_labels = labels.copy()
            masked_labels[labelled_idx[fold::_N_FOLDS]] = np.nan
            held_out[fold::_N_FOLDS, view_idx] = trainer.fit(masked_labels)[1][
                labelled_idx[fold::_N_FOLDS]
            ]
        slope, intercept = fit_calibration(
            held_out[:, [view_idx]], y_true[labelled_idx]
        )
        held_out[:, view_idx] = slope * held_out[:, view_idx] + intercept
        model = trainer.fit(labels)[0]
        views[view] = LinearModel(
            model.features, slope * model.weights, slope * model.bias + intercept
        )
    blend = fit_calibration(held_out, y_true[labelled_idx])
    n_pseudo = {view: np.isfinite(y_pseudo[view]).sum() for view in VIEWS}
    return LabelModel(
        views,
        blend,
        log_loss(held_out @ blend[:-1] + blend[-1], y_true[labelled_idx]),
        n_pseudo,
    )


def _fit_sample(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit the partition's `label` on sorted, deduplicated texts and yield one model row per view."""
    buffered_batches = list(batches)
    if not buffered_batches:
        return
    sample = pa.Table.from_batches(buffered_batches).sort_by(
        [(name, "ascending") for name in ("exchange", "text_hash", "row_id")]
    )
    buffered_batches.clear()
    sample = sample.filter(is_run_start(sample["text_hash"].to_numpy()))
    label = sample["label"][0].as_py()
    is_labelled = sample["exchange"].to_numpy() == 0
    targets = {view: sample[_TARGETS[label, view]].to_numpy() for view in VIEWS}
    trainers = {
        view: LogisticTrainer(_to_feature_batches(sample, view)) for view in VIEWS
    }
    del sample
    release_memory()
    model = _fit_label(
        trainers,
        targets[VIEWS[0]][is_labelled],
        {view: targets[view][~is_labelled] for view in VIEWS},
    )
    del trainers
    release_memory()
    rows = (
        (label, view, *model.views[view], model.blend, model.loss, model.n_taught[view])
        for view in VIEWS
    )
    yield pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )


def _fit_label_models(sample: DataFrame) -> dict[str, LabelModel]:
    """Fit one model per label. An empty sample gives models with no weights, which always predict 0.5."""
    empty_model = LinearModel(np.zeros(0, np.int32), np.zeros(0), 0.0)
    default_model = LabelModel(
        dict.fromkeys(VIEWS, empty_model),
        np.zeros(len(VIEWS) + 1),
        0.0,
        dict.fromkeys(VIEWS, 0),
    )
    models = dict.fromkeys(LABELS, default_model)
    fit_partition = partial(_fit_sample, arrow_schema(_MODEL_SCHEMA))
    replicated = sample.select(
        "*", F.posexplode(F.lit(list(LABELS))).alias("task", "label")
    )
    for row in (
        replicated.repartitionById(len(LABELS), F.col("task"))
        .mapInArrow(fit_partition, _MODEL_SCHEMA)
        .collect()
    ):
        view_model = LinearModel(
            np.array(row.features, np.int32), np.array(row.weights), row.bias
        )
        current = models[row.label]
        n_pseudo = current.n_taught | {row.view: row.n_taught}
        models[row.label] = LabelModel(
            current.views | {row.view: view_model},
            np.array(row.blend),
            row.loss,
            n_pseudo,
        )
    return models


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Co-train a classifier on `documents` and `labels` (`doc_id`, plus `quality` and `toxic` as 0 or 1).

    A null label excludes the row for that label only. Conflicting labels for an ID resolve to the
    worst value, and duplicate texts count once. With no labels, the model keeps every document.
    """
    return co_train(store_features(documents, config.metadata), labels, config)


def co_train(
    features: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Like `train_quality_model`, but takes the output of `store_features`, which must use the same `metadata`."""
    resolved_labels = (
        labels.join(features.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("double").alias("quality"),
            F.max("toxic").cast("double").alias("toxic"),
        )
    )
    sampled_labels = resolved_labels.orderBy(F.xxhash64("doc_id")).limit(
        config.max_labelled
    )
    labelled = features.join(F.broadcast(sampled_labels), "doc_id")
    target_columns = {target: F.col(label) for (label, _), target in _TARGETS.items()}
    sample = _store_sample(labelled.withColumns(target_columns), 0, config.max_labelled)

    models = _fit_label_models(sample)
    for round_index in range(1, config.n_exchanges + 1):
        certainty_fn = partial(_compute_min_certainty, models, config.confidence)
        candidates = (
            _with_view_columns(features, certainty_fn, "certainty double")
            .filter(F.col("certainty") < np.inf)
            .join(F.broadcast(sample.select("text_hash")), "text_hash", "left_anti")
            .select("doc_id", *ROW_KEY, "certainty")
            .join(labels.select("doc_id"), "doc_id", "left_anti")
        )
        least_certain = candidates.orderBy("certainty", "text_hash", "row_id").limit(
            config.max_taught
        )
        selected_keys = settle(least_certain.select(*ROW_KEY).distinct())
        if selected_keys.isEmpty():
            break
        pseudo_label_fn = partial(_compute_pseudo_labels, models, config.confidence)
        pseudo_labelled = _with_view_columns(
            features.join(F.broadcast(selected_keys), ROW_KEY),
            pseudo_label_fn,
            _PSEUDO_LABEL_SCHEMA,
        )
        new_examples = _store_sample(pseudo_labelled, round_index, config.max_taught)
        retrained = _fit_label_models(sample.unionByName(new_examples))
        accepted = {
            label: model
            for label, model in retrained.items()
            if model.loss <= models[label].loss + _LOSS_TOLERANCE
        }
        if not accepted:
            break
        masked_targets = {
            target: F.lit(np.nan)
            for (label, _), target in _TARGETS.items()
            if label not in accepted
        }
        models, sample = models | accepted, sample.unionByName(
            new_examples.withColumns(masked_targets)
        )
    return QualityModel(models, config.metadata)
