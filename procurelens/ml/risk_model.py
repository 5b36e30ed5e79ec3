"""The preprocessing and forests fitted on the order history, as one model that can be saved, loaded and applied."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.errors import MissingInputError
from procurelens.ml.anomaly import IsolationForest, anomaly_score
from procurelens.ml.classifier import LateClassifier, late_probability
from procurelens.ml.encoding import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    Encoder,
    Scaler,
)
from procurelens.ml.forest import TREE_SCHEMA, Forest, Inputs, TrainingSample
from procurelens.ml.split import TRAIN, Split, with_row_hash
from procurelens.operators.features import (
    OrderStatistics,
    enrich_orders,
    build_supplier_profile,
)
from procurelens.schema import ORDERS
from procurelens.session import run_concurrently, limit_codegen_method_size
from procurelens.sources import files
from procurelens.sources.literals import literal_table
from procurelens.sources.scratch import materialize
from procurelens.sources.star import StarSchema

MODEL_PARTS = _CLASSIFIER, _DETECTOR, _MANIFEST = (
    "late_classifier",
    "isolation_forest",
    "manifest",
)
_MANIFEST_SCHEMA = """
    features array<string>,
    numeric array<string>,
    levels array<struct<column: string, values: array<string>>>,
    high_value_cut decimal(34,6),
    median_lead_time decimal(34,6),
    scaler_means array<double>,
    scaler_deviations array<double>,
    training_size bigint,
    anomaly_extent array<double>,
    forest_checksums array<bigint>
"""


@dataclass(frozen=True)
class TrainingSettings:
    """Feature columns, train/test split settings and hyperparameters for both forests."""

    numeric: Sequence[str] = NUMERIC_FEATURES
    categorical: Sequence[str] = CATEGORICAL_FEATURES
    test_share: float = 0.25
    seed: int = 42
    classifier: LateClassifier = LateClassifier()
    detector: IsolationForest = IsolationForest()


def materialize_supplier_profile(
    star: StarSchema, supplier_columns: Sequence[str] = ()
) -> DataFrame:
    """Build and materialize the supplier profile, including any extra `supplier_columns`."""
    history = star.scorecards, star.disruptions, star.network
    return materialize(
        build_supplier_profile(
            star.suppliers, *history, further_columns=supplier_columns
        )
    )


def enrich(
    star: StarSchema,
    orders: DataFrame | None = None,
    supplier_columns: Sequence[str] = (),
    drop_repeats: bool = False,
    profile: DataFrame | None = None,
    per_supplier: DataFrame | None = None,
) -> DataFrame:
    """Add the label and supplier, product and plant features to `orders`, which defaults to the star schema's orders.

    Extra `supplier_columns` are included with the features. Set `drop_repeats` to deduplicate `orders`.
    To reuse the result of `materialize_supplier_profile`, pass it as `profile` instead of passing `supplier_columns`.
    To reuse a precomputed order `count` by supplier id, pass it as `per_supplier`.
    """
    if orders is None:
        raw_orders = star.with_repeats(ORDERS)
        orders, drop_repeats = (
            (star.orders, False) if raw_orders is None else (raw_orders, True)
        )
    if profile is None:
        profile = materialize_supplier_profile(star, supplier_columns)
    return enrich_orders(
        orders, profile, star.products, star.plants, drop_repeats, per_supplier
    )


def filter_training_rows(examples: DataFrame) -> DataFrame:
    return examples.where(F.col("split") == TRAIN)


@dataclass(frozen=True)
class Preprocessing:
    """The fitted transformers that turn enriched orders into examples, and the training row count."""

    statistics: OrderStatistics
    encoder: Encoder
    scaler: Scaler
    training_size: int

    @property
    def inputs(self) -> Inputs:
        """Unscaled features and scaler statistics for the forests, avoiding Spark's slower per-element scaling."""
        return Inputs(*self.encoder.arrays(), self.scaler.means, self.scaler.deviations)

    def sample(self, examples: DataFrame, limit: int) -> TrainingSample:
        """Sample at most `limit` training rows from the output of `prepare_examples`."""
        return TrainingSample.draw(
            filter_training_rows(examples),
            self.training_size,
            len(self.encoder.names),
            limit,
        )

    def transform(self, enriched: DataFrame) -> DataFrame:
        return self.scaler.transform(
            self.encoder.transform(self.statistics.transform(enriched))
        )


def prepare_examples(
    enriched: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    keep_columns: Sequence[str] | None = None,
) -> tuple[DataFrame, Preprocessing]:
    """Split enriched orders and turn them into examples with `split`, `row_hash`, `features` and `indicators`.

    The high-value threshold, median lead time and category levels do not use the label and are fit on all orders. The
    scaler is fit on training rows only. If `keep_columns` is given, only those columns are materialized alongside the
    label and features.
    """
    inputs = (
        "is_late",
        "total_value_usd",
        "lead_time_days",
        *settings.numeric,
        *settings.categorical,
    )
    drop_columns = (
        []
        if keep_columns is None
        else [c for c in enriched.columns if c not in (*inputs, *keep_columns)]
    )
    with limit_codegen_method_size(enriched.sparkSession):
        orders = with_row_hash(enriched, ORDERS.columns, settings.seed, drop_columns)
    split, statistics, encoder = run_concurrently(
        enriched.sparkSession,
        lambda: Split.fit(orders, "is_late", settings.test_share),
        lambda: OrderStatistics.fit(orders),
        lambda: Encoder.fit(orders, settings.numeric, settings.categorical),
    )
    encoded = encoder.transform(statistics.transform(split.transform(orders)))
    identity_scaler = Scaler([0.0] * len(encoder.numeric), [1.0] * len(encoder.numeric))
    scaler = (
        Scaler.fit_columns(filter_training_rows(encoded), encoder.numbers)
        or identity_scaler
    ).shortened()
    return scaler.transform(encoded), Preprocessing(
        statistics, encoder, scaler, split.training_size
    )


@dataclass(frozen=True)
class RiskModel:
    """The fitted preprocessing, late-delivery classifier and anomaly detector.

    `anomaly_extent` is the (min, max) anomaly score of the order history. Until the history has been scored, it
    defaults to the full range of possible scores.
    """

    preprocessing: Preprocessing
    classifier: Forest
    detector: Forest
    anomaly_extent: tuple[float, float] = (0.0, 1.0)

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        preprocessing: Preprocessing,
        settings: TrainingSettings = TrainingSettings(),
    ) -> RiskModel:
        """Train both forests on one bounded sample of the training rows from `prepare_examples`."""
        estimators = settings.classifier, settings.detector
        sample = preprocessing.sample(
            examples, max(estimator.max_training_rows for estimator in estimators)
        )
        forests = run_concurrently(
            examples.sparkSession,
            *[partial(estimator.fit, sample) for estimator in estimators],
        )
        return cls(preprocessing, *forests)

    @property
    def feature_names(self) -> list[str]:
        return self.preprocessing.encoder.names

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add `late_probability` and `anomaly_score` to examples, computed from their unencoded feature columns."""
        inputs = self.preprocessing.inputs
        late = late_probability(self.classifier, inputs)
        anomaly = anomaly_score(self.detector, inputs)
        return examples.withColumns(
            {"late_probability": late, "anomaly_score": anomaly}
        )

    def transform(self, enriched: DataFrame) -> DataFrame:
        """Preprocess and score enriched orders. Each row is scored independently."""
        return self.predict(self.preprocessing.transform(enriched))

    def save(self, model_dir: str) -> None:
        """Overwrite the model in `model_dir`, writing the forests as Parquet and everything else as a JSON manifest."""
        files.publish_parquet(self.classifier.table, model_dir, _CLASSIFIER)
        files.publish_parquet(self.detector.table, model_dir, _DETECTOR)
        preprocessing = self.preprocessing
        manifest = (
            self.feature_names,
            preprocessing.encoder.numeric,
            list(preprocessing.encoder.levels.items()),
            preprocessing.statistics.high_value_cut,
            preprocessing.statistics.median_lead_time,
            preprocessing.scaler.means,
            preprocessing.scaler.deviations,
            preprocessing.training_size,
            self.anomaly_extent,
            [self.classifier.checksum, self.detector.checksum],
        )
        spark = self.classifier.table.sparkSession
        files.publish_json(
            literal_table(spark, [manifest], _MANIFEST_SCHEMA), model_dir, _MANIFEST
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> RiskModel:
        """Load a saved model, rejecting mismatched artifacts such as those left by an interrupted save."""

        def resolve(name: str) -> str:
            return files.require_committed(
                spark, files.join_path(model_dir, name), "the training job"
            )

        manifest = files.read_json(spark, resolve(_MANIFEST), _MANIFEST_SCHEMA).first()
        forests = [
            Forest(spark.read.schema(TREE_SCHEMA).parquet(resolve(name)))
            for name in (_CLASSIFIER, _DETECTOR)
        ]
        if [forest.checksum for forest in forests] != manifest.forest_checksums:
            raise MissingInputError(
                f"the forests in {model_dir} do not belong to its manifest; train the model again"
            )
        if manifest.anomaly_extent is None:
            raise MissingInputError(
                f"the model in {model_dir} is of an earlier format; train it again"
            )
        preprocessing = Preprocessing(
            OrderStatistics(manifest.high_value_cut, manifest.median_lead_time),
            Encoder(manifest.numeric, dict(manifest.levels)),
            Scaler(manifest.scaler_means, manifest.scaler_deviations),
            manifest.training_size,
        )
        return cls(preprocessing, *forests, tuple(manifest.anomaly_extent))
