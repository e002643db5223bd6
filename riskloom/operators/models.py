"""Trainable default-risk models: clean, encode, resample, weight, then an MLlib learner or boosted trees.

``fit_risk_model`` is the composite estimator. While fitting it:

1. fits the cleaning statistics on the training rows and cleans them;
2. fits the encoders on the cleaned rows; target codes of the training rows
   are cross-fitted (each row encoded from the other folds), while the saved
   encoder holds codes from all training rows for later scoring;
3. resamples the training rows (see ``TrainingOptions``) and adds balanced
   class weights;
4. assembles the model inputs into a vector and fits the learner.

The result, ``RiskModel``, holds no sampler: scoring cleans (with frozen or
per-batch statistics), encodes with the frozen encoders and predicts.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.hashing import uniform
from riskloom.operators import cleaning as C
from riskloom.operators import encoding as E
from riskloom.operators.boosting import BoostedTrees, BoostingSetting, fit_boosted
from riskloom.operators.neighbors import oversample_and_clean
from riskloom.operators.sampling import balanced_weights, stratified_folds, undersample
from riskloom.sources.sinks import read_json, write_json
from riskloom.plans.spec import SHIPPED_CLEANING, SHIPPED_ENCODING, CleaningSpec, EncodingSpec

LEARNERS = ("dummy_classifier", "logistic_regression", "random_forest", "gradient_boosting")
RESAMPLING = ("none", "under", "over")


@dataclass(frozen=True)
class TrainingOptions:
    """How a model is fitted: resampling, weighting, cross-fitting and the seed.

    ``resample`` is ``none``, ``under`` (drop majority rows) or ``over`` (add synthetic
    minority rows, then drop rows among neighbours of the other class).
    """

    resample: str = "under"
    ratio: float = 0.3
    class_weight: bool = True
    target_folds: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if self.resample not in RESAMPLING:
            raise ValueError(f"unknown resampling {self.resample!r}; expected one of {RESAMPLING}")


def mllib_learner(name: str, params: dict[str, Any], weight_col: str | None, n_rows: int | None = None):
    """An MLlib classifier for a learner name and scikit-learn-style hyperparameter names.

    Settings MLlib lacks (min_samples_split, reg_alpha, reg_lambda) are kept
    in the candidate's record but have no effect; ``min_split_gain`` is on
    another scale than MLlib's information gain and is not mapped;
    ``num_leaves`` and ``max_leaf_nodes`` cap the depth at ceil(log2(leaves)).
    """
    p = dict(params)
    if name == "logistic_regression":
        c = float(p.get("C", 1.0))
        total_weight = float(n_rows or 1)
        return LogisticRegression(
            featuresCol="features", labelCol="label", weightCol=weight_col,
            regParam=1.0 / (c * total_weight), elasticNetParam=0.0, standardization=False,
            maxIter=int(p.get("max_iter", 100)),
        )
    if name == "random_forest":
        depth = int(p.get("max_depth", 5))
        if p.get("max_leaf_nodes"):
            depth = min(depth, max(1, (int(p["max_leaf_nodes"]) - 1).bit_length()))
        features = p.get("max_features", "sqrt")
        strategy = str(features) if isinstance(features, str) else str(float(features))
        return RandomForestClassifier(
            featuresCol="features", labelCol="label", weightCol=weight_col,
            numTrees=int(p.get("n_estimators", 100)), maxDepth=depth,
            minInstancesPerNode=int(p.get("min_samples_leaf", 1)),
            subsamplingRate=float(p.get("max_samples", 1.0) or 1.0),
            featureSubsetStrategy=strategy, impurity=str(p.get("criterion", "gini")),
            bootstrap=True, seed=int(p.get("seed", 42)),
        )
    raise ValueError(f"unknown learner {name!r}; expected one of {LEARNERS}")


def boosting_setting(params: dict[str, Any]) -> BoostingSetting:
    """The boosted trees' setting for the same hyperparameter names; the notes of ``mllib_learner`` hold here too."""
    depth = int(params.get("max_depth", 5))
    if params.get("num_leaves"):
        depth = min(depth, max(1, (int(params["num_leaves"]) - 1).bit_length()))
    bagging = int(params.get("bagging_freq", 0) or 0)
    return BoostingSetting(
        trees=int(params.get("n_estimators", 100)), depth=depth, rate=float(params.get("learning_rate", 0.1)),
        rows=float(params.get("subsample", 1.0)) if bagging > 0 else 1.0,
        features=float(params.get("colsample_bytree", 1.0)), min_rows=int(params.get("min_child_samples", 1)),
        seed=int(params.get("seed", 42)),
    )


def _feature_frame(df: DataFrame, id_col: str, label: str | None, features: list[str]) -> DataFrame:
    cols = [F.col(id_col)]
    if label and label in df.columns:
        cols.append(F.col(label).cast("double").alias("label"))
    if "weight" in df.columns:
        cols.append(F.col("weight"))
    cols += [F.col(c).cast("double").alias(c) for c in features]
    return df.select(*cols)


@dataclass
class RiskModel:
    """A fitted model: cleaning statistics, frozen encoders, input columns and the learner."""

    learner: str
    params: dict[str, Any]
    cleaning: C.CleaningModel
    encoder: E.ColumnEncoderModel
    features: list[str]
    id_col: str
    label: str
    mllib: PipelineModel | None = None
    boosted: BoostedTrees | None = None
    prior: float | None = None
    options: TrainingOptions = field(default_factory=TrainingOptions)

    @property
    def trees(self) -> Any:
        """The fitted tree ensemble, for attributions."""
        return self.boosted or self.mllib.stages[-1]

    def encode(self, raw: DataFrame, stats: str | None = None) -> DataFrame:
        """Clean and encode raw wide rows into (id, model inputs...)."""
        cleaning = self.cleaning
        if stats is not None and stats != cleaning.stats:
            cleaning = C.CleaningModel(**{**cleaning.__dict__, "stats": stats})
        cleaned = cleaning.transform(raw)
        keep = [self.id_col] + ([self.label] if self.label in cleaned.columns else [])
        encoder = E.ColumnEncoderModel(**{**self.encoder.__dict__, "keep": keep})
        return encoder.transform(cleaned)

    def score_encoded(self, encoded: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``probability`` (class 1) and ``prediction`` (probability >= threshold)."""
        if self.learner == "dummy_classifier":
            draw = uniform(f"dummy:{self.options.seed}", self.id_col)
            scored = encoded.withColumn("probability", (draw < F.lit(self.prior)).cast("double"))
        else:
            label = [self.label] if self.label in encoded.columns else []
            frame = encoded.select(self.id_col, *label, *[F.col(c).cast("double").alias(c) for c in self.features])
            if self.boosted is not None:
                scored = frame.withColumn("probability", self.boosted.probability(self.features))
            else:
                scored = self.mllib.transform(frame)
                scored = scored.withColumn("probability", vector_to_array("probability")[1]).drop(
                    "features", "rawPrediction", "prediction"
                )
        return scored.withColumn("prediction", (F.col("probability") >= F.lit(threshold)).cast("int"))

    def score(self, raw: DataFrame, stats: str | None = None, threshold: float = 0.5) -> DataFrame:
        """Raw wide rows to (id, probability, prediction) and the encoded inputs."""
        return self.score_encoded(self.encode(raw, stats), threshold)

    # ------------------------------------------------------------ persistence

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model below ``path`` (any file system Spark writes to)."""
        meta = {
            "learner": self.learner, "params": self.params, "features": self.features,
            "id_col": self.id_col, "label": self.label, "prior": self.prior,
            "options": self.options.__dict__, "cleaning": json.loads(self.cleaning.to_json()),
            "encoder": {
                "scale": self.encoder.scale.stats if self.encoder.scale else None,
                "onehot": self.encoder.onehot.vocab if self.encoder.onehot else None,
                "binned": self.encoder.binned.edges if self.encoder.binned else None,
                "inputs": self.encoder.inputs, "passthrough": self.encoder.passthrough,
                "keep": self.encoder.keep,
                "tables": [k for k in ("frequency", "target", "ordinal") if getattr(self.encoder, k)],
            },
        }
        for kind in meta["encoder"]["tables"]:
            getattr(self.encoder, kind).save(spark, f"{path}/{kind}")
        if self.mllib is not None:
            self.mllib.write().overwrite().save(f"{path}/mllib")
        if self.boosted is not None:
            self.boosted.save(spark, f"{path}/boosted")
        write_json(spark, meta, f"{path}/model.json")

    @staticmethod
    def load(spark: SparkSession, path: str) -> RiskModel:
        """Load a stored model; FileNotFoundError names the path when none is there."""
        try:
            meta = read_json(spark, f"{path}/model.json")
        except FileNotFoundError as exc:
            raise FileNotFoundError(f"no saved model at {path}") from exc
        enc = meta["encoder"]
        tables = {k: E.TableEncoderModel.load(spark, f"{path}/{k}") for k in enc["tables"]}
        encoder = E.ColumnEncoderModel(
            scale=E.StandardScalerModel({k: tuple(v) for k, v in enc["scale"].items()}) if enc["scale"] else None,
            onehot=E.OneHotModel(enc["onehot"]) if enc["onehot"] else None,
            frequency=tables.get("frequency"), target=tables.get("target"), ordinal=tables.get("ordinal"),
            binned=E.QuantileBinModel(enc["binned"]) if enc["binned"] else None,
            inputs=enc["inputs"], passthrough=enc["passthrough"], keep=enc["keep"],
        )
        cleaning = C.CleaningModel.from_json(json.dumps(meta["cleaning"]))
        boosted = BoostedTrees.load(spark, f"{path}/boosted") if meta["learner"] == "gradient_boosting" else None
        mllib = PipelineModel.load(f"{path}/mllib") if meta["learner"] in ("logistic_regression", "random_forest") else None
        return RiskModel(
            learner=meta["learner"], params=meta["params"], cleaning=cleaning, encoder=encoder,
            features=meta["features"], id_col=meta["id_col"], label=meta["label"], mllib=mllib, boosted=boosted,
            prior=meta["prior"], options=TrainingOptions(**meta["options"]),
        )


@dataclass
class PreparedTraining:
    """Training rows after cleaning, cross-fitted encoding, resampling and weighting."""

    frame: DataFrame
    cleaning: C.CleaningModel
    encoder: E.ColumnEncoderModel
    features: list[str]


def prepare_training(
    train: DataFrame,
    cleaning_spec: CleaningSpec,
    encoding_spec: EncodingSpec,
    options: TrainingOptions = TrainingOptions(),
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> PreparedTraining:
    """Steps 1-3 of fitting; the result feeds any learner (and every search candidate).

    ``keep`` is applied to the cleaned rows and to the encoded rows before the
    statistics jobs that read them (for instance a persist or a checkpoint), so
    those jobs do not recompute the whole lineage each time.
    """
    keep = keep or (lambda df: df)
    id_col, label = cleaning_spec.id_column, cleaning_spec.label
    cleaned, cleaning = C.clean(train, cleaning_spec)
    cleaned = keep(cleaned)
    encoder = fit_column_encoder_for(cleaned, encoding_spec, label, id_col)
    target_from = None
    if encoder.target is not None:
        target_cols = list(encoder.target.default)
        folded = stratified_folds(cleaned, label, id_col, options.target_folds, salt=f"target-folds:{options.seed}")
        cleaned = E.target_encode_out_of_fold(folded, target_cols, label, "fold", prefix="_oof_").drop("fold")
        target_from = "_oof_"
    encoded = keep(encoder.transform(cleaned, target_from=target_from))
    features = [name for _, name in encoder.output_columns()]
    return resampled(PreparedTraining(encoded, cleaning, encoder, features), id_col, label, options)


def resampled(prepared: PreparedTraining, id_col: str, label: str, options: TrainingOptions) -> PreparedTraining:
    """Step 3 on encoded rows, which several ways to resample may share."""
    frame = prepared.frame
    if options.resample == "under":
        frame = undersample(frame, label, id_col, options.ratio, salt=f"undersample:{options.seed}")
    elif options.resample == "over":
        frame = oversample_and_clean(frame, id_col, label, prepared.features, options.ratio, salt=f"smote:{options.seed}")
    if options.class_weight:
        frame = balanced_weights(frame, label)
    return replace(prepared, frame=frame)


def fit_column_encoder_for(cleaned: DataFrame, encoding_spec: EncodingSpec, label: str, id_col: str) -> E.ColumnEncoderModel:
    return E.fit_column_encoder(cleaned, encoding_spec, label, keep=[id_col, label])


def fit_prepared(
    prepared: PreparedTraining,
    learner: str,
    params: dict[str, Any],
    cleaning_spec: CleaningSpec,
    options: TrainingOptions = TrainingOptions(),
    n_rows: int | None = None,
) -> RiskModel:
    """Step 4: fit one learner on prepared rows."""
    id_col, label = cleaning_spec.id_column, cleaning_spec.label
    frame = prepared.frame
    if learner == "dummy_classifier":
        prior = frame.agg(F.avg(F.col(label).cast("double"))).first()[0]
        return RiskModel(learner, dict(params), prepared.cleaning, prepared.encoder, prepared.features,
                         id_col, label, prior=prior, options=options)
    if learner == "gradient_boosting":
        return fit_prepared_boosting([(prepared, params, cleaning_spec, options)])[0]
    weight_col = "weight" if "weight" in frame.columns else None
    if learner == "logistic_regression" and n_rows is None:
        n_rows = frame.count()
    assembler = VectorAssembler(inputCols=prepared.features, outputCol="features")
    estimator = mllib_learner(learner, params, weight_col, n_rows)
    rows = _feature_frame(frame, id_col, label, prepared.features)
    mllib = Pipeline(stages=[assembler, estimator]).fit(rows)
    return RiskModel(learner, dict(params), prepared.cleaning, prepared.encoder, prepared.features,
                     id_col, label, mllib=mllib, options=options)


def fit_prepared_boosting(
    tasks: Sequence[tuple[PreparedTraining, dict[str, Any], CleaningSpec, TrainingOptions]]
) -> list[RiskModel]:
    """Step 4 for any number of boosted models, which share their Spark jobs.

    All are weighted alike, by the column ``weight`` or not at all, and have the same label.
    """
    first, label = tasks[0][0].frame, tasks[0][2].label
    fitted = fit_boosted(
        [prepared.frame for prepared, *_ in tasks], [prepared.features for prepared, *_ in tasks],
        [boosting_setting(params) for _, params, *_ in tasks], label, "weight" if "weight" in first.columns else None,
    )
    return [
        RiskModel("gradient_boosting", dict(params), prepared.cleaning, prepared.encoder, prepared.features,
                  spec.id_column, label, boosted=trees, options=options)
        for (prepared, params, spec, options), trees in zip(tasks, fitted, strict=True)
    ]


def fit_risk_model(
    train: DataFrame,
    learner: str,
    params: dict[str, Any] | None = None,
    cleaning_spec: CleaningSpec | None = None,
    encoding_spec: EncodingSpec | None = None,
    options: TrainingOptions = TrainingOptions(),
) -> RiskModel:
    """Clean, encode (cross-fitted), resample, weight and fit one learner on ``train``."""
    cleaning_spec = cleaning_spec or SHIPPED_CLEANING
    encoding_spec = encoding_spec or SHIPPED_ENCODING
    cached: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        cached.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return cached[-1]

    prepared = prepare_training(train, cleaning_spec, encoding_spec, options, keep=keep)
    prepared.frame = keep(prepared.frame)
    try:
        return fit_prepared(prepared, learner, params or {}, cleaning_spec, options)
    finally:
        for df in cached:
            df.unpersist()
