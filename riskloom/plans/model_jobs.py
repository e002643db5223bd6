"""Named training, tuning, evaluation and scoring jobs of the credit-risk recipe.

The training data is built once per input folder and stored as Parquet below
the session's shared checkpoint folder (``prepare_training_data``); model jobs
read that stored split instead of rebuilding features, and fitted models are
stored by name next to it so later jobs (scoring, attributions) reuse them.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from statistics import mean, pstdev
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.hashing import uniform
from riskloom.operators import explain as X
from riskloom.operators import metrics as M
from riskloom.operators.cleaning import clean
from riskloom.operators.encoding import fit_column_encoder
from riskloom.operators.models import RESAMPLING, RiskModel, TrainingOptions, fit_prepared_boosting, fit_risk_model
from riskloom.operators.sampling import stratified_split, undersample
from riskloom.operators.tuning import (
    ENCODED_ONLY,
    Fold,
    cross_validate,
    grid_candidates,
    prepare_folds,
    SearchResult,
    random_candidates,
    release_folds,
    resample_folds,
    search,
)
from riskloom.plans import credit_features as cf
from riskloom.plans.common import distinct_applicants
from riskloom.plans.evaluation_jobs import leaderboard
from riskloom.plans.spec import (
    INSTALLMENT_POS_COLUMNS,
    SHIPPED_CLEANING,
    SHIPPED_ENCODING,
    THRESHOLD,
    UNDERSAMPLE_RATIO,
    CleaningSpec,
)
from riskloom.session import work_path
from riskloom.sources.sinks import exists, load_dataset, read_json, store_dataset, write_json, write_scores_csv
from riskloom.sources.tables import CREDIT_TABLES, read_table, table_path

ID = "SK_ID_CURR"
LABEL = "TARGET"

# Hyperparameter grids of the recipe's learners, in scikit-learn-style parameter names.
LOGISTIC_GRID = {"C": [0.01, 0.1], "penalty": ["l2"], "solver": ["lbfgs"], "class_weight": ["balanced"]}
FOREST_GRID = {
    "max_depth": [5, 6, 8, 10],
    "min_samples_split": [10, 50, 75, 100],
    "min_samples_leaf": [1, 4, 8, 10, 20],
    "max_leaf_nodes": [20, 40, 80, 100],
    "n_estimators": [100, 130, 170, 200],
    "max_samples": [0.15, 0.2, 0.3, 0.5],
    "max_features": ["sqrt", "log2", 0.5],
    "criterion": ["gini", "entropy"],
    "class_weight": ["balanced"],
}
BOOSTING_GRID = {
    "max_depth": [5, 6, 7, 8, 9],
    "n_estimators": [150, 250, 350, 450, 500, 550],
    "learning_rate": [0.01, 0.03, 0.05, 0.06],
    "num_leaves": [15, 20, 30, 50, 70],
    "min_child_samples": [20, 50, 100, 125],
    "min_split_gain": [0.01, 0.1, 0.5, 1],
    "subsample": [0.5, 0.6, 0.75, 0.9],
    "bagging_freq": [0, 1, 5, 7],
    "colsample_bytree": [0.5, 0.6, 0.8, 1],
    "reg_alpha": [0.1, 1, 5, 10],
    "reg_lambda": [0.5, 1, 5, 10],
    "class_weight": ["balanced"],
}
FOREST_CANDIDATES = 35
BOOSTING_CANDIDATES = 100

# Single settings taken from the grids for the one-model jobs.
LOGISTIC_SETTING = {"C": 0.1, "penalty": "l2", "solver": "lbfgs", "class_weight": "balanced"}
FOREST_SETTING = {
    "max_depth": 8, "min_samples_split": 10, "min_samples_leaf": 4, "max_leaf_nodes": 100,
    "n_estimators": 100, "max_samples": 0.5, "max_features": "sqrt", "criterion": "gini",
    "class_weight": "balanced",
}
BOOSTING_SETTING = {
    "max_depth": 5, "n_estimators": 150, "learning_rate": 0.03, "num_leaves": 30,
    "min_child_samples": 50, "min_split_gain": 0.01, "subsample": 0.75, "bagging_freq": 1,
    "colsample_bytree": 0.8, "reg_alpha": 0.1, "reg_lambda": 0.5, "class_weight": "balanced",
}
SETTINGS = {
    "dummy_classifier": {},
    "logistic_regression": LOGISTIC_SETTING,
    "random_forest": FOREST_SETTING,
    "gradient_boosting": BOOSTING_SETTING,
}
BASELINES = {"dummy_classifier", "logistic_regression"}


def _code_fingerprint() -> str:
    """A digest of the library's own source, so stored results of other code versions are never reused."""
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(package)):
        for name in sorted(f for f in files if f.endswith(".py")):
            with open(os.path.join(folder, name), "rb") as fh:
                digest.update(name.encode() + fh.read())
    return digest.hexdigest()[:10]


CODE_FINGERPRINT = _code_fingerprint()


def folder_slug(root: str) -> str:
    """Folder name for what is kept of one input folder under this code version, whatever files it holds."""
    absolute = os.path.abspath(root) if "://" not in root else root
    digest = hashlib.sha1(absolute.encode()).hexdigest()[:12]
    return f"{os.path.basename(absolute.rstrip('/'))}-{digest}-{CODE_FINGERPRINT}"


def _slug(spark: SparkSession, root: str) -> str:
    """Folder name for results of one input folder as its files are now.

    Files count by name, size and time, so changed tables never meet old results.
    """
    files = spark.read.format("binaryFile").load([table_path(root, name) for name in CREDIT_TABLES])
    state = files.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", F.col("modificationTime").cast("double")))
    ).first()
    return f"{folder_slug(root)}-{hashlib.sha1(str(tuple(state)).encode()).hexdigest()[:12]}"


def dataset_path(spark: SparkSession, root: str) -> str:
    return work_path(spark, "datasets", _slug(spark, root))


def model_path(spark: SparkSession, root: str, name: str) -> str:
    return work_path(spark, "models", _slug(spark, root), name)


def _search_key(learner: str, candidates: list[dict[str, Any]], options: TrainingOptions, spec: CleaningSpec) -> str:
    text = json.dumps([learner, candidates, options.__dict__, spec.__dict__], sort_keys=True, default=str)
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def stored_search(
    spark: SparkSession,
    root: str,
    learner: str,
    candidates: list[dict[str, Any]],
    folds: Callable[[], list] | None = None,
    options: TrainingOptions = TrainingOptions(),
    spec: CleaningSpec = SHIPPED_CLEANING,
) -> SearchResult:
    """A search over the stored training split, kept below the work folder and reused.

    The key covers the learner, the candidates, the training options and the
    cleaning spec, so a stored result is only reused for the same search.
    ``folds`` supplies prepared folds to share between searches. A search that was
    stopped continues with the fits it has not finished.
    """
    base = work_path(spark, "searches", _slug(spark, root), f"{learner}-{_search_key(learner, candidates, options, spec)}")
    try:
        meta = read_json(spark, f"{base}/result")
        model = RiskModel.load(spark, f"{base}/model")
        return SearchResult(learner, meta["candidates"], [tuple(x) for x in meta["scores"]], meta["best"], model)
    except FileNotFoundError:
        pass
    train, _ = _parts(spark, root)
    result = search(train, learner, candidates, options=options, cleaning_spec=spec,
                    folds=folds() if folds is not None else None, scores_root=f"{base}/scores")
    result.best_model.save(spark, f"{base}/model")
    write_json(spark, {"candidates": result.candidates, "scores": result.scores, "best": result.best_index},
               f"{base}/result")
    return result


# ---------------------------------------------------------------- the stored training split


def build_training_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Wide applicant rows of the distinct training applicants with a stratified 80/20 split.

    Exact copies collapse before the history joins; the employment median is
    taken over all application rows, copies included, as the feature defines.
    """
    apps = read_table(spark, root, "application")
    distinct = distinct_applicants(spark, root, "application")
    history = [read_table(spark, root, n) for n in (
        "bureau", "bureau_balance", "previous_application", "credit_card_balance",
        "installments_payments", "pos_cash_balance")]
    wide = cf.applicant_features(distinct, *history, income_median=cf.employment_median(apps))
    return stratified_split(wide, LABEL, ID, 0.2, salt="split")


def stored_training_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The stored split dataset, built and written on first use."""
    path = dataset_path(spark, root)
    if not exists(spark, path):
        store_dataset(build_training_dataset(spark, root), path)
    return load_dataset(spark, path)


def prepare_training_data(spark: SparkSession, root: str) -> DataFrame:
    """Build (once) and return the stored training dataset with its 'train'/'validation' split."""
    return stored_training_dataset(spark, root)


def _parts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    data = stored_training_dataset(spark, root)
    return data.where(F.col("split") == "train").drop("split"), data.where(F.col("split") == "validation").drop("split")


# ---------------------------------------------------------------- data preparation views


def prepare_data(spark: SparkSession, root: str) -> DataFrame:
    """Training rows cleaned and encoded with encoders fitted on them; validation rows with the same.

    Target codes here are full-data codes (no cross-fitting): this is the
    matrix used for profiling and inspection.
    """
    train, validation = _parts(spark, root)
    cleaned, cleaning = clean(train, SHIPPED_CLEANING)
    encoder = fit_column_encoder(cleaned, SHIPPED_ENCODING, LABEL, keep=[ID, LABEL])
    out_train = encoder.transform(cleaned).withColumn("split", F.lit("train"))
    out_val = encoder.transform(cleaning.transform(validation)).withColumn("split", F.lit("validation"))
    return out_train.unionByName(out_val)


# ---------------------------------------------------------------- single models


def load_or_fit(spark: SparkSession, root: str, name: str, params: dict[str, Any] | None = None) -> RiskModel:
    """The stored model called ``name``, fitted on the training split and stored when absent."""
    path = model_path(spark, root, name)
    try:
        return RiskModel.load(spark, path)
    except FileNotFoundError:
        pass
    if name not in SETTINGS:
        raise ValueError(f"no model is stored as {name!r}, and it is none of {sorted(SETTINGS)}")
    train, _ = _parts(spark, root)
    model = fit_risk_model(train, name, params if params is not None else SETTINGS[name])
    model.save(spark, path)
    return RiskModel.load(spark, path)


def _validation_scores(spark: SparkSession, root: str, name: str) -> DataFrame:
    model = load_or_fit(spark, root, name)
    _, validation = _parts(spark, root)
    return model.score(validation).select(ID, F.col("probability").alias(LABEL))


def logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    """Validation default probabilities of L2 logistic regression (C = 0.1, balanced weights)."""
    return _validation_scores(spark, root, "logistic_regression")


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Validation default probabilities of a random forest with one setting of the forest grid."""
    return _validation_scores(spark, root, "random_forest")


def gradient_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Validation default probabilities of boosted trees with one setting of the boosting grid."""
    return _validation_scores(spark, root, "gradient_boosting")


def fit_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the composite model (clean, encode, resample, learner), store it, and score raw validation rows."""
    return _validation_scores(spark, root, "random_forest")


def dummy_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Random 0/1 default draws for new applicants at the undersampled training default rate."""
    train = distinct_applicants(spark, root, "application").select(ID, LABEL)
    prior = undersample(train, LABEL, ID, UNDERSAMPLE_RATIO).agg(F.avg(F.col(LABEL).cast("double"))).scalar()
    new = distinct_applicants(spark, root, "application_new").select(ID)
    return new.select(ID, (uniform("dummy:42", ID) < prior).cast("double").alias(LABEL))


# ---------------------------------------------------------------- searches


def grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold grid search of logistic regression over C: (C, fold, metric, value); refits the best."""
    candidates = grid_candidates(LOGISTIC_GRID)
    result = stored_search(spark, root, "logistic_regression", candidates)
    rows = [(float(candidates[ci]["C"]), fi, m, v) for ci, fi, m, v in result.scores]
    return spark.createDataFrame(rows, "C double, fold int, metric string, value double")


def random_search(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold random search of 35 forests from the forest grid; refits the best."""
    candidates = random_candidates(FOREST_GRID, FOREST_CANDIDATES, seed=42)
    return stored_search(spark, root, "random_forest", candidates).scores_frame(spark)


def _holdout_metrics(model: RiskModel, validation: DataFrame) -> dict[str, float]:
    scored = model.score(validation)
    row = M.all_metrics(scored, LABEL, "probability", THRESHOLD).first()
    return {m: row[m] for m in M.METRIC_NAMES}


def boosting_candidates_for(budget: int, seed: int = 42) -> list[dict[str, Any]]:
    """The recipe's boosting setting first, then distinct random draws from the grid up to ``budget``."""
    drawn = [c for c in random_candidates(BOOSTING_GRID, budget, seed) if c != BOOSTING_SETTING]
    return ([BOOSTING_SETTING] + drawn)[:max(1, budget)]


def train_and_select_model(
    spark: SparkSession, root: str, boosting_candidates: int = BOOSTING_CANDIDATES
) -> DataFrame:
    """Train and tune the four learners on the stored training split and store the best one.

    Folds are prepared once (only when a search is not stored yet) and shared
    by all searched learners. Output rows: (model, metric, value, source):
    cross-validated means of the best candidate for searched learners,
    validation scores for the dummy. The best non-baseline learner by Roc_auc
    is stored as ``best_model`` and under its name, and the ranking that names
    the best and the worst learner is stored as ``leaderboard``.
    """
    train, validation = _parts(spark, root)
    plans = {
        "logistic_regression": grid_candidates(LOGISTIC_GRID),
        "random_forest": random_candidates(FOREST_GRID, FOREST_CANDIDATES, seed=42),
        "gradient_boosting": boosting_candidates_for(boosting_candidates),
    }
    shared: list = []

    def folds() -> list:
        if not shared:
            shared.extend(prepare_folds(train, 5))
        return shared

    rows = []
    results = {}
    try:
        for learner, candidates in plans.items():
            results[learner] = stored_search(spark, root, learner, candidates, folds=folds)
            for m, v in results[learner].mean_scores().items():
                rows.append((learner, m, v, "cv"))
    finally:
        release_folds(shared)
    dummy = fit_risk_model(train, "dummy_classifier", {})
    for m, v in _holdout_metrics(dummy, validation).items():
        rows.append(("dummy_classifier", m, v, "holdout"))
    auc = {r[0]: r[2] for r in rows if r[1] == "Roc_auc"}
    best = max((n for n in results if n not in BASELINES), key=lambda n: (auc.get(n) or -1.0, n))
    for name, result in results.items():
        result.best_model.save(spark, model_path(spark, root, f"{name}_best"))
    results[best].best_model.save(spark, model_path(spark, root, "best_model"))
    results[best].best_model.save(spark, model_path(spark, root, best))
    selection = spark.createDataFrame(rows, "model string, metric string, value double, source string")
    # The ranking names the best and the worst learner by Roc_auc.
    model_ranking(spark, selection).write.mode("overwrite").parquet(model_path(spark, root, "leaderboard"))
    return selection


def model_ranking(spark: SparkSession, selection: DataFrame) -> DataFrame:
    """Leaderboard of a ``train_and_select_model`` result: rank by Roc_auc, best and worst flagged."""
    wide = selection.groupBy("model").pivot("metric", list(M.METRIC_NAMES)).agg(F.first("value"))
    return leaderboard(wide)


def evaluate_model(spark: SparkSession, root: str, name: str = "logistic_regression") -> DataFrame:
    """Train one named learner as the selection job does; report CV and validation metrics.

    For searched learners the confusion matrix, ROC and PR curves of the
    validation scores are stored next to the model as diagnostic tables, and
    for tree learners also the importance of their inputs by attribution.
    """
    train, validation = _parts(spark, root)
    plans = {
        "logistic_regression": grid_candidates(LOGISTIC_GRID),
        "random_forest": random_candidates(FOREST_GRID, FOREST_CANDIDATES, seed=42),
        "gradient_boosting": boosting_candidates_for(BOOSTING_CANDIDATES),
    }
    rows = []
    if name in plans:
        result = stored_search(spark, root, name, plans[name])
        model = result.best_model
        rows += [("cv", m, v) for m, v in result.mean_scores().items()]
    else:
        model = fit_risk_model(train, name, SETTINGS.get(name, {}))
    scored = model.score(validation).persist()
    row = M.all_metrics(scored, LABEL, "probability", THRESHOLD).first()
    rows += [("holdout", m, row[m]) for m in M.METRIC_NAMES]
    if name in plans:
        base = model_path(spark, root, f"{name}_evaluation")
        M.confusion_matrix(scored, LABEL, "probability", THRESHOLD).write.mode("overwrite").parquet(f"{base}/confusion")
        M.roc_curve(scored, LABEL, "probability").write.mode("overwrite").parquet(f"{base}/roc")
        M.pr_curve(scored, LABEL, "probability").write.mode("overwrite").parquet(f"{base}/pr")
        if name not in BASELINES:
            scratch = work_path(spark, "explain", _slug(spark, root), f"evaluation-{name}")
            values = X.shap_values(spark, scored, model.trees, ID, model.features, scratch)
            X.importance(values).write.mode("overwrite").parquet(f"{base}/importance")
        model.save(spark, f"{base}/model")
    scored.unpersist()
    return spark.createDataFrame(rows, "source string, metric string, value double")


# ---------------------------------------------------------------- experiments


def _sweep(
    train: DataFrame, variants: dict[Any, tuple[float, CleaningSpec]], parallelism: int = 16
) -> dict[Any, tuple[float, float]]:
    """Mean and population std of five held-out ROC AUCs of the boosted setting, per variant.

    Variants with the same cleaning share their encoded folds; then all (variant, fold) models are
    boosted together, sharing their Spark jobs, and write their held-out scores;
    one grouped metrics job scores them all.
    """
    keys = list(variants)
    specs = [variants[key][1] for key in keys]
    encoded = {i: prepare_folds(train, 5, spec, SHIPPED_ENCODING, ENCODED_ONLY)
               for i, spec in enumerate(specs) if specs.index(spec) == i}
    with ThreadPoolExecutor(max_workers=len(keys)) as pool:
        prepared = dict(enumerate(pool.map(
            lambda key, spec: resample_folds(encoded[specs.index(spec)], TrainingOptions(ratio=variants[key][0]), spec),
            keys, specs,
        )))
    spark = train.sparkSession
    scores_root = work_path(spark, "sweep-scores", uuid.uuid4().hex)

    def run(task: tuple[int, Fold], model: RiskModel) -> None:
        i, fold = task
        scored = model.score_encoded(fold.held_out).select(F.col(LABEL).cast("long").alias(LABEL), "probability")
        scored.write.mode("overwrite").parquet(f"{scores_root}/variant={i}/fold={fold.index}")

    try:
        tasks = [(i, fold) for i, folds in prepared.items() for fold in folds]
        models = fit_prepared_boosting([
            (fold.prepared, BOOSTING_SETTING, variants[keys[i]][1], TrainingOptions(ratio=variants[keys[i]][0]))
            for i, fold in tasks
        ])
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            list(pool.map(run, tasks, models))
    finally:
        for folds in (*prepared.values(), *encoded.values()):
            release_folds(folds)
    auc = M.roc_auc(spark.read.parquet(scores_root), LABEL, "probability", groups=["variant", "fold"]).collect()
    out = {}
    for i, key in enumerate(keys):
        values = [r["Roc_auc"] for r in auc if r["variant"] == i and r["Roc_auc"] is not None]
        mean = sum(values) / len(values)
        out[key] = (mean, (sum((a - mean) ** 2 for a in values) / len(values)) ** 0.5)
    return out


def undersampling_ratio_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated ROC AUC of one boosted setting at undersampling ratios 0.5 to 0.2."""
    train, _ = _parts(spark, root)
    ratios = (0.5, 0.45, 0.4, 0.3, 0.2)
    result = _sweep(train, {r: (r, SHIPPED_CLEANING) for r in ratios})
    rows = [(r, *result[r]) for r in ratios]
    return spark.createDataFrame(rows, "ratio double, Roc_auc_mean double, Roc_auc_std double")


def child_table_ablation(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated ROC AUC with all inputs and without instalment and point-of-sale features."""
    train, _ = _parts(spark, root)
    reduced = CleaningSpec(keep_features=[c for c in SHIPPED_CLEANING.keep_features if c not in INSTALLMENT_POS_COLUMNS])
    result = _sweep(train, {
        "all_tables": (UNDERSAMPLE_RATIO, SHIPPED_CLEANING),
        "without_installments_pos": (UNDERSAMPLE_RATIO, reduced),
    })
    rows = [(variant, *values) for variant, values in result.items()]
    return spark.createDataFrame(rows, "variant string, Roc_auc_mean double, Roc_auc_std double")


def compare_resampling(spark: SparkSession, root: str) -> DataFrame:
    """Mean and deviation of five held-out metrics of one boosted setting, per way to resample its training folds."""
    train, _ = _parts(spark, root)

    encoded = prepare_folds(train, 5, options=ENCODED_ONLY)

    def run(resampling: str) -> list[tuple[str, str, float, float]]:
        options = TrainingOptions(resample=resampling)
        folds = resample_folds(encoded, options)
        try:
            found = cross_validate(folds, "gradient_boosting", [BOOSTING_SETTING], options=options, parallelism=5)
        finally:
            release_folds(folds)
        values = {m: [v for _, _, name, v in found if name == m and v is not None] for m in M.METRIC_NAMES}
        return [(resampling, m, mean(v), pstdev(v)) for m, v in values.items()]

    with ThreadPoolExecutor(max_workers=len(RESAMPLING)) as pool:
        rows = [row for part in pool.map(run, RESAMPLING) for row in part]
    release_folds(encoded)
    return spark.createDataFrame(rows, "resampling string, metric string, mean double, std double")


# ---------------------------------------------------------------- batch scoring


def batch_score(
    spark: SparkSession, root: str, model_name: str, models_root: str, output: str | None = None
) -> DataFrame:
    """Score every application_new row with the stored model ``model_name``.

    Features are built from the raw tables for this batch (income median of
    the batch), cleaning statistics come from the batch, encoders are the
    model's. Repeated input rows give repeated output rows. Writes a headered
    CSV (SK_ID_CURR, TARGET) when ``output`` is given.
    """
    model = RiskModel.load(spark, f"{models_root}/{model_name}")
    wide = cf.load_applicant_features(spark, root, applicants="application_new")
    scores = model.score(wide, stats="batch").select(ID, "probability")
    if output is not None:
        write_scores_csv(scores, output, ID, LABEL)
    return scores.withColumnRenamed("probability", LABEL)


def batch_score_applicants(spark: SparkSession, root: str, model_name: str = "random_forest") -> DataFrame:
    """Score new applicants with a stored model and write CSV; FileNotFoundError when no such model is stored."""
    models_root = os.path.dirname(model_path(spark, root, model_name))
    output = work_path(spark, "scores", _slug(spark, root), model_name)
    batch_score(spark, root, model_name, models_root, output)
    return spark.read.option("header", True).schema(f"{ID} long, {LABEL} double").csv(output)
