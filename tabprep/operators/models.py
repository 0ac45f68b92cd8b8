"""Model comparison on MLlib: one shared preprocessing fit on the training
part, several estimators, and held-out metrics per model.

The split is a seeded hash of the key (70/30).  Preprocessing - median fill
of numeric features, indexing and one-hot encoding of text features,
assembly and standard scaling - is fitted once on train and applied to both
parts, which are persisted for the model fits and released afterwards.
Models are fitted concurrently (each fit is a chain of small Spark jobs).  A
model that fails is reported as a row with its error and NULL metrics.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.columns import qcol, value
from tabprep.functions.split import TRAIN_TEST_70_30, split_label

#: Rows that one task of a fit reads.  Stored files hold many more, as they are packed far tighter than features.
TASK_ROWS = 250_000


def _parallel(tasks, workers: int):
    """Run independent fits as concurrent Spark jobs from a few driver threads;
    each fit is a chain of small jobs, so running them side by side keeps
    every executor core busy."""
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        return list(pool.map(lambda f: f(), tasks))


def _preprocess(train: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> Pipeline:
    present = train.agg(*[F.count(F.col(f"n_{c}")).alias(f"c{i}") for i, c in enumerate(numeric)]).first() if numeric else {}
    num = [c for i, c in enumerate(numeric) if present[f"c{i}"] > 0]
    stages = []
    if num:
        stages.append(Imputer(inputCols=[f"n_{c}" for c in num], outputCols=[f"i_{c}" for c in num], strategy="median"))
    for c in text:
        stages.append(StringIndexer(inputCol=f"t_{c}", outputCol=f"x_{c}", handleInvalid="keep"))
    if text:
        stages.append(OneHotEncoder(inputCols=[f"x_{c}" for c in text], outputCols=[f"o_{c}" for c in text],
                                    handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"i_{c}" for c in num] + [f"o_{c}" for c in text], outputCol="raw",
                                  handleInvalid="keep"))
    stages.append(StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True))
    return Pipeline(stages=stages), len(num)


def _in_small_tasks(df: DataFrame) -> DataFrame:
    """``df`` dealt by its ``key`` to tasks of about ``TASK_ROWS`` rows, or as it is if one would do."""
    tasks = -(-df.count() // TASK_ROWS)
    # Sampling goes by position, so rows are put in order for a repeatable fit.
    return df.repartition(tasks, "key").sortWithinPartitions("key") if tasks > 1 else df


def _prepared(df: DataFrame, key: str, numeric, text, label: str, label_type: str, seed: int):
    base = df.select(
        qcol(key).alias("key"), split_label(key, seed, TRAIN_TEST_70_30).alias("part"),
        value(df, label).cast(label_type).alias("label"),
        *[value(df, c).alias(f"n_{c}") for c in numeric],
        *[F.coalesce(qcol(c).cast("string"), F.lit("__missing")).alias(f"t_{c}") for c in text],
    ).where(F.col("label").isNotNull())
    train = base.where(F.col("part") == "train")
    pipe, n_num = _preprocess(train, list(numeric), list(text))
    model = pipe.fit(train)
    data = model.transform(_in_small_tasks(base)).select("part", "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    return data, n_num


def regressor_leaderboard(df: DataFrame, key: str, features: Sequence[str], target: str, seed: int = 42,
                          workers: int = 4) -> DataFrame:
    """Test-set r2, adjusted r2 and rmse per regression model, best adjusted r2 first."""
    data, _ = _prepared(df, key, features, [], target, "double", seed)
    try:
        train = data.where(F.col("part") == "train")
        test = data.where(F.col("part") == "test")
        n_features = len(features)
        models = {
            "linear_regression": LinearRegression(regParam=0.0, solver="normal"),
            "ridge": LinearRegression(regParam=0.1, elasticNetParam=0.0),
            "lasso": LinearRegression(regParam=0.1, elasticNetParam=1.0),
            "elastic_net": LinearRegression(regParam=0.1, elasticNetParam=0.5),
            "glm_gaussian": GeneralizedLinearRegression(family="gaussian", link="identity"),
            "decision_tree": DecisionTreeRegressor(maxDepth=6, seed=seed),
            "random_forest": RandomForestRegressor(numTrees=30, maxDepth=8, seed=seed),
            "gbt": GBTRegressor(maxIter=20, maxDepth=4, seed=seed),
        }
        def evaluate(name, est):
            try:
                pred = est.fit(train).transform(test)
                m = pred.agg(F.count(F.lit(1)).alias("n"),
                             F.sum(F.pow(F.col("label") - F.col("prediction"), 2)).alias("sse"),
                             F.var_pop("label").alias("v")).first()
                n = m["n"]
                sst = m["v"] * n if m["v"] is not None else None
                r2 = 1.0 - m["sse"] / sst if sst else None
                adj = 1.0 - (1.0 - r2) * (n - 1) / (n - n_features - 1) if r2 is not None and n - n_features - 1 > 0 else None
                rmse = (m["sse"] / n) ** 0.5 if n else None
                return (name, r2, adj, rmse, int(n), n_features, None)
            except Exception as e:
                return (name, None, None, None, None, n_features, f"{type(e).__name__}: {e}")

        rows = _parallel([lambda n=n, e=e: evaluate(n, e) for n, e in models.items()], workers)
    finally:
        data.unpersist()
    schema = T.StructType([
        T.StructField("model", T.StringType()), T.StructField("r2", T.DoubleType()),
        T.StructField("adjusted_r2", T.DoubleType()), T.StructField("rmse", T.DoubleType()),
        T.StructField("n_test", T.LongType()), T.StructField("n_features", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ])
    out = df.sparkSession.createDataFrame(rows, schema)
    return out.orderBy(F.desc_nulls_last("adjusted_r2"), "model")


def classifier_leaderboard(df: DataFrame, key: str, numeric: Sequence[str], text: Sequence[str], label: str,
                           seed: int = 42, workers: int = 4) -> DataFrame:
    """Test-set accuracy, balanced accuracy, ROC AUC and F1 (class 1) per
    binary classifier, best balanced accuracy first."""
    data, _ = _prepared(df, key, numeric, text, label, "double", seed)
    try:
        train = data.where(F.col("part") == "train")
        test = data.where(F.col("part") == "test")
        models = {
            "logistic_regression": LogisticRegression(maxIter=100),
            "linear_svc": LinearSVC(maxIter=100),
            "naive_bayes": NaiveBayes(modelType="gaussian"),
            "decision_tree": DecisionTreeClassifier(maxDepth=6, seed=seed),
            "random_forest": RandomForestClassifier(numTrees=30, maxDepth=8, seed=seed),
            "gbt": GBTClassifier(maxIter=20, maxDepth=4, seed=seed),
        }
        auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC")
        def evaluate(name, est):
            try:
                pred = est.fit(train).transform(test).persist(StorageLevel.MEMORY_AND_DISK)
                y, p = F.col("label"), F.col("prediction")
                m = pred.agg(F.count(F.lit(1)).alias("n"),
                             F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 0)).alias("tn"),
                             F.count_if((y == 0) & (p == 1)).alias("fp"), F.count_if((y == 1) & (p == 0)).alias("fn")).first()
                n, tp, tn, fp, fn = m["n"], m["tp"], m["tn"], m["fp"], m["fn"]
                acc = (tp + tn) / n if n else None
                rec1 = tp / (tp + fn) if tp + fn else None
                rec0 = tn / (tn + fp) if tn + fp else None
                recalls = [r for r in (rec0, rec1) if r is not None]
                bal = sum(recalls) / len(recalls) if recalls else None
                f1 = 2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else 0.0
                roc = auc.evaluate(pred)
                pred.unpersist()
                return (name, acc, bal, float(roc), f1, int(n), None)
            except Exception as e:
                return (name, None, None, None, None, None, f"{type(e).__name__}: {e}")

        rows = _parallel([lambda n=n, e=e: evaluate(n, e) for n, e in models.items()], workers)
    finally:
        data.unpersist()
    schema = T.StructType([
        T.StructField("model", T.StringType()), T.StructField("accuracy", T.DoubleType()),
        T.StructField("balanced_accuracy", T.DoubleType()), T.StructField("roc_auc", T.DoubleType()),
        T.StructField("f1", T.DoubleType()), T.StructField("n_test", T.LongType()), T.StructField("error", T.StringType()),
    ])
    return df.sparkSession.createDataFrame(rows, schema).orderBy(F.desc_nulls_last("balanced_accuracy"), "model")
