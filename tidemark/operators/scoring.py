"""Learn a 0/1 outcome from account attributes and score held-out rows.

Training and scoring run as Spark ML stages: per-column statistics for
imputation, a category index for coded columns and a logistic regression
fitted by distributed L-BFGS, so the data never leaves the executors.
Missing numeric values are imputed with the training median and flagged by
an indicator feature, so every row gets a score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import col_of
from tidemark.functions.hashing import keyed_hex_digit
from tidemark.functions.numeric import is_finite


def keyed_test_rows(key: Column, salt: str = "split:", test_digits: str = "01") -> Column:
    """True for held-out rows: the first hex digit of MD5(salt + key) is in ``test_digits``.

    All rows of one key fall on the same side of the split.
    """
    return keyed_hex_digit(key, salt).isin(list(test_digits))


def _prepared(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    extra = [col_of(c).cast("double").alias(f"_num_{c}") for c in numeric]
    extra += [col_of(c).isNull().cast("double").alias(f"_missing_{c}") for c in numeric]
    extra += [_category_text(col_of(c)).alias(f"_cat_{c}") for c in categorical]
    return df.select("*", *extra)


def _category_text(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit("missing"))


def fit_outcome_model(
    train: DataFrame,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    *,
    max_iter: int = 30,
    reg_param: float = 0.0,
    tol: float = 1e-4,
) -> PipelineModel:
    """Fit imputation, encoding and a logistic regression on ``train``."""
    stages = [
        Imputer(
            strategy="median",
            inputCols=[f"_num_{c}" for c in numeric],
            outputCols=[f"_imp_{c}" for c in numeric],
        )
    ]
    for c in categorical:
        stages.append(StringIndexer(inputCol=f"_cat_{c}", outputCol=f"_idx_{c}", handleInvalid="keep"))
    if categorical:
        stages.append(
            OneHotEncoder(
                inputCols=[f"_idx_{c}" for c in categorical],
                outputCols=[f"_vec_{c}" for c in categorical],
                handleInvalid="keep",
            )
        )
    features = (
        [f"_imp_{c}" for c in numeric]
        + [f"_missing_{c}" for c in numeric]
        + [f"_vec_{c}" for c in categorical]
    )
    stages.append(VectorAssembler(inputCols=features, outputCol="_features"))
    stages.append(
        LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            probabilityCol="_probability",
            rawPredictionCol="_raw",
            predictionCol="_prediction",
            maxIter=max_iter,
            regParam=reg_param,
            tol=tol,
        )
    )
    prepared = _prepared(train, numeric, categorical).withColumn(
        "_label", col_of(label).cast("double")
    )
    return Pipeline(stages=stages).fit(prepared)


def score_rows(
    model: PipelineModel,
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    keep: Sequence[str],
    score_name: str = "score",
) -> DataFrame:
    """``keep`` columns plus the model's probability of outcome 1."""
    scored = model.transform(_prepared(df, numeric, categorical))
    return scored.select(
        *[col_of(c) for c in keep],
        vector_to_array(F.col("_probability")).getItem(1).alias(score_name),
    )


#: Stands for a missing attribute in a forest, below all real values.
ABSENT = -1e6


def _attributes(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    filled = [F.when(is_finite(col_of(c)), col_of(c)).otherwise(ABSENT).alias(f"_num_{c}") for c in attributes]
    assembler = VectorAssembler(inputCols=[f"_num_{c}" for c in attributes], outputCol="_features")
    return assembler.transform(df.select("*", *filled)).select(*map(col_of, df.columns), "_features")


def fit_value_model(
    train: DataFrame, label: str, attributes: Sequence[str], *, trees: int = 20, depth: int = 10, seed: int = 7
) -> RandomForestRegressionModel:
    """Fit a random forest that estimates ``label`` from number columns.

    Every tree learns from half of the rows.  The memory for a pass lets the nodes
    of a whole level of the trees share it.
    """
    forest = RandomForestRegressor(
        featuresCol="_features",
        labelCol=label,
        numTrees=trees,
        maxDepth=depth,
        subsamplingRate=0.5,
        minInstancesPerNode=3,
        maxMemoryInMB=512,
        seed=seed,
    )
    return forest.fit(_attributes(train, attributes))


def estimate_values(
    model: RandomForestRegressionModel, df: DataFrame, attributes: Sequence[str], name: str
) -> DataFrame:
    """``df`` with the model's estimate as column ``name``."""
    return model.setPredictionCol(name).transform(_attributes(df, attributes)).drop("_features")
