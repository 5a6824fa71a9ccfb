"""A random forest as the non-linear challenger to the logistic model."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from touchline import settings
from touchline.functions.probabilities import predict_label
from touchline.models.preprocessing import label_index
from touchline.operators.layout import require_columns, require_non_empty
from touchline.schema import CLASSES, PROBABILITY_COLUMNS

# Sentinel below any real odds, form or rest value, so that a tree can split off missing values.
_MISSING = -1


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str],
    n_trees: int = 16,
    max_depth: int = 6,
    min_leaf_rows: int = 40,
    seed: int = 42,
    rows_per_task: int = 500_000,
) -> PipelineModel:
    """Fit a random forest. Large leaves keep the predicted probabilities away from 0 and 1.

    MLlib caches the rows at many times their stored size and scans them once per tree level, so
    large inputs are repartitioned to at most about ``rows_per_task`` rows per task.
    """
    require_columns(train_df, [*features, "ftr"], "the training rows")
    require_non_empty(
        train_df, "there are no training rows: no labelled match precedes the test set"
    )
    imputation_sql = ", ".join(
        f"if(abs({name}) < double('inf'), {name}, {_MISSING}) AS _filled_{name}"
        for name in features
    )
    classifier = RandomForestClassifier(
        featuresCol="_features",
        labelCol="_label",
        probabilityCol="_probabilities",
        predictionCol="",
        rawPredictionCol="",
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_rows,
        seed=seed,
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {imputation_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"_filled_{name}" for name in features], outputCol="_features"
        ),
        classifier,
    ]
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(CLASSES)}}
    label = label_index().cast("double").alias("_label", metadata=label_metadata)
    labelled_df = train_df.select(*features, label)
    if (n_rows := labelled_df.count()) > rows_per_task:
        n_tasks = settings.n_tasks(train_df.sparkSession, n_rows, rows_per_task)
        labelled_df = labelled_df.repartition(n_tasks, monotonically_increasing_id())
    return Pipeline(stages=stages).fit(labelled_df)


def predict_with_forest(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the class probabilities and the predicted class."""
    probabilities = vector_to_array(col("_probabilities"))
    probability_cols = (
        probabilities[index].alias(name)
        for index, name in enumerate(PROBABILITY_COLUMNS)
    )
    scored_df = model.transform(df).select(*df.columns, *probability_cols)
    return scored_df.withColumn("pred_ftr", predict_label())
