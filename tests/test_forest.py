"""Tests for partitioning of random forest training data."""

from pyspark.ml import Pipeline
from pyspark.sql.functions import spark_partition_id

from touchline.models.forest import fit_forest


def test_large_input_split_is_repartitioned_before_training(spark, monkeypatch):
    def get_partition_sizes(_, df):
        return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]

    monkeypatch.setattr(Pipeline, "fit", get_partition_sizes)
    train_df = spark.range(0, 1_200_000, 1, 1).selectExpr("2.5D AS avgh", "'H' AS ftr")
    partition_sizes = fit_forest(train_df, ["avgh"])
    assert sum(partition_sizes) == 1_200_000
    assert max(partition_sizes) <= 500_000
