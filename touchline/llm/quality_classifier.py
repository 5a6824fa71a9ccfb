"""A text quality classifier: a small calibrated network over pooled random-indexing vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from touchline.functions.columns import ColumnOrName
from touchline.llm.arrays import to_list_array
from touchline.llm.network import Network, fit_network
from touchline.llm.random_indexing import WordVectors
from touchline.llm.text import map_texts


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier network. The model size is independent of the corpus."""

    vectors: WordVectors
    network: Network

    def score(self, text_col: ColumnOrName) -> Column:
        """Return the probability that a whole text is high quality. Texts that are null or have
        no words score 0, since they have no content to keep."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            features = self.vectors.pool(texts)
            return pa.array(self.network.probabilities(features) * features.any(axis=1))

        return map_texts(text_col, predict_proba, "double")


def fit_quality(
    examples: DataFrame, vectors: WordVectors, seed: int = 0
) -> QualityModel:
    """Fit the network on the bounded sample returned by ``sample_labelled_examples``.

    Texts are pooled on the executors; only one short vector per example is collected to the driver.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            vectors.pool(texts).ravel(), vectors.n_features * np.arange(len(texts) + 1)
        )

    features_df = examples.select(
        "doc_id",
        "label",
        map_texts("text", extract_features, "array<float>").alias("x"),
    )
    table = features_df.toArrow().sort_by("doc_id")
    features = (
        table["x"].combine_chunks().flatten().to_numpy().reshape(-1, vectors.n_features)
    )
    return QualityModel(
        vectors, fit_network(features, table["label"].to_numpy(), seed=seed)
    )
