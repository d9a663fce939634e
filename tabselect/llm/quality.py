"""Score text quality with gradient-boosted trees trained on text statistics."""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tabselect.llm.batches import rebatch_by_bytes, prepare_workers, normalized_text
from tabselect.llm.boosting import BoostingConfig, FlatTrees, fit_trees
from tabselect.llm.samples import sample_labelled_texts
from tabselect.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tabselect.sources import files
from tabselect.sources.scratch import scratch_scope


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``statistics`` struct column with the classifier's features. All are 0 for a null or empty text."""
    prepare_workers(docs.sparkSession)

    @arrow_udf(", ".join(f"{name} double" for name in STATISTIC_NAMES))
    def compute_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(batches):
            yield pa.StructArray.from_arrays(
                list(_build_feature_matrix(texts).T), STATISTIC_NAMES
            )

    return docs.withColumn("statistics", compute_features(normalized_text(text)))


@dataclass(frozen=True)
class QualityModel:
    """A gradient-boosted tree classifier whose features are ``STATISTIC_NAMES``, in that order."""

    trees: FlatTrees

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``quality``, the probability that the full text is high quality. Requires no shuffle.

        Null texts are scored as empty strings, and identical texts get the same score.
        """
        prepare_workers(docs.sparkSession)

        @arrow_udf("double")
        def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(self.trees.probability(_build_feature_matrix(texts)))
                for texts in rebatch_by_bytes(batches)
            )

        return docs.withColumn("quality", predict_quality(normalized_text(text)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        trees = {
            name: np.asarray(values).tolist()
            for name, values in asdict(self.trees).items()
        }
        files.write_json(spark, path, {"statistics": STATISTIC_NAMES, "trees": trees})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        saved_model = files.read_json(spark, path)
        if tuple(saved_model["statistics"]) != STATISTIC_NAMES:
            raise ValueError(f"the model in {path} was fitted on other statistics")
        return cls(
            FlatTrees(
                **{
                    name: np.array(values)
                    for name, values in saved_model["trees"].items()
                }
            )
        )


@scratch_scope()
def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    training_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> QualityModel:
    """Fit on at most ``training_rows`` labelled documents, collecting their statistics but no text to the driver.

    Null labels are ignored, and duplicate ids count once. If there are no labels, every text scores 0.5.
    """
    sample = with_statistics(
        sample_labelled_texts(docs, labels, label, key, text, training_rows)
    )
    table = sample.select("id", "label", "statistics.*").toArrow().sort_by("id")
    features = np.column_stack([table[name].to_numpy() for name in STATISTIC_NAMES])
    return QualityModel(fit_trees(features, table["label"].to_numpy(), config))
