"""Update feature scores incrementally, keeping the batch operators' aggregates in Spark's state store."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabselect.functions.columns import name_at
from tabselect.operators.chi_square import chi_square_statistics, value_counts
from tabselect.operators.moments import class_moments, moment_scores
from tabselect.operators.roles import LabelledTable
from tabselect.operators.selection import select_fisher
from tabselect.sources.results import publish
from tabselect.streaming import runtime

FISHER_SCHEMA = "feature string, fisher_score double, feature_rank int"
CHI_SQUARE_SCHEMA = "feature string, categories bigint, statistic double, dof bigint"


def track_fisher_scores(
    stream: LabelledTable, output: str, interval: str | None = None
) -> StreamingQuery:
    """Publish the cumulative Fisher ranking as CSV after each micro-batch. The state holds two rows per feature."""

    def publish_ranking(moments: DataFrame) -> None:
        ranking = select_fisher(moment_scores(moments), len(stream.numbers))
        report = ranking.select("feature", "fisher_score", "feature_rank")
        publish(report, runtime.result_folder(output), ["feature_rank"])

    with runtime.limit_state_partitions(stream.spark):
        return runtime.start(
            runtime.publish_writer(class_moments(stream), "complete", publish_ranking),
            output,
            interval,
        )


def track_chi_square(
    stream: LabelledTable, output: str, interval: str | None = None
) -> StreamingQuery:
    """Publish each categorical feature's chi-square statistic as CSV after each micro-batch.

    The state holds one row per category.
    """
    categorical = stream.categorical()

    def publish_statistics(counts: DataFrame) -> None:
        feature = name_at(categorical.features).alias("feature")
        statistics = chi_square_statistics(counts).select(
            feature, "categories", "statistic", "dof"
        )
        publish(statistics, runtime.result_folder(output), ["feature"])

    writer = runtime.publish_writer(
        value_counts(categorical), "complete", publish_statistics
    )
    with runtime.use_large_state_store(stream.spark):
        return runtime.start(writer, output, interval)
