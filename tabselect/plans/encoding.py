"""Jobs that fit an encoder once and apply it to new data."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabselect.operators.encoding import Codebook, Encoder
from tabselect.operators.roles import LabelledTable
from tabselect.sources import files
from tabselect.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


@scratch_scope()
def store_encoder(
    table: LabelledTable, output: str, features: Sequence[str] | None = None
) -> Encoder:
    """Fit an encoder on ``features`` (default: all), save it to a new directory and return the reloaded encoder."""
    files.require_absent(table.spark, output)
    Encoder.fit(table, features).save(output)
    return Encoder.load(table.spark, output)


def encode_strictly(codebook: Codebook, df: DataFrame, output: str) -> DataFrame:
    """Write the encoded rows to a new Parquet table only if every value is in the codebook.

    Returns all null and unseen values with their frequencies, so a single run reports everything that needs fixing.
    """
    files.require_absent(df.sparkSession, output)
    unseen_df = materialize(codebook.unseen_values(df))
    if unseen_df.isEmpty():
        codebook.encode(df, "error").write.parquet(output)
    else:
        log.warning("some values have no code, so nothing is written to %s", output)
    return unseen_df
