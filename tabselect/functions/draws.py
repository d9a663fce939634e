"""Deterministic random sampling based on hashes of row keys.

Spark's ``rand``, ``sample`` and ``randomSplit`` depend on partitioning and row order. A hash does not,
so task retries, reruns and clusters of different sizes all sample exactly the same rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    concat_ws,
    conv,
    expr,
    lit,
    md5,
    sequence,
    shiftrightunsigned,
    size,
    substring,
    transform,
    xxhash64,
)

from tabselect.functions.columns import literal
from tabselect.functions.distributions import poisson_cdf

DEFAULT_SEED = 42


def portable_uniform(key: Column, salt: str, seed: int) -> Column:
    """Sample from [0, 1) reproducibly across engines, using the first 32 bits of the MD5 of ``salt:seed:key``."""
    digest = md5(concat_ws(":", lit(f"{salt}:{seed}"), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)


def uniform(*keys: Column) -> Column:
    """Sample from [0, 1) with full double precision, using a fast hash of the keys."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def sample_poisson_sum(
    key: Column, start_index: Column, num_draws: Column, mean: float
) -> Column:
    """Return the sum of ``num_draws`` (at least 1) independent Poisson draws, indexed from ``start_index``."""
    cdf = expr(f"array({', '.join(map(literal, poisson_cdf(mean)))})")
    draws = transform(
        sequence(start_index, start_index + num_draws - 1),
        lambda index: uniform(key, index),
    )
    return aggregate(
        draws, lit(0), lambda acc, draw: acc + size(F.filter(cdf, lambda p: p <= draw))
    )


def sample_binomial(key: Column, num_trials: Column, probability: float) -> Column:
    """Return the number of successes in ``num_trials`` independent Bernoulli trials."""
    trials = array_repeat(key, num_trials.cast("int"))
    return size(
        F.filter(trials, lambda trial, index: uniform(trial, index) < probability)
    )
