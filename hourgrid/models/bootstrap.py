"""Bootstrap confidence intervals for mean daily returns."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    pandas_udf,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from hourgrid.functions.time import utc_day
from hourgrid.operators.selection import drop_null_rows
from hourgrid.session import register_module_by_value

register_module_by_value(__name__)

_RESAMPLES_PER_BATCH = 500


def bootstrap_return_interval(
    hourly_df: DataFrame,
    return_col: str = "strat_return",
    confidence: float = 0.95,
    num_resamples: int = 4000,
) -> DataFrame:
    """Return each symbol's mean daily sum of ``return_col`` with a percentile bootstrap confidence interval.

    Symbols with fewer than two days are excluded. Results are deterministic: resampling is seeded by the symbol name
    and draws from the sorted daily returns.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    @pandas_udf("lower_limit DOUBLE, upper_limit DOUBLE")
    def compute_interval(samples: pd.Series, seeds: pd.Series) -> pd.DataFrame:
        limits = [
            np.quantile(
                _resampled_means(sample, seed, num_resamples),
                quantiles,
                method="inverted_cdf",
            )
            for sample, seed in zip(samples, seeds)
        ]
        return pd.DataFrame(limits, columns=["lower_limit", "upper_limit"])

    daily_df = (
        drop_null_rows(hourly_df, return_col)
        .groupBy("symbol", utc_day())
        .agg(F.sum(return_col).alias("daily_ret"))
    )
    symbol_stats = daily_df.groupBy("symbol").agg(
        count("*").alias("days"),
        avg("daily_ret").alias("mean_daily_ret"),
        sort_array(collect_list("daily_ret")).alias("sample"),
    )
    seed = shiftrightunsigned(xxhash64("symbol"), 1)
    intervals = symbol_stats.where("days >= 2").withColumn(
        "interval", compute_interval("sample", seed)
    )
    return intervals.select("symbol", "days", "mean_daily_ret", "interval.*")


def _resampled_means(sample: np.ndarray, seed: int, num_resamples: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    batch_sizes = [
        min(_RESAMPLES_PER_BATCH, num_resamples - start)
        for start in range(0, num_resamples, _RESAMPLES_PER_BATCH)
    ]
    return np.concatenate(
        [
            rng.choice(sample, (batch_size, len(sample))).mean(axis=1)
            for batch_size in batch_sizes
        ]
    )
