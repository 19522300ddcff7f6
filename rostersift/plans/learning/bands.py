"""Fit salary bands to the observed salary distribution."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, least, lit, log, when

from rostersift.functions.numbers import Band, assign_band
from rostersift.operators.quantiles import nearest_rank_percentiles
from rostersift.plans.cleaning.fields import SALARY_BANDS
from rostersift.sources.constants import constant_rows

BAND_SCHEMA = "salary_band string, low decimal(10,2), high decimal(10,2), centre double, employees bigint"
# Each logarithmic bin spans less than 0.6%, even over the full range of decimal(10,2).
MAX_HISTOGRAM_BINS = 4096


def fit_salary_bands(employees: DataFrame) -> DataFrame:
    """Cluster positive salaries into three k-means bands after winsorizing at the 1st and 99th percentiles.

    Spark aggregates the salaries into a histogram whose size is bounded by `MAX_HISTOGRAM_BINS`. The two
    optimal split points are found exactly on that histogram, without iterating over the data. Returns an
    empty DataFrame if there are fewer than three distinct salaries.
    """
    salary = col("salary")
    salaried = employees.where(salary > 0)
    empty_result = constant_rows(employees.sparkSession, [], BAND_SCHEMA)
    bounds = nearest_rank_percentiles(
        salaried, [], "salary", {"low": 1, "high": 99}
    ).first()
    if bounds is None or bounds.low == bounds.high:
        return empty_result

    winsorized = salaried.select(
        least(greatest(salary, lit(bounds.low)), lit(bounds.high)).alias("salary")
    )
    interior_bin = floor(
        log(salary / float(bounds.low))
        / math.log(bounds.high / bounds.low)
        * MAX_HISTOGRAM_BINS
    )
    # The lower and upper bounds get their own bins, so three distinct salaries always fill three bins.
    bin_index = (
        when(salary == bounds.low, -1)
        .when(salary == bounds.high, MAX_HISTOGRAM_BINS + 1)
        .otherwise(interior_bin)
    )
    histogram = sorted(
        winsorized.groupBy(bin_index)
        .agg(F.max(salary), count("*"), F.sum(salary))
        .collect()
    )
    if len(histogram) < len(SALARY_BANDS):
        return empty_result

    _, bin_maxima, counts, totals = zip(*histogram, strict=True)
    limits = [
        bin_maxima[index]
        for index in _find_optimal_splits(
            np.array(counts, float), np.array(totals, float)
        )
    ]
    fitted_bands = [
        Band(band.label, limit, True)
        for band, limit in zip(SALARY_BANDS, [*limits, None], strict=True)
    ]
    return _summarize_bands(winsorized, fitted_bands)


def _find_optimal_splits(counts: np.ndarray, totals: np.ndarray) -> tuple[int, int]:
    """Return the last bin indices of the first two bands in the three-way split that minimizes squared error."""
    cum_counts = np.cumsum(counts)
    cum_sums = np.cumsum(totals - counts * totals.sum() / counts.sum())

    def find_best_second_split(first: int) -> tuple[float, int, int]:
        candidates = slice(first + 1, -1)
        explained_ss = (cum_sums[candidates] - cum_sums[first]) ** 2 / (
            cum_counts[candidates] - cum_counts[first]
        )
        explained_ss += cum_sums[first] ** 2 / cum_counts[first] + (
            cum_sums[-1] - cum_sums[candidates]
        ) ** 2 / (cum_counts[-1] - cum_counts[candidates])
        return explained_ss.max(), first, first + 1 + int(explained_ss.argmax())

    return max(map(find_best_second_split, range(len(counts) - 2)))[1:]


def _summarize_bands(salaries: DataFrame, bands: Sequence[Band]) -> DataFrame:
    return salaries.groupBy(assign_band(col("salary"), bands).alias("salary_band")).agg(
        F.min("salary").alias("low"),
        F.max("salary").alias("high"),
        (F.sum("salary").cast("double") / count("*")).alias("centre"),
        count("*").alias("employees"),
    )
