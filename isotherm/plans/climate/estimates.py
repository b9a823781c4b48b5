"""Approximate statistics from sketches and samples whose size is independent of archive size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from isotherm.functions.numbers import weighted_avg
from isotherm.operators.cleaning import filter_valid_readings, with_year_month
from isotherm.operators.ordering import top_n_per_group
from isotherm.operators.partitioning import prepare_skew_join
from isotherm.operators.states import state_readings
from isotherm.schema import DEFAULT_COUNTRY, SITE_KEY, STATE_MONTH_KEY
from isotherm.sources.workspace import materialize

_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# A HyperLogLog sketch of 2**14 buckets takes 16 kB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_temperature_quantiles(
    readings: DataFrame,
    stations: DataFrame,
    country: str = DEFAULT_COUNTRY,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentile of temperature per state and month."""
    quantiles = percentile_approx(
        "temp", list(_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        state_readings(readings, stations, country)
        .groupBy(*STATE_MONTH_KEY)
        .agg(
            count("*").alias("reading_rows"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def build_monthly_site_sketches(readings: DataFrame) -> DataFrame:
    """Aggregate each month into ``reading_rows`` and a mergeable HLL ``sketch`` of its sites."""
    return (
        with_year_month(filter_valid_readings(readings))
        .groupBy("year", "month")
        .agg(
            count("*").alias("reading_rows"),
            hll_sketch_agg(xxhash64(*SITE_KEY), _SKETCH_BITS).alias("sketch"),
        )
    )


def active_sites(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sites per month, per year and overall (``all``) from monthly sketches."""
    periods = array(
        format_string("%04d-%02d", "year", "month"),
        format_string("%04d", "year"),
        lit("all"),
    )
    # A sketch's estimate can depend on insertion order. A self-union makes it depend only on the
    # bucket values, so neither partitioning nor duplicates affect the result.
    merged = hll_union_agg("sketch")
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("reading_rows").alias("reading_rows"),
            hll_sketch_estimate(hll_union(merged, merged)).alias("sites"),
        )
    )


def draw_stratified_sample(
    readings: DataFrame,
    stations: DataFrame,
    country: str = DEFAULT_COUNTRY,
    size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Sample ``size`` readings per state and month, with the stratum size in ``reading_rows``.

    Readings are ranked by a hash of ``seed`` and ``seq``, so the sample does not depend on how
    the rows are stored or partitioned.
    """
    population = state_readings(readings, stations, country)
    stratum_sizes = population.groupBy(*STATE_MONTH_KEY).agg(
        count("*").alias("reading_rows")
    )
    hashed = population.withColumn("lot", xxhash64(lit(seed), "seq") / 2.0**64 + 0.5)
    # Only rows with low hash values can be selected, so filter before ranking (Meng, "Scalable
    # simple random sampling and stratified sampling", 2013). The probability that too few rows
    # pass this threshold is below 1e-21.
    is_candidate = col("lot") * col("reading_rows") <= size + 50 + math.sqrt(
        2500 + 100 * size
    )
    hashed = materialize(
        hashed.join(prepare_skew_join(stratum_sizes), STATE_MONTH_KEY).where(
            is_candidate
        ),
        "low-lots",
    )
    return top_n_per_group(hashed, STATE_MONTH_KEY, ["lot", "seq"], size).drop(
        "lot", "position"
    )


def estimate_means_from_sample(sample: DataFrame) -> DataFrame:
    """Estimate the weighted mean per state and month from a stratified sample."""
    return sample.groupBy(*STATE_MONTH_KEY, "reading_rows").agg(
        count("*").alias("sample_rows"),
        weighted_avg(col("temp"), col("obs_count")).alias("est_temp"),
    )
