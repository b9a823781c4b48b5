"""Detect defects and duplicates in the raw readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by, xxhash64

from isotherm.operators.cleaning import DEFECTS, with_defect_reason
from isotherm.schema import MEASURES, SITE_KEY
from isotherm.sources.workspace import materialize


def build_quality_profile(readings: DataFrame) -> DataFrame:
    """Count each station's readings by first defect. Readings with none count as ``usable``."""
    reason = col("reason")
    return (
        with_defect_reason(readings)
        .groupBy("station_id")
        .agg(
            count("*").alias("reading_rows"),
            *(count_if(reason == defect).alias(defect) for defect in DEFECTS),
            count_if(reason.isNull()).alias("usable"),
        )
    )


def repeated_days(readings: DataFrame) -> DataFrame:
    """Find duplicate site-days (``copies > 1``). ``variants > 1`` indicates a revised reading."""
    site_date_key = [*SITE_KEY, "obs_date"]
    # Most site-days are unique, so shuffle only the key hashes to find candidate duplicates.
    # Hash collisions are harmless because the exact count below removes false positives.
    hashed = readings.withColumn("day_hash", xxhash64(*site_date_key))
    duplicate_hashes = (
        hashed.groupBy("day_hash").count().where("count > 1").select("day_hash")
    )
    candidates = hashed.join(
        materialize(duplicate_hashes, "repeated-days"), "day_hash", "semi"
    )
    variants = candidates.groupBy(*site_date_key, *MEASURES).agg(
        count("*").alias("copies"),
        F.min("seq").alias("first"),
        F.max("seq").alias("last"),
    )
    return (
        variants.groupBy(*site_date_key)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            F.min("first").alias("first_seq"),
            F.max("last").alias("last_seq"),
            min_by("temp", "first").alias("first_temp"),
            max_by("temp", "last").alias("last_temp"),
        )
        .where(col("copies") > 1)
    )
