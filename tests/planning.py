"""Helpers for inspecting a job's physical plans, including those of intermediate results."""

import io
import itertools
import re
from collections.abc import Callable
from contextlib import redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from isotherm.session import session_setting


def get_plan_text(df: DataFrame) -> str:
    """Return the ``explain`` output with untruncated paths."""
    full_paths = session_setting(
        df.sparkSession, "spark.sql.maxMetadataStringLength", "1000"
    )
    with full_paths, redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def capture_job_plans(
    spark: SparkSession, query: Callable[..., DataFrame], data_dir: str
) -> str:
    """Return the physical plans of every DataFrame a query writes and of its result."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def write_spy(df: DataFrame):
        plans.append(get_plan_text(df))
        return original_write(df)

    with patch.object(df_class, "write", property(write_spy)):
        plans.append(get_plan_text(query(spark, data_dir)))
    return "\n".join(plans)


def extract_scan_stages(plans: str) -> str:
    """Return the operators between each scan of the readings and its first shuffle or join."""
    lines = plans.splitlines()[::-1]
    scan_indices = [i for i, line in enumerate(lines) if "/readings.parquet" in line]
    assert scan_indices
    stage_boundary = re.compile("Exchange|Join|Physical Plan")
    stages = (
        itertools.takewhile(lambda line: not stage_boundary.search(line), lines[i:])
        for i in scan_indices
    )
    return "\n".join(itertools.chain(*stages))
