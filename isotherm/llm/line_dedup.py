"""Remove boilerplate lines repeated across a site's pages, using only built-in Spark functions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode_outer,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from isotherm.llm.frames import unpack_row, whole_text
from isotherm.llm.web_pages import extract_host
from isotherm.operators.partitioning import prepare_skew_join
from isotherm.sources.workspace import materialize

# 10% of a site's pages is the usual template threshold (Gibson, Punera and Tomkins, 2005).
MAX_SHARE = 0.1
MIN_PAGES = 3


def remove_boilerplate(
    pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Clean the ``text`` of rows with a ``url``, and add ``host, n_lines, n_dropped``.

    A line is boilerplate for a host if it appears on more than ``max_share`` of that host's pages
    and on at least ``min_pages``. Every occurrence is dropped, on that host only. Lines are
    compared by a 64-bit hash after trimming whitespace. Blank lines are kept, and line order is
    preserved.

    Every row counts as a page and is returned, including duplicates; no id is required. Null text
    is treated as empty and has no lines. Pages without a host are left unchanged.

    Counting lines shuffles only hashes, after partial aggregation in each task. The few joins
    that a large host can skew are eligible for Spark's skew join optimization.

    Processing time per page is linear in its line count. Empty input returns no rows. Other
    columns are preserved unless an added one has the same name.
    """
    text = nullif(whole_text(), lit(""))
    page_lines = pages.select(
        monotonically_increasing_id().alias("page"),
        struct("*").dropFields("text").alias("row"),
        extract_host(col("url")).alias("host"),
        coalesce(split(text, "\n"), array()).alias("lines"),
    )
    page_lines = materialize(page_lines, "page-lines")

    trimmed = transform("lines", lambda line: btrim(line, lit(" \t\r")))
    hashes = transform(trimmed, lambda line: when(line != "", xxhash64(line)))
    hashed_pages = page_lines.where(col("host").isNotNull()).select(
        "page", "host", hashes.alias("hashes")
    )
    boilerplate_by_page = (
        hashed_pages.select(
            "page", "host", posexplode_outer("hashes").alias("place", "line")
        )
        .join(
            _find_boilerplate_lines(hashed_pages, max_share, min_pages),
            ["host", "line"],
            "left_semi",
        )
        .groupBy("page")
        .agg(collect_list("place").alias("places"))
    )

    drop_positions = coalesce("places", array())
    keep_positions = array_except(
        transform("lines", lambda _, pos: pos), drop_positions
    )
    return unpack_row(
        page_lines.join(boilerplate_by_page, "page", "left"),
        "host",
        array_join(
            transform(keep_positions, lambda pos: get("lines", pos)), "\n"
        ).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size(drop_positions).cast("long").alias("n_dropped"),
    )


def _find_boilerplate_lines(
    hashed_pages: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Return ``host, line`` for the lines to drop."""
    host_page_counts = prepare_skew_join(
        hashed_pages.groupBy("host").agg(count("*").alias("host_pages"))
    )
    return prepare_skew_join(
        hashed_pages.select("host", explode(array_distinct("hashes")).alias("line"))
        .groupBy("host", "line")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min_pages)
        .join(host_page_counts, "host")
        .where(col("pages") / col("host_pages") > max_share)
        .select("host", "line")
    )
