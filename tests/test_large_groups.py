"""Test that results stay exact for large groups, high-cardinality values and long graph chains."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array

from isotherm.operators.components import connected_components
from isotherm.operators.ordering import top_n_per_group
from isotherm.operators.quantiles import weighted_quantiles
from isotherm.plans.quality import queries
from tests.building import add_row_numbers, make_station, write_tables
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.mark.parametrize(
    "query", [queries.outlier_readings, queries.sigma_clipped_means]
)
def test_query_matches_sql_for_high_cardinality_temperatures(spark, tmp_path, query):
    rng = random.Random(0)
    group_specs = [
        (20_000, 5),
        (500, 0.001),
        *((10 + n % 7, 0.02 * n) for n in range(1, 200)),
    ]
    readings = add_row_numbers(
        (
            str(station_id),
            "0",
            "20060101",
            str(rng.gauss(50, stddev * rng.choice([1, 1, 1, 3]))),
            "4",
        )
        for station_id, (row_count, stddev) in enumerate(group_specs)
        for _ in range(row_count)
    )
    data_dir = write_tables(tmp_path, readings=readings, stations=[make_station("0")])
    assert_matches_sql(query(spark, data_dir), query, data_dir)


@pytest.mark.parametrize(
    ("midpoint", "expected"), [(False, (1.0, 1.01)), (True, (1.005, 4.505))]
)
def test_weighted_quantiles_between_adjacent_values(spark, midpoint, expected):
    counts = spark.sql(
        "FROM VALUES (1d, 1d), (1.01d, 1d), (8d, 2d) t(temp, weight) SELECT *, 0 g"
    )
    quantiles = weighted_quantiles(counts, ["g"], {"q1": 0.25, "q2": 0.5}, midpoint)
    assert tuple(quantiles.drop("g").first()) == pytest.approx(expected)


def test_top_n_above_window_group_limit_threshold(spark):
    df = spark.range(9_000).withColumn("group", col("id") < 8_500)
    top_rows = top_n_per_group(df, ["group"], [desc("id")], 1_200)
    assert sorted(row.id for row in top_rows.collect()) == list(range(7_300, 9_000))
    assert collect_sorted_rows(top_rows.groupBy("group").agg(F.max("position"))) == [
        (False, 500),
        (True, 1_200),
    ]


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = [f"c{number}" for number in random.Random(0).sample(range(300), 300)]
    spokes = [f"s{number}" for number in range(150)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", spoke) for spoke in spokes),
        ("x", "x"),
        ("y", "z"),
    ]
    labelled_nodes = connected_components(spark.createDataFrame(edges, ["a", "b"]))

    components = (
        labelled_nodes.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    expected = [chain, ["hub", *spokes], ["x"], ["y", "z"]]
    assert sorted(nodes for _, nodes in components) == sorted(map(sorted, expected))
