"""Test nearest-neighbour search against brute force on layouts that a fixed grid handles poorly."""

import numpy as np
import pytest

from isotherm.operators.nearest import find_nearest_candidates
from isotherm.plans.spatial import queries
from tests.building import make_df, make_station, write_tables
from tests.comparing import assert_matches_sql


def make_point_layout(name: str) -> np.ndarray:
    rng = np.random.default_rng(0)

    def sample_points(latitude, longitude, stddev, count):
        points = rng.normal((latitude, longitude), stddev, (count, 2))
        return np.column_stack(
            [points[:, 0].clip(-90, 90), (points[:, 1] + 180) % 360 - 180]
        )

    layouts = {
        "poles and date line": [
            sample_points(89.5, 0, (1, 99), 200),
            sample_points(-20, 180, 0.5, 200),
        ],
        "nested crowds": [
            sample_points(40, -100, stddev, 120) for stddev in (30, 1, 1e-2, 1e-4, 1e-6)
        ],
        "a third at one spot": [
            sample_points(5, 5, 0, 150),
            sample_points(5, 5, 2, 300),
        ],
        "two distant islands": [
            sample_points(20, -157, 0.3, 150),
            sample_points(-20, 23, 0.3, 300),
        ],
        "a regular grid": [np.mgrid[-8:9, -8:9].reshape(2, -1).T * 11.25],
        "fewer sites than wanted": [np.array([[0.0, 0.0], [0.0, 180.0], [-90.0, 0.0]])],
    }
    return np.concatenate(layouts[name])


@pytest.mark.parametrize("query", [queries.nearest_sites, queries.infer_missing_states])
@pytest.mark.parametrize(
    "name",
    [
        "poles and date line",
        "nested crowds",
        "a third at one spot",
        "two distant islands",
        "a regular grid",
        "fewer sites than wanted",
    ],
)
def test_search_is_exact(spark, tmp_path, query, name):
    points = make_point_layout(name).tolist()
    stations = [
        make_station(
            str(index),
            "" if index < len(points) / 3 else f"S{index % 7}",
            position=point,
        )
        for index, point in enumerate(points)
    ]
    data_dir = write_tables(tmp_path, stations=stations)
    assert_matches_sql(query(spark, data_dir), query, data_dir)


def test_search_avoids_all_pairs_comparison_in_dense_cluster(spark):
    points = np.random.default_rng(0).normal((40, -100), 1e-6, (5_000, 2)).tolist()
    sites = make_df(
        spark,
        "stations",
        [make_station(str(n), position=point) for n, point in enumerate(points)],
    )
    assert find_nearest_candidates(sites, sites, 6, ["station_id"]).count() < 200 * len(
        points
    )
