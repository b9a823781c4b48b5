"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from isotherm.operators.cleaning import daily_temps
from isotherm.operators.states import compute_state_daily_means
from isotherm.plans.climate.state_variation import find_top_stations
from isotherm.plans.report.from_tables import state_month_report
from isotherm.sources.tables import read_table, read_tables
from tests.building import make_df, make_station


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_report_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(
        state_month_report(*read_tables(spark, sample_dir, "stations", "readings"))
    )
    assert "EqualTo(country,US)" in plan and "Not(EqualTo(temp,))" in plan
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "seq:bigint,station_id:string,obs_date:string,temp:string,obs_count:string",
        "station_id:string,country:string,state:string",
    ]


def test_report_partially_aggregates_last_readings_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        state_month_report(*read_tables(spark, sample_dir, "stations", "readings"))
    )
    assert re.search(r"Exchange hashpartitioning\(station_id.*\n.*partial_max_by", plan)
    assert "Python" not in plan


def test_each_measure_is_parsed_once(spark, sample_dir, plan_of):
    plan = plan_of(daily_temps(read_table(spark, sample_dir, "readings")))
    assert len(re.findall(r"cast\(temp#\d+ as double\)", plan)) == 1


def test_top_stations_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        find_top_stations(*read_tables(spark, sample_dir, "readings", "stations"))
    )
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)


def test_report_avoids_join_explosion_when_key_is_skewed_on_both_sides(spark):
    stations = spark.range(1_000_000).selectExpr(
        "'1' station_id", "'US' country", "'CA' state"
    )
    readings = spark.range(1_000_000).selectExpr(
        "id seq", "'1' station_id", "'20060101' obs_date", "'50' temp", "'4' obs_count"
    )
    assert state_month_report(stations, readings, dedup=False).collect() == [
        (1, "CA January", 50)
    ]


def test_uses_skew_join_when_stations_are_too_large_to_broadcast(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    readings = spark.range(200_000).selectExpr(
        "if(id % 10 > 0, 'hot', string(id % 1000)) AS station_id",
        "'20060101' AS obs_date",
        "string(id / 2000) AS temp",
        "'4' AS obs_count",
    )
    means = compute_state_daily_means(
        readings, make_df(spark, "stations", [make_station("hot"), make_station("0")])
    )
    means.collect()
    assert "skew=true" in plan_of(means)
