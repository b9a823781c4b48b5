"""Query tests with hand-computed results: ties, gaps, year boundaries, nulls and thresholds."""

import itertools
import math
from datetime import date

import pytest

from isotherm.catalog import discover_queries
from tests.building import (
    make_daily_readings,
    add_row_numbers,
    make_station,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

NAN, INF = math.nan, math.inf
SITE = ("1", "0")
ONE_STATE = [make_station(station_id) for station_id in "12345"] + [make_station("1")]


def make_reading(station_id, obs_date, temp, count=1, wban="0"):
    return (
        station_id,
        wban,
        str(obs_date),
        None if temp is None else str(temp),
        str(count),
    )


def update(effective_date, operation, station_id="1", state=None):
    return effective_date, operation, *make_station(station_id, state)


def jan(day, year=2006):
    return date(year, 1, day)


@pytest.fixture
def check(spark, tmp_path):
    data_dirs = (tmp_path / str(index) for index in itertools.count())

    def check_query(
        query_name,
        expected,
        readings=(),
        stations=ONE_STATE,
        updates=(),
        where="true",
        **tables,
    ):
        tables |= {
            "readings": add_row_numbers(readings),
            "station_updates": add_row_numbers(updates),
        }
        data_dir = write_tables(next(data_dirs), stations=stations, **tables)
        assert_same_rows(
            collect_sorted_rows(
                discover_queries()[query_name](spark, data_dir).where(where)
            ),
            expected,
            1e-6,
        )

    return check_query


class TestAudits:
    def test_station_line_outcomes(self, check):
        outcomes = {
            "1,0,USAF BASE,US,CA": "header",
            "1,0,N,US,,": "short",
            "1,0,N,us,CA": "foreign",
            '1,0,N,US,""': "no_state",
            "01,0,N,US,CA": "no_reading",
            "2,0,N,US,CA": "bad_number",
            "1,0,N,US,CA\tUSAF": "used",
        }
        lines = ["1 0 200601 5 4", "2 0 200601 5 4", "2 0 200601 x 4"]
        check(
            "station_line_outcomes",
            [("s", *row) for row in enumerate(outcomes.values())],
            station_lines=[("s", *row) for row in enumerate(outcomes)],
            reading_lines=[("2006.txt", *row) for row in enumerate(lines)],
        )

    def test_station_quote_audit(self, check):
        lines = [
            '1,0,"A, B",US,CA',
            '2,0,"A\tB",US,CA',
            '3,0,"A""B",US,CA',
            '4,0,A"B,C,US,CA',
        ]
        expected = [
            ("s", 0, "1", "US", "CA", " B", "US"),
            ("s", 1, "2", "US", "CA", None, None),
        ]
        check(
            "station_quote_audit",
            expected,
            station_lines=[("s", *row) for row in enumerate(lines)],
        )

    def test_reports_unmatched_duplicate_and_mistyped_station_ids(self, check):
        stations = [
            make_station("1", "NV"),
            make_station("1", "CA", "7"),
            make_station("1", "CA", "7"),
        ]
        stations += [make_station("2", ""), make_station("003")]
        readings = [
            make_reading(station_id, "", None) for station_id in ("1", "1", "2", "03")
        ]
        coverage = [("1", 2, 3, 3, "matched"), ("2", 1, 1, 0, "ineligible")]
        coverage += [("003", 0, 1, 1, "silent"), ("03", 1, 0, 0, "unlisted")]
        check("station_match_coverage", coverage, readings, stations)
        check("duplicate_station_ids", [("1", 3, 2, "CA,NV", 4)], readings, stations)
        check("mistyped_station_ids", [("03", 1, 1, "003", False)], readings, stations)

    def test_reports_bias_and_staleness_when_last_reading_is_out_of_order(self, check):
        readings = [make_reading("1", 20070102, 10), make_reading("1", 20070102, 10)]
        readings += [
            make_reading("1", 20061231, 20, 3),
            make_reading("1", 20061230, 40),
        ]
        readings += [make_reading("1", 20080101, None)]
        bias = [("CA", 1, 2, 10.0, 0, None, None), ("CA", 12, 2, 25.0, 1, 40.0, 15.0)]
        check("last_versus_all_readings", bias, readings)
        check(
            "stale_last_readings",
            [("1", 4, date(2006, 12, 30), jan(2, 2007), 3, 3)],
            readings,
        )

    def test_leave_one_out_means_handle_non_finite_values(self, check):
        temps = {1: ["NaN", 10, 20], 2: ["-Infinity", 4], 3: [10, 20, 60], 4: [7]}
        readings = [
            make_reading(f"{month}/{temp}", f"20060{month}01", temp)
            for month in temps
            for temp in temps[month]
        ]
        expected = [
            ("CA", 1, 3, NAN, NAN, 15.0, NAN),
            ("CA", 2, 2, -INF, NAN, -INF, 4.0),
            ("CA", 3, 3, 30.0, math.sqrt(700 / 3), 15.0, 40.0),
            ("CA", 4, 1, 7.0, None, None, None),
        ]
        check(
            "report_stability",
            expected,
            readings,
            [make_station(row[0]) for row in readings],
        )


class TestQuality:
    def test_classifies_readings_by_first_matching_rule(self, check):
        values = [
            ("x", None, "x"),
            ("x", "nan", 1),
            ("x", "NaN", 0),
            (20060101, 150.1, 1),
        ]
        values += [("x", 5, 0), (20070229, 5, 1), (20080229, -150, 0.5)]
        readings = [make_reading("1", *row) for row in values]
        check("reading_quality_profile", [("1", 7, 1, 1, 2, 1, 1, 1)], readings)

    def test_conflict_detection_compares_raw_strings(self, check):
        readings = [
            make_reading("1", "any", temp) for temp in (None, "5.0", "", None, "+5.0")
        ]
        check(
            "conflicting_readings", [(*SITE, "any", 5, 4, 1, 5, None, "+5.0")], readings
        )

    def test_detects_and_interpolates_gaps_across_year_boundary(self, check):
        gap = [None] * 8
        readings = make_daily_readings(
            "1", date(2005, 12, 30), [10, None, 9999.9, 40, *gap, 0, *gap, 0]
        )
        coverage = (date(2005, 12, 30), jan(20), 4, 4 / 22)
        check("site_completeness", [(*SITE, *coverage, 3, 8, jan(3))], readings)
        interpolated = [(*SITE, date(2005, 12, 31), 20.0, 2), (*SITE, jan(1), 30.0, 2)]
        check("fill_missing_days", interpolated, readings)

    def test_stuck_sensor_run_spans_year_boundary_but_ends_at_missing_day(self, check):
        readings = make_daily_readings(
            "1", date(2005, 12, 30), [5, "+5.0", 5, 5, None, 5, 5, 5, 6]
        )
        check(
            "stuck_sensor_runs",
            [(*SITE, date(2005, 12, 30), jan(2), 4, 5.0)],
            readings * 2,
        )

    def test_outliers_must_exceed_six_median_absolute_deviations(self, check):
        readings = make_daily_readings(
            "1", jan(1), [44, 49, 49, 49, 49, 51, 51, 51, 51, 56.01]
        )
        readings += make_daily_readings(
            "2", jan(1), [50] * 9 + [99]
        ) + make_daily_readings("3", jan(1), [49, 51] * 4 + [99])
        check("outlier_readings", [(10, "1", 1, 56.01, 50.0, 1.0)], readings)

    def test_sigma_clipping_removes_outliers_of_any_magnitude(self, check):
        outliers = {1: [1e200], 2: [1.7e308, -1.7e308, 9999.9]}
        readings = [
            make_reading("1", f"20060{m}01", t, 24)
            for m in outliers
            for t in range(100)
        ]
        readings += [
            make_reading("2", f"20060{m}01", t, 24)
            for m in outliers
            for t in outliers[m]
        ]
        readings += [make_reading("1", 20060301, 1e300, count) for count in (3, 7, 0.1)]
        expected = [("CA", 1, 100, 1, 1, 49.5), ("CA", 2, 100, 3, 2, 49.5)]
        expected += [("CA", 3, 3, 0, 0, 1e300)]
        check("sigma_clipped_means", expected, readings)

    def test_detects_full_extent_of_short_and_long_celsius_runs(self, check):
        readings = make_daily_readings("spike", jan(1), [20] * 9 + [65] + [20] * 9)
        readings += make_daily_readings("brief", jan(1), [68] * 9 + [20] * 2 + [68] * 9)
        readings += make_daily_readings("open", jan(1), [68] * 9 + [20, None, 20, 20])
        expected = [("open", "0", jan(10), jan(13), 3, 20.0, 68.0)]
        end_dates = {
            3: jan(12),
            21: jan(30),
            45: date(2006, 2, 23),
            90: date(2006, 4, 9),
        }
        for days, end_date in end_dates.items():
            baseline = [66, 70, 68] * 3
            readings += make_daily_readings(
                str(days), jan(1), baseline + [18, 22, 20] * (days // 3) + baseline
            )
            expected.append((str(days), "0", jan(10), end_date, days, 20.0, 68.0))
        check("celsius_stretches", expected, readings)

    def test_detects_level_shift_relative_to_peer_site(self, check):
        readings = make_daily_readings(
            "1", jan(1), [50] * 73 + [55] * 292
        ) + make_daily_readings("2", jan(1), [40] * 365)
        shift_date = date(2006, 3, 15)
        score = 25 * 73 * 292 / 365
        expected = [
            ("CA", *SITE, shift_date, 5.0, score),
            ("CA", "2", "0", shift_date, -5.0, score),
        ]
        check("site_level_shifts", expected, readings)


class TestClimate:
    WINTER = [
        make_reading("1", 20061231, 30, 3),
        make_reading("2", 20061231, 70),
        make_reading("1", 20070101, 40),
        make_reading("2", 20070301, 70),
        make_reading("3", 20071231, 70),
    ]

    def test_extreme_months_break_ties_by_earliest_month(self, check):
        readings = [
            make_reading("1", f"20060{month}01", month % 2) for month in range(1, 5)
        ]
        stations = [make_station("1", "B"), make_station("1", "A")]
        expected = [("A", 4, 1, 1.0, 2, 0.0, 1.0, 1), ("B", 4, 1, 1.0, 2, 0.0, 1.0, 2)]
        check("state_extreme_months", expected, readings, stations)

    def test_state_month_anomalies(self, check):
        expected = [
            ("CA", 2006, 12, 2, 40.0, 46.0, -6.0, None),
            ("CA", 2007, 1, 1, 40.0, 40.0, 0.0, None),
            ("CA", 2007, 3, 1, 70.0, 70.0, 0.0, None),
            ("CA", 2007, 12, 1, 70.0, 46.0, 24.0, 30.0),
        ]
        check("state_month_anomalies", expected, self.WINTER)

    def test_december_is_assigned_to_winter_of_next_year(self, check):
        expected = [("CA", 2007, 40.0, 70.0, None, None, 45.0)]
        expected += [("CA", 2008, 70.0, None, None, None, 70.0)]
        check("state_season_table", expected, self.WINTER)

    def test_cumulative_degree_days_reset_each_year(self, check):
        expected = [
            ("CA", 2006, 12, 1, 25.0, 0.0, 25.0, 0.0),
            ("CA", 2007, 1, 1, 25.0, 0.0, 25.0, 0.0),
            ("CA", 2007, 3, 1, 0.0, 5.0, 25.0, 5.0),
            ("CA", 2007, 12, 1, 0.0, 5.0, 25.0, 10.0),
        ]
        check("state_degree_days", expected, self.WINTER)

    def test_record_temperatures_break_ties_by_earliest_year(self, check):
        december_readings = [row for row in self.WINTER if row[2].endswith("1231")][
            ::-1
        ]
        expected = [("CA", 12, 31, 70.0, "2", 2006, 30.0, "1", 2006)]
        check("state_record_temperatures", expected, december_readings)

    def test_rollup_distinguishes_empty_state_from_subtotal(self, check):
        stations = [make_station("1", None), make_station("1", ""), make_station("2")]
        groups = [("", 1, 3.0, 30.0), ("CA", 1, 1.0, 70.0)]
        expected = [
            (0, None, None, None, 2, 4.0, 40.0),
            (1, "US", None, None, 2, 4.0, 40.0),
        ]
        for state, *metrics in groups:
            expected += [
                (2, "US", state, None, *metrics),
                (3, "US", state, 12, *metrics),
            ]
        check("temperature_rollup", expected, self.WINTER[:2], stations)

    def test_quartiles_at_exact_cumulative_weight_boundaries(self, check):
        readings = [
            make_reading("1", 20060101, *row) for row in [(10, 1), (20, 2), (30, 1)]
        ]
        expected = [("CA", 1, 20.0, math.sqrt(50), 10.0, 10.0, 20.0, 20.0, 30.0)]
        check("state_month_distribution", expected, readings)

    def test_top_stations_break_ties_by_id(self, check):
        temps = {"4": 5.0, "3": 9.0, "2": 5.0, "1": 5.0}
        expected = [
            ("CA", 1, category, rank, station_id, temps[station_id])
            for category, station_ids in (("warmest", "312"), ("coldest", "124"))
            for rank, station_id in enumerate(station_ids, 1)
        ]
        check(
            "top_stations_per_state",
            expected,
            [make_reading(s, 20060101, temps[s]) for s in temps],
        )

    def test_normals_weight_qualifying_years_equally(self, check):
        readings = make_daily_readings("1", jan(1), [10] * 20) + make_daily_readings(
            "1", jan(1, 2007), [20] * 31
        )
        readings += make_daily_readings("1", jan(1, 2008), [90] * 19) * 2
        check("station_monthly_normals", [("1", 1, 2, 15.0, 10.0, 20.0)], readings)

    def test_rolling_means_use_calendar_day_windows(self, check):
        temps = {20051231: 10, 20060106: 20, 20060107: 60, 20060130: 10}
        expected = [
            ("1", date(2005, 12, 31), 10.0, 10.0, 1),
            ("1", jan(6), 15.0, 15.0, 2),
            ("1", jan(7), 40.0, 30.0, 3),
            ("1", jan(30), 10.0, 30.0, 3),
        ]
        check(
            "rolling_station_means",
            expected,
            [make_reading("1", *row) for row in temps.items()],
        )

    def test_heat_spell_requires_temperatures_strictly_above_threshold(self, check):
        temps = [81, 85, 81, 80, 81, 81, None, 81] + [80] * 358
        readings = make_daily_readings(
            "1", date(2005, 12, 31), temps
        ) + make_daily_readings("2", jan(1), temps[:-1])
        check(
            "heat_spells",
            [(*SITE, date(2005, 12, 31), jan(2), 3, 85.0, 80.0)],
            readings,
        )

    def test_frost_free_season_splits_spring_and_autumn_frosts_at_july_first(
        self, check
    ):
        readings = make_daily_readings(
            "1", jan(1), [20] * 177 + [32, 32.1, 40, 40] + [32] * 119
        )
        readings += make_daily_readings("2", jan(1), [40] * 300) + make_daily_readings(
            "3", jan(1), [20] * 299
        )
        expected = [(*SITE, 2006, 300, date(2006, 6, 27), date(2006, 7, 1), 3)]
        check(
            "frost_free_season",
            [*expected, ("2", "0", 2006, 300, None, None, None)],
            readings,
        )


class TestStationList:
    UPDATES = [
        update(jan(20), "upsert", state="NV"),
        update(jan(5), "upsert", state="OR"),
        update(jan(5), "upsert", state="NV"),
        update(jan(8), "upsert", state="NV"),
        update(jan(10), "delete"),
        update(jan(25), "move", state="WA"),
        update(jan(1), "delete", "2"),
    ]

    def test_applies_latest_update_by_effective_date(self, check):
        expected = [
            (*make_station("1", "NV"), 1),
            *((*make_station(station_id), None) for station_id in "345"),
        ]
        check("apply_station_updates", expected, updates=self.UPDATES)

    def test_upsert_after_delete_starts_new_validity_period(self, check):
        expected = [
            (*SITE, jan(5), jan(10), "US", "NV"),
            (*SITE, jan(20), None, "US", "NV"),
        ]
        check("station_history", expected, updates=self.UPDATES)

    def test_readings_join_to_state_as_of_observation_date(self, check):
        readings = [
            make_reading("1", 20060100 + day, day) for day in (4, 5, 9, 10, 19, 22)
        ]
        expected = [("CA", 1, 1, 4.0), ("NV", 1, 3, 12.0)]
        check("state_month_means_as_of", expected, readings, updates=self.UPDATES)

    def test_restates_report_after_station_updates(self, check):
        readings = [make_reading("1", 20060101, 10), make_reading("2", 20060101, 40)]
        expected = [("CA", 1, 3, 0, 20.0, None), ("NV", 1, 0, 1, None, 10.0)]
        check(
            "restate_report_after_station_updates",
            expected,
            readings,
            updates=self.UPDATES,
        )

    def test_placeholder_ids_do_not_link_sites(self, check):
        connected = [("1", "a"), ("2", "a"), ("2", "b"), ("999999", "b")]
        isolated = [("999999", "1"), ("3", "99999"), ("4", "99999")]
        expected = [(*site, "1", "a", 4) for site in connected] + [
            (*site, *site, 1) for site in isolated
        ]
        stations = [
            make_station(station_id, wban=wban)
            for station_id, wban in connected + isolated
        ]
        check("site_identity_groups", expected, stations=stations)


class TestMaps:
    # One degree of great-circle arc is 111,195 m.
    EQUATOR = [
        make_station(station_id, state, position=(0.0, longitude))
        for station_id, state, longitude in [
            ("1", "", 179.5),
            ("2", "B", -179.75),
            ("3", "A", 178.75),
        ]
    ]

    def test_nearest_state_breaks_ties_by_name_across_antimeridian(self, check):
        check(
            "infer_missing_states", [(*SITE, "A", "3", 83_396)], stations=self.EQUATOR
        )

    def test_neighbour_check_flags_differences_over_twenty_degrees(self, check):
        readings = make_daily_readings(
            "1", jan(1), [70, 70.1, 99]
        ) + make_daily_readings("2", jan(1), [49] * 3)
        readings += make_daily_readings("3", jan(1), [51] * 2)
        check(
            "neighbour_check", [(*SITE, jan(2), 70.1, 2, 50.0)], readings, self.EQUATOR
        )

    def test_grid_cell_with_multiple_sites_counts_once(self, check):
        stations = [*self.EQUATOR[:2], make_station("3", position=(0.9, 179.0))]
        readings = [
            make_reading(station_id, 20060101, temp)
            for station_id, temp in zip("123", (10, 50, 30))
        ]
        check(
            "gridded_monthly_means", [(2006, 1, 3, 2, 30.0, 35.0)], readings, stations
        )

    def test_temperature_map_uses_inverse_squared_distance_weighting(self, check):
        readings = [make_reading("1", 20060101, 10), make_reading("2", 20060101, 60)]
        expected = [
            (0, 179, jan(1), 2, 55.597, 10 + 50 / (1 + (138_994 / 55_597) ** 2)),
            (0, -180, jan(1), 2, 27.799, 10 + 50 / (1 + (27_799 / 55_597) ** 2)),
            (0, -179, jan(1), 1, 83.396, 60.0),
        ]
        check(
            "daily_temperature_map",
            expected,
            readings,
            self.EQUATOR,
            where="latitude = 0",
        )

    def test_unselected_site_does_not_exclude_neighbours_from_reference_network(
        self, check
    ):
        readings = (
            make_daily_readings("3", jan(1), [5] * 3)
            + make_daily_readings("1", jan(1), [5] * 2) * 2
        )
        expected = [
            ("3", "0", 3, True, "3", "0", 0.0),
            (*SITE, 2, False, "3", "0", 83.396),
            ("2", "0", 1, True, "2", "0", 0.0),
        ]
        check(
            "reference_network",
            expected,
            readings + make_daily_readings("2", jan(1), [5]),
            self.EQUATOR,
        )

    def test_regional_temperature_event_spans_antimeridian(self, check):
        readings = make_daily_readings(
            "1", jan(1), [81, 81] + [50] * 29
        ) + make_daily_readings("2", jan(1), [50, 50, 112])
        readings += make_daily_readings("2", jan(4), [50] * 28)
        readings += [
            row
            for station_id in "12"
            for row in make_daily_readings(station_id, jan(1, 2007), [50] * 31)
        ]
        expected = [("warm", jan(1), 0, 89, jan(3), 2, 3, 61.0)]
        check("regional_temperature_events", expected, readings, self.EQUATOR)
