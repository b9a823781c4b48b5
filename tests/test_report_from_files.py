"""Tests for the report built from raw files, using synthetic and deliberately malformed lines."""

import pytest
from pyspark.errors import PySparkException

from isotherm.plans.report import from_files
from isotherm.plans.report.from_files import run_report, run_report_with_quarantine
from tests.building import read_report_lines, write_lines
from tests.comparing import collect_sorted_rows

STATION = "1,0,N,US,CA"
READING = "1 00000 20060101 50.0 4"


def run(spark, base_dir, stations, readings, job=run_report, **options):
    reading_path = write_lines(base_dir / "readings.txt", readings)
    station_path = write_lines(base_dir / "stations.csv", stations)
    job(spark, [reading_path], station_path, str(base_dir / "out"), **options)
    return read_report_lines(base_dir / "out" / "report")


def test_builds_report_from_multiple_yearly_files(spark, tmp_path):
    header = "STN    WBAN  DATE      TEMP COUNT"
    lines_by_file = {
        "2006.txt": [
            header,
            "100001 00001 20060105  10.0 24",
            "100003 00003 20060410  61.5  8 extra",
            "100005 00005 20060105  30.0 24",
        ],
        "2007.txt": [
            header,
            "100002 00002 20070120  60.0  8",
            header,
            "100006 00006 20070120  70.0 24",
        ],
        "2008.txt": [
            "100004 00004 20081231 -20.0 24",
            "100004 00004 20080215  -4.5 12",
        ],
        "2009.txt": [
            "100001 00001 20090110  40.0 24",
            "100099 00099 20090110  55.0 24",
        ],
    }
    stations = [
        '"USAF","WBAN","NAME","COUNTRY","STATE"',
        '"100001","00001","ALPHA","US","CA"',
        '"100002","00002","BRAVO","US","CA"',
        '"100003","00003","CHARLIE","US","CA"',
        '"100004","00004","DELTA","US","AK"',
        '"100005","00005","ECHO","CA","BC"',
        '"100006","00006","FOXTROT","US",""',
        '"100007","00007","GOLF","US","TX"',
    ]
    paths = [
        write_lines(tmp_path / name, lines) for name, lines in lines_by_file.items()
    ]
    run_report(
        spark, paths, write_lines(tmp_path / "s.csv", stations), str(tmp_path / "out")
    )
    assert read_report_lines(tmp_path / "out" / "report") == [
        "AK February\t-4.5",
        "CA January\t45.0",
        "CA April\t61.5",
    ]


def make_case(case_id, report, stations=(STATION,), readings=(READING,), rejected=0):
    return pytest.param(stations, readings, report, rejected, id=case_id)


@pytest.mark.parametrize(
    ("stations", "readings", "report", "rejected"),
    [
        make_case(
            "a station listed twice weighs double",
            ["CA January\t20.0"],
            [STATION, "1,9,N,US,CA", "2,0,N,US,CA"],
            ["1 0 20060101 10.0 1", "2 0 20060101 40.0 1"],
        ),
        make_case(
            "rows follow the byte order of state:month",
            ["A1 January\t50.0", "A January\t50.0"],
            ["1,0,N,US,A", "1,0,N,US,A1"],
        ),
        make_case(
            "wban is no key",
            ["CA February\t70.0"],
            readings=[READING, "1 9 20060201 70.0 4"],
        ),
        make_case(
            "a bad last reading hides a good one",
            [],
            [STATION],
            [READING, "1 0 200602 x 4"],
            1,
        ),
        make_case(
            "a reject per listing", [], [STATION, STATION], ["1 0 200602 5 x"], 2
        ),
        make_case(
            "overwritten defects",
            ["CA January\t50.0"],
            readings=["1 0 20061301 x 4", READING],
        ),
        make_case("unmatched defects", [], readings=["2 0 20061301 x 4"]),
        make_case(
            "a bad month on a rejected reading",
            [],
            readings=["1 0 20061301 x 4"],
            rejected=1,
        ),
        make_case("zero weight", ["CA January\t0.0"], readings=["1 0 20060101 -5.0 0"]),
        make_case(
            "cancelling weights",
            ["CA January\t12.0"],
            [STATION, "2,0,N,US,CA"],
            ["1 0 20060101 10.0 2", "2 0 20060101 4.0 -2"],
        ),
        make_case(
            "a quoted comma shifts the country", [], ['"1","0","N, X","US","CA"']
        ),
        make_case("header marker in a name", [], ["1,0,USAF BASE,US,CA"]),
        make_case("header marker in a reading", [], readings=[f"{READING} STN"]),
        make_case("short and blank station lines", [], ["1,0,N,US", "", "1,0,N,US,"]),
        make_case(
            "a tab cuts the line",
            ["CA January\t50.0"],
            ["1,0,N\tX,US,NV", f"{STATION}\tjunk"],
        ),
        make_case("no trimming or case folding", [], ["1,0,N, US,CA", "1,0,N,us,CA"]),
        make_case("leading zeros matter", [], ["01,0,N,US,CA"]),
        make_case(
            "no range check", ["CA January\t9999.9"], readings=["1 0 20060101 9999.9 4"]
        ),
        make_case(
            "scientific output",
            ["CA January\t1.0E7"],
            readings=["1 0 20060101 10000000 0.5"],
        ),
        make_case(
            "NaN propagates", ["CA January\tNaN"], readings=["1 0 20060101 NaN 4"]
        ),
        make_case("inf is no number", [], readings=["1 0 20060101 inf 4"], rejected=1),
        make_case(
            "the date is not validated",
            ["CA March\t50.0"],
            readings=["1 0 abcd03 50.0 4"],
        ),
        make_case(
            "Windows line ends",
            ["CA January\t50.0"],
            [f"{STATION}\r"],
            [f"{READING}\r"],
        ),
    ],
)
def test_report_rules_and_rejected_counts(
    spark, tmp_path, stations, readings, report, rejected
):
    assert run(spark, tmp_path, stations, readings) == report
    assert spark.read.parquet(str(tmp_path / "out" / "rejected")).count() == rejected


@pytest.mark.parametrize(
    ("stations", "readings", "message"),
    [
        ([STATION], ["", READING], "too_few_fields"),
        ([STATION], ["2 00000 20060101 50.0 "], "too_few_fields"),
        ([], ["2 00000"], "too_few_fields"),
        ([STATION], ["1 00000 20061 50.0 4", READING], "short_date"),
        ([STATION], [f" {READING}"], "short_date"),
        ([STATION], ["1 00000 20061301 50.0 4"], "month '13'"),
    ],
)
def test_malformed_input_fails_without_partial_output(
    spark, tmp_path, stations, readings, message
):
    with pytest.raises(PySparkException, match=message):
        run(spark, tmp_path, stations, readings)
    assert not list(tmp_path.glob("*/"))


def test_filters_by_country_parameter(spark, tmp_path):
    report = run(spark, tmp_path, [STATION, "1,0,N,XA,S1"], [READING], country="XA")
    assert report == ["S1 January\t50.0"]


def test_missing_input_file_raises(spark, tmp_path):
    paths = [write_lines(tmp_path / "2006.txt", [READING]), str(tmp_path / "2007.txt")]
    with pytest.raises(PySparkException, match="2007.txt"):
        run_report(
            spark, paths, write_lines(tmp_path / "s", [STATION]), str(tmp_path / "out")
        )
    assert not list(tmp_path.glob("*/"))


@pytest.mark.parametrize("job", [run_report, run_report_with_quarantine])
def test_existing_output_raises_and_is_preserved(spark, tmp_path, job):
    write_lines(tmp_path / "out" / "notes.txt", ["keep me"])
    with pytest.raises(FileExistsError):
        run(spark, tmp_path, [STATION], [READING], job)
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["notes.txt"]


def test_quarantines_malformed_lines_unchanged(spark, tmp_path):
    stations = [STATION, "2,0,N,US,CA", "2,0,N,US,NV", "3,0,N,US,CA"]
    bad_records = [
        ("", "too_few_fields"),
        ("", "too_few_fields"),
        ("1 0 2006 70 4", "short_date"),
        ("2\t0 20060101  x 4 ", "bad_number"),
        ("3 0 20061301 50 4", "bad_month"),
    ]
    readings = [
        READING,
        "2 0 20060101 10 4",
        "9 0 20060101 x 4",
        *(line for line, _ in bad_records),
    ]
    report = run(spark, tmp_path, stations, readings, run_report_with_quarantine)
    assert report == ["CA January\t50.0"]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert collect_sorted_rows(quarantine_df) == [
        ("readings.txt", *record) for record in bad_records
    ]


def test_quarantine_job_is_idempotent_after_interruption(spark, tmp_path, monkeypatch):
    reading_path = write_lines(tmp_path / "2010.txt", [READING, "cut"])
    job_args = (
        spark,
        [reading_path],
        write_lines(tmp_path / "s", [STATION]),
        str(tmp_path / "out"),
    )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(from_files.files, "write_new_text", raise_interrupt)
        run_report_with_quarantine(*job_args)
    run_report_with_quarantine(*job_args)
    run_report_with_quarantine(*job_args)

    assert [path.name for path in tmp_path.glob("*/")] == ["out"]
    assert read_report_lines(tmp_path / "out" / "report") == ["CA January\t50.0"]
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == 1

    write_lines(tmp_path / "2010.txt", [READING])
    with pytest.raises(FileExistsError):
        run_report_with_quarantine(*job_args)
