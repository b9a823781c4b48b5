"""Builders for small test tables and files. All data is synthetic."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from isotherm.schema import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an input table from tuples, filling missing trailing values with null."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in TABLE_SCHEMAS[table_name].items()
        ]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, table_name: str, rows) -> DataFrame:
    """Build an input table as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(output_dir: Path, **rows) -> str:
    """Write all input tables to a directory as Parquet; unspecified tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def write_lines(path: Path, lines) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_report_lines(report_dir: Path) -> list[str]:
    """Return the lines of the single part file in a report directory."""
    [part_file] = report_dir.glob("part-*")
    return part_file.read_text(encoding="utf-8").splitlines()


def make_station(
    station_id,
    state="CA",
    wban="0",
    country="US",
    position=(None, None),
    elevation=None,
):
    """Build a row for the ``stations`` table."""
    return (
        station_id,
        wban,
        f"STATION {station_id}",
        country,
        state,
        *position,
        elevation,
    )


def make_daily_readings(
    station_id: str, start_date: date, temps, wban: str = "0"
) -> list[tuple]:
    """Build consecutive daily readings for a site, without ``seq``; a None temp skips that day."""
    return [
        (station_id, wban, f"{start_date + timedelta(offset):%Y%m%d}", str(temp), "24")
        for offset, temp in enumerate(temps)
        if temp is not None
    ]


def add_row_numbers(rows) -> list[tuple]:
    """Prepend a 1-based row number to each row."""
    return [(row_number, *row) for row_number, row in enumerate(rows, 1)]
