"""Input table schemas and column groups shared across jobs."""

from pyspark.sql import DataFrame

DEFAULT_COUNTRY = "US"

# Stations are keyed by station_id. A site is one instrument location; a station can have several.
SITE_KEY = ["station_id", "wban"]
NEIGHBOUR_KEY = ["neighbour_id", "neighbour_wban"]
SITE_DAY_KEY = [*SITE_KEY, "obs_day"]
STATE_MONTH_KEY = ["state", "month"]

# Sort key for feed messages: the greatest is the latest, regardless of arrival order.
FEED_ORDER = ["received_at", "message_id"]

# A temperature must exceed a threshold by this margin, to guard against floating-point error.
TEMP_TOLERANCE = 1e-6

# A reading holds a daily mean temperature and the number of observations it was computed from.
MEASURES = ["temp", "obs_count"]
READING_FIELDS = [*SITE_KEY, "obs_date", *MEASURES]

_READING_SCHEMA = dict.fromkeys(READING_FIELDS, "string")
_LINE_SCHEMA = {"file_name": "string", "line_no": "bigint", "line": "string"}
_STATION_SCHEMA = {
    "station_id": "string",
    "wban": "string",
    "station_name": "string",
    "country": "string",
    "state": "string",
    "latitude": "double",
    "longitude": "double",
    "elevation": "double",
}

TABLE_SCHEMAS = {
    "readings": {"seq": "bigint", **_READING_SCHEMA},
    "stations": _STATION_SCHEMA,
    "reading_lines": _LINE_SCHEMA,
    "station_lines": _LINE_SCHEMA,
    "reading_feed": {
        "message_id": "bigint",
        "received_at": "timestamp",
        **_READING_SCHEMA,
    },
    "station_updates": {
        "update_id": "bigint",
        "effective_date": "date",
        "change_kind": "string",
        **_STATION_SCHEMA,
    },
    "reading_reviews": {"review_id": "bigint", "seq": "bigint", "faulty": "boolean"},
}


def get_table_ddl(table: str) -> str:
    """Return the schema of a table in ``TABLE_SCHEMAS`` as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table].items()
    )


def require_columns(df: DataFrame, table: str, columns: list[str]) -> None:
    """Raise a ``ValueError`` naming ``table`` if ``df`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks the columns: {', '.join(missing)}")
