"""Totals per state and month, updated incrementally from the feed's new and corrected readings."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from isotherm.operators.aggregates import (
    aggregate_totals,
    last_per_key,
    merge_totals,
    weighted_mean,
)
from isotherm.operators.cleaning import (
    get_latest_daily_readings,
    filter_valid_readings,
    with_year_month,
)
from isotherm.operators.joins import with_states
from isotherm.operators.partitioning import (
    prepare_hash_join,
    reduce_by_site,
    repartition_by_key_range,
)
from isotherm.schema import DEFAULT_COUNTRY, FEED_ORDER, SITE_KEY, SITE_DAY_KEY
from isotherm.sources.stored_table import StoredTable
from isotherm.sources.workspace import materialize, temporary_results

_MONTH_KEY = ["year", "month"]
_SITE_MONTH_KEY = [*SITE_KEY, *_MONTH_KEY]
_INITIAL_BATCH = "initial archive"


class MonthlyTotals:
    """Totals per state, year and month, using the latest valid reading per site and day.

    Data flows through three tables: the version history of each site-day, totals per site and
    month, and totals per state and month. All are partitioned by month (``yyyyMM``), and a batch
    reads and rewrites only the affected partitions. Totals are recomputed rather than adjusted by
    subtraction, so they do not drift, and batches may be replayed or arrive out of order.
    """

    def __init__(
        self, stations: DataFrame, path: str, country: str = DEFAULT_COUNTRY
    ) -> None:
        def make_monthly_table(
            name: str, schema: str, repartition: bool = True
        ) -> StoredTable:
            month = 100 * col("year") + col("month")
            return StoredTable(
                stations.sparkSession, f"{path}/{name}", schema, month, repartition
            )

        self._stations, self._country = stations, country
        site_month_ddl = "station_id string, wban string, year int, month int"
        self._versions = make_monthly_table(
            "site_days",
            f"{site_month_ddl}, obs_day date, temp double, obs_count double, "
            "received_at timestamp, message_id bigint",
            repartition=False,
        )
        self._site_months = make_monthly_table(
            "site_months",
            f"{site_month_ddl}, reading_rows bigint, total_temp double, total_count double",
        )
        self.totals = make_monthly_table(
            "totals",
            "state string, year int, month int, site_days bigint, total_count double, "
            "mean_temp double",
        )

    def start_from(self, readings: DataFrame) -> None:
        """Load the totals from the archive, unless the initial load has already run."""
        site_days = with_year_month(get_latest_daily_readings(readings))
        site_days = site_days.withColumns(dict.fromkeys(FEED_ORDER, lit(None)))
        self._versions.replace(
            _repartition_by_month(site_days, readings.count()), _INITIAL_BATCH
        )
        self._site_months.replace(
            aggregate_totals(self._versions.read(), _SITE_MONTH_KEY), _INITIAL_BATCH
        )
        self.totals.replace(self._by_state(self._site_months.read()), _INITIAL_BATCH)

    def merge(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Append a batch of messages and recompute the totals for the affected months."""
        incoming = with_year_month(filter_valid_readings(messages))
        self._versions.append(
            _repartition_by_month(incoming, messages.count()), batch_id
        )
        with temporary_results(messages.sparkSession):
            affected_keys = materialize(
                incoming.select(*_SITE_MONTH_KEY).distinct(), "touched"
            )
            months = self.totals.partitions_of(affected_keys)
            changed = aggregate_totals(
                _latest(self._versions.read(months), affected_keys), _SITE_MONTH_KEY
            )
            unchanged = self._site_months.read(months).join(
                affected_keys, _SITE_MONTH_KEY, "anti"
            )
            self._site_months.replace(unchanged.unionByName(changed), partitions=months)
            self.totals.replace(
                self._by_state(self._site_months.read(months)), partitions=months
            )

    def _by_state(self, site_months: DataFrame) -> DataFrame:
        joined = with_states(site_months, self._stations, self._country)
        means = weighted_mean(merge_totals(joined, ["state", *_MONTH_KEY]), "mean_temp")
        return means.withColumnRenamed("reading_rows", "site_days").drop("total_temp")


def _repartition_by_month(versions: DataFrame, rows: int) -> DataFrame:
    """Range-partition so each write task covers few months and sorts a bounded number of rows."""
    return repartition_by_key_range(
        versions, *_MONTH_KEY, *SITE_DAY_KEY, *FEED_ORDER, rows=rows
    )


def _latest(versions: DataFrame, site_months: DataFrame) -> DataFrame:
    """Return the latest version of each site-day in ``site_months``."""
    candidates = versions.join(prepare_hash_join(site_months), _SITE_MONTH_KEY, "semi")
    return reduce_by_site(
        candidates, versions, SITE_DAY_KEY, partial(last_per_key, order=FEED_ORDER)
    )
