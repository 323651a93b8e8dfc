"""Ad hoc SQL and dashboard queries against a warehouse."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from wattmill.feeds import FEEDS, GENERATION, SALES
from wattmill.jobs.backfill import BACKFILL_LEDGER, BACKFILL_REPORT
from wattmill.jobs.catch_up import RUN_OUTCOMES
from wattmill.jobs.fetch import FETCH_LOG
from wattmill.jobs.ingestion import FILE_LEDGER, RUN_REPORT
from wattmill.jobs.loads import LOAD_LOG, REVISION_HISTORY
from wattmill.jobs.marts import MARTS, TEST_FAILURES, staging_view
from wattmill.jobs.notices import FAILURE_ALERTS, SUCCESS_NOTICES
from wattmill.jobs.sales_fetch import SALES_DELIVERIES
from wattmill.reports.dashboard import DEFAULTS, Selection, all_panels
from wattmill.sources.warehouse import Warehouse
from wattmill.streaming.summaries import SUMMARIES

_DERIVED_LAYOUTS = (
    *(mart.layout for mart in MARTS),
    TEST_FAILURES,
    FETCH_LOG,
    FILE_LEDGER,
    BACKFILL_LEDGER,
    BACKFILL_REPORT,
    SALES_DELIVERIES,
    LOAD_LOG,
    RUN_REPORT,
    RUN_OUTCOMES,
    REVISION_HISTORY,
    FAILURE_ALERTS,
    SUCCESS_NOTICES,
)


def run_sql(
    warehouse: Warehouse,
    query: str,
    args: Mapping[str, Any] | None = None,
    cache: bool = False,
) -> DataFrame:
    """Run SQL against the current warehouse tables, binding ``args`` to ``:name`` markers.

    With ``cache``, Spark caches the result for repeated queries. Writes add new files and therefore
    change the query plan, so a stale result is never served.
    """
    for feed in FEEDS:
        staging_view(warehouse, feed).createOrReplaceTempView(feed.table)
    for spec in _DERIVED_LAYOUTS:
        warehouse.table(spec).read().createOrReplaceTempView(spec.name)
    for name, summary in SUMMARIES.items():
        summary.current(warehouse).createOrReplaceTempView(name)
    result_df = warehouse.spark.sql(query, args=dict(args or {}))
    return result_df.cache() if cache else result_df


def dashboard(warehouse: Warehouse, selection: Selection = DEFAULTS) -> DataFrame:
    """Build the four dashboard panels, reading only the selected month partitions."""
    generation_df = warehouse.stored(GENERATION).read(selection.months)
    sales_df = warehouse.stored(SALES).read(selection.months)
    return all_panels(generation_df, sales_df, selection)
