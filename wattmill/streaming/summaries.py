"""Registry of streaming summaries, keyed by table name."""

from wattmill.streaming import monitors, revisions

Summary = monitors.Monitor | revisions.IncrementalSummary

SUMMARIES: dict[str, Summary] = {
    summary.name: summary
    for summary in (
        revisions.MONTHLY_GENERATION,
        revisions.SECTOR_SALES,
        monitors.ARRIVAL_VOLUME,
        monitors.RESPONDENT_FRESHNESS,
        monitors.RUN_COMPLETION,
    )
}
