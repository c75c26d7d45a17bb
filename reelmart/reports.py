"""Registry of read-only reports, keyed by name. Each report needs only the warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelmart.analytics import box_office, estimates, tiers
from reelmart.analytics.views import DASHBOARD_VIEWS
from reelmart.models import stored_tiers
from reelmart.quality import constraints, history, offenders
from reelmart.schemas import FACTS, VALIDATION_LOG
from reelmart.sources.tables import TableSource

REPORTS: dict[str, Callable[[TableSource], DataFrame]] = {
    **DASHBOARD_VIEWS,
    "genre_revenue_trend": box_office.genre_trend,
    "genre_revenue_fractional": box_office.fractional_genre_revenue,
    "real_revenue": box_office.real_revenue,
    "cpi_boxoffice_correlation": box_office.cpi_correlation,
    "boxoffice_calendar_totals": box_office.calendar_totals,
    "roi_by_genre_and_budget": box_office.roi_by_genre_and_budget,
    "approx_revenue_quantiles": estimates.revenue_quantiles,
    "top_movies_per_genre": tiers.top_movies_per_genre,
    "cluster_profile": tiers.profile,
    "cluster_migration": tiers.migration,
    "cluster_silhouette": stored_tiers.silhouettes,
    "constraint_report": constraints.report,
    "failing_rows": offenders.failing_rows,
    "cpi_coverage_gaps": offenders.cpi_gaps,
    "validation_history": lambda tables: history.summarize_validation_runs(
        tables.read(VALIDATION_LOG)
    ),
    "batch_drift": lambda tables: history.batch_drift(tables.read(FACTS)),
}
