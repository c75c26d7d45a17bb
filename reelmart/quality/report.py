"""HTML validation reports: one page per batch, plus a copy of the latest report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from html import escape
from urllib.parse import quote

from pyspark.sql import Row

from reelmart.quality.checks import FAIL, PASS, WARN
from reelmart.sources.paths import SharedPath

LATEST_REPORT = "latest.html"
STATUS_ICONS = {PASS: "&#x2705;", WARN: "&#x26A0;&#xFE0F;", FAIL: "&#x274C;"}


def get_report_filename(batch_id: str) -> str:
    """Return a safe filename by percent-encoding the batch id, since scheduled batch ids contain colons."""
    return f"batch-{quote(batch_id, safe='')}.html"


def render(results: Sequence[Row], batch_id: str, run_time: datetime) -> str:
    heading = escape(f"Batch {batch_id}: {results[0].overall}")
    lines = [
        '<!doctype html><meta charset="utf-8">',
        f"<title>{heading}</title><h1>{heading}</h1>",
        f"<p>Checked on {run_time:%Y-%m-%d at %H:%M:%S} UTC.</p>",
        "<dl>",
    ]
    for result in results:
        lines.append(
            f"<dt>{STATUS_ICONS.get(result.status, '')} <code>{escape(result.check_name)}</code></dt>"
        )
        lines.append(f"<dd>{escape(f'{result.status}: {result.details}')}</dd>")
    return "\n".join([*lines, "</dl>", ""])


def write_reports(
    reports_dir: SharedPath, results: Sequence[Row], batch_id: str, run_time: datetime
) -> None:
    page = render(results, batch_id, run_time)
    for filename in (get_report_filename(batch_id), LATEST_REPORT):
        (reports_dir / filename).write_text(page)
