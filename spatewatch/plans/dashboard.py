"""Data for rendering a dashboard page, loaded from whichever sources are available."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from spatewatch.failures import describe_failure
from spatewatch.operators.selections import DEFAULT_MAP_POINTS, Selection
from spatewatch.plans.event_page import EventPage
from spatewatch.plans.source_chain import LoadedRisk, Opener, Source, load_with_fallback

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PageContent:
    """The ``view`` to render, the province risk source (if one was needed) and the page's tables."""

    view: str
    risk_source: str | None
    tables: Mapping[str, DataFrame]
    snapshot_path: str | None = None


def build_page_content(
    sources: Iterable[Source],
    load_event_page: Callable[[], EventPage],
    selection: Selection = Selection(),
    max_points: int = DEFAULT_MAP_POINTS,
) -> PageContent:
    """Build the event page for ``selection``, falling back to the province page if no events are available."""
    get_event_page = cache(load_event_page)
    if has_events(lambda: get_event_page().cells):
        return PageContent(
            "events", None, get_event_page().tables(selection, max_points)
        )
    risk = load_with_fallback(sources)
    tables = risk.page().tables() if risk.row_count else {}
    return PageContent(get_fallback_view(risk), risk.source, tables, risk.snapshot_path)


def has_events(load_events: Opener) -> bool:
    """Return whether the event page has any data. If loading fails, log a warning and return False."""
    try:
        return not load_events().isEmpty()
    except Exception as exc:
        log.warning("The event page is unavailable. %s", describe_failure(exc))
        return False


def get_fallback_view(risk: LoadedRisk) -> str:
    """Return ``provinces``, or ``none`` if there is no province risk data."""
    return "provinces" if risk.row_count else "none"
