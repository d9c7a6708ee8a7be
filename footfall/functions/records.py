"""Predicates and aggregates for log records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.schema import COMPONENT_USE, PAGE_VIEW, SESSION_END, SESSION_START


def is_page_view() -> Column:
    """Match page views, including session starts because opening the app displays a page."""
    return F.col("cmd").isin(PAGE_VIEW, SESSION_START)


def is_component_use() -> Column:
    """Match usage events for a named screen or feature."""
    return (F.col("cmd") == COMPONENT_USE) & F.col("componentkey").isNotNull()


def is_session_end() -> Column:
    """Match session end events."""
    return F.col("cmd") == SESSION_END


def sums(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def evaluate_once(**columns: Column) -> Column:
    """Project expensive expressions so that each is evaluated exactly once per row.

    Catalyst inlines a projected expression into every predicate that references it. Wrapping the
    expressions in a single-row generator prevents this.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
