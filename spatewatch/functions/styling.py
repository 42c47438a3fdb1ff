"""Map styling for risk scores: colours, marker sizes and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    format_number,
    format_string,
    least,
    lit,
    when,
)

from spatewatch.functions.numeric import clip, finite, round_half_even, round_to_int

# RGB colour stops for scores 0, 0.25, 0.5, 0.75 and 1, from yellow to purple.
GRADIENT = (
    (245, 240, 24),
    (122, 233, 28),
    (42, 201, 92),
    (64, 150, 205),
    (120, 76, 190),
)


def risk_colour(score: Column) -> dict[str, Column]:
    """Interpolate ``r``, ``g`` and ``b`` columns from the gradient. Scores are clipped to [0, 1]."""
    num_segments = len(GRADIENT) - 1
    position = clip(score, 0.0, 1.0) * num_segments
    lower_index = least(position.cast("int"), lit(num_segments - 1))
    upper_index = lower_index + 1
    fraction = position - lower_index

    def interpolate(channel_values: tuple[int, ...]) -> Column:
        stops = lit(list(channel_values))
        start = stops[lower_index]
        return round_to_int(start + (stops[upper_index] - start) * fraction)

    return {
        channel: interpolate(channel_values)
        for channel, channel_values in zip("rgb", zip(*GRADIENT))
    }


def percent(score: Column) -> Column:
    """Convert the score to a percentage, rounded to one decimal place."""
    return finite(round_half_even(score * 100, 1))


def percent_label(score: Column) -> Column:
    """Format the score as a percentage, e.g. ``7.0%``. Casting is faster but uses scientific notation from 1e7 up."""
    percentage = percent(score)
    formatted = when(F.abs(percentage) < 1e7, percentage.cast("string")).otherwise(
        _format_number(percentage, "0.0")
    )
    return concat(formatted, lit("%"))


def score_label(score: Column) -> Column:
    """Format the score with two decimal places, e.g. ``0.40``."""
    return _format_number(score, "0.00")


def event_style(score: Column, is_flood: Column) -> dict[str, Column]:
    """Return style columns for an event marker. Higher-risk events are larger, and floods are more opaque."""
    return {
        "risk_label": percent_label(score),
        "flood_label": when(is_flood == 1, "Flood event").otherwise("No flood"),
        "radius_m": round_to_int(500 + 2200 * score),
        "alpha": round_to_int(clip(70 + 110 * score + 45 * is_flood, 70.0, 230.0)),
        "border": round_to_int(100 + 90 * score),
        **risk_colour(score),
    }


def province_style(score: Column) -> dict[str, Column]:
    """Return style columns for a province marker."""
    return {
        "risk_pct": percent(score),
        "risk_label": percent_label(score),
        "radius_m": round_to_int(4500 + 18000 * score),
        "alpha": round_to_int(160 + 90 * score),
        "border": round_to_int(110 + 120 * score),
        **risk_colour(score),
    }


def map_caption(shown_count: Column, selected_count: Column) -> Column:
    """Return the event map caption, or null if no rows are selected."""
    shown_label = format_number(shown_count, 0)
    selected_label = format_number(selected_count, 0)
    return when(
        shown_count < selected_count,
        format_string(
            "Showing %s of %s event rows on map (downsampled).",
            shown_label,
            selected_label,
        ),
    ).when(
        selected_count > 0,
        format_string("Showing %s event rows on map.", selected_label),
    )


def _format_number(value: Column, pattern: str) -> Column:
    return call_function("format_number", value, lit(pattern))
