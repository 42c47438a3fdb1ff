"""Date windows for scoring runs, and range joins against them."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    unix_date,
)

# The default window covers the run date and the previous seven days; the fallback covers seven days in total.
DEFAULT_DAYS_BACK = 7
FALLBACK_DAYS_BACK = 6

_BLOCK_DAYS = 8


@dataclass(frozen=True)
class DateWindow:
    """A date range with inclusive bounds."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"The start date {self.start} is after the end date {self.end}"
            )

    @classmethod
    def ending(cls, end: date, days_back: int) -> "DateWindow":
        return cls(end - timedelta(days=days_back), end)

    @classmethod
    def asked(
        cls, start: date | None, end: date | None, run_date: date
    ) -> "DateWindow":
        """Return the requested window if both dates are given, otherwise the default window for ``run_date``."""
        return (
            cls(start, end)
            if start and end
            else cls.ending(run_date, DEFAULT_DAYS_BACK)
        )

    def holds(self, day: Column) -> Column:
        return day.between(expr(f"DATE '{self.start}'"), expr(f"DATE '{self.end}'"))


def join_days_in_windows(
    windows_df: DataFrame, daily_df: DataFrame, span: DateWindow | None, num_salts: int
) -> DataFrame:
    """Range-join each window in ``windows_df`` to the rows of ``daily_df`` whose ``obs_date`` falls within it.

    A range condition alone would compare every window with every day. Instead, both sides are binned
    into blocks of a few days, which makes it an equi-join. There are few blocks, so each is salted
    by province into ``num_salts`` buckets. ``span`` must cover all rows of ``daily_df``, if any. Windows
    are clipped to it, so even one of thousands of years explodes into no more blocks than the data has.
    """
    span = span or DateWindow(date.max, date.max)

    def get_block_id(day: Column) -> Column:
        return floor(unix_date(day) / _BLOCK_DAYS)

    start = greatest("window_start", lit(span.start))
    end = least("window_end", lit(span.end))
    salted_df = daily_df.withColumns(
        {
            "block": get_block_id(col("obs_date")),
            "lane": pmod(F.hash("province"), num_salts),
        }
    )
    return (
        windows_df.filter(start <= end)
        .withColumn("block", explode(sequence(get_block_id(start), get_block_id(end))))
        .withColumn("lane", explode(sequence(lit(0), lit(num_salts - 1))))
        .join(salted_df, ["block", "lane"])
        .filter(col("obs_date").between(col("window_start"), col("window_end")))
        .drop("block", "lane")
    )
