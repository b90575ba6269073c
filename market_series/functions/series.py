"""Partition keys and sort order of a price series, and the SQL window specs derived from them."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Series:
    """A series definition: partitioned by `keys` and sorted by `order`, unique within a series.

    `position`, if set, names a 1-based row number column. It indicates that each series is already
    contiguous and sorted, as returned by `series_batches.partition_and_sort`.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    position: str | None = None

    @property
    def identity(self) -> tuple[str, ...]:
        """The deduplication key: the columns that uniquely identify a row."""
        return self.keys + self.order

    @property
    def ordered(self) -> str:
        """Window for `lag`, `lead` and `row_number`, oldest row first."""
        return self._window(self.order)

    @property
    def newest_first(self) -> str:
        """Window for ranking rows in descending order."""
        return self._window(tuple(f"{column} DESC" for column in self.order))

    @property
    def so_far(self) -> str:
        """Expanding window that includes the current row."""
        return self._between("UNBOUNDED PRECEDING", "CURRENT ROW")

    @property
    def before(self) -> str:
        """Expanding window that excludes the current row."""
        return self._between("UNBOUNDED PRECEDING", "1 PRECEDING")

    @property
    def whole(self) -> str:
        """Window over the entire series, ordered so it shares a pass with the other windows."""
        return self._between("UNBOUNDED PRECEDING", "UNBOUNDED FOLLOWING")

    def last(self, window_size: int) -> str:
        """Return a trailing window of up to `window_size` rows, including the current row."""
        return self._between(f"{window_size - 1} PRECEDING", "CURRENT ROW")

    def split_by(self, column: str) -> "Series":
        """Return a `Series` with `column` as an additional partition key."""
        return Series((*self.keys, column), self.order)

    def _between(self, start: str, end: str) -> str:
        return self._window(self.order, f" ROWS BETWEEN {start} AND {end}")

    def _window(self, order: tuple[str, ...], frame: str = "") -> str:
        return (
            f"(PARTITION BY {', '.join(self.keys)} ORDER BY {', '.join(order)}{frame})"
        )


DAILY = Series(("symbol",), ("date",))
PER_PERIOD = DAILY.split_by("period")
WEEKLY = Series(("symbol",), ("week_start",))
TICKS = Series(("symbol",), ("ts", "seq"))
