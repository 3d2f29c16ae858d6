"""The hourly time grid of a panel."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from hourgrid.feeds import AUXILIARY_COLUMNS

HISTORY_START = date(2022, 1, 1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)

Instant = str | date | datetime


def as_date(value: str | date) -> date:
    """Convert a ``date`` or ``YYYY-MM-DD`` string to a date. Raise ``ValueError`` for invalid input."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    try:
        return date.fromisoformat(value)
    except (TypeError, ValueError):
        raise ValueError(f"{value!r} is not a date; expected YYYY-MM-DD") from None


def as_instant(value: Instant) -> datetime:
    """Convert a value to a UTC datetime. Dates map to midnight, and naive datetimes are treated as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    elif not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


@dataclass(frozen=True)
class Grid:
    """The hourly UTC time index shared by all symbols in a panel, and the columns to forward-fill (``carried``).

    The grid runs from midnight of ``start_date`` through 22:00 of ``end_date``, or through 23:00 with
    ``include_last_hour``. It is empty if ``end_date`` precedes ``start_date``. Omitting ``funding_rate`` from
    ``carried`` produces a *sparse* panel, in which a rate appears only in the hour it was paid.
    """

    end_date: date
    start_date: date = HISTORY_START
    include_last_hour: bool = False
    carried: tuple[str, ...] = AUXILIARY_COLUMNS

    @classmethod
    def empty(cls, start_date: date = HISTORY_START, **options) -> Grid:
        """Create a grid with no hours."""
        return cls(start_date - timedelta(days=1), start_date, **options)

    @property
    def first_hour(self) -> datetime:
        return as_instant(self.start_date)

    @property
    def last_hour(self) -> datetime:
        return as_instant(self.end_date) + (23 if self.include_last_hour else 22) * HOUR

    @property
    def hour_numbers(self) -> range:
        """The grid's range in hours since the epoch."""
        return range(
            (self.first_hour - EPOCH) // HOUR, (self.last_hour - EPOCH) // HOUR + 1
        )

    @property
    def hours(self) -> int:
        """The number of hours in the grid, which is also the row count per symbol."""
        return len(self.hour_numbers)

    def to_json(self) -> dict:
        return {
            "end_date": self.end_date.isoformat(),
            "start_date": self.start_date.isoformat(),
            "include_last_hour": self.include_last_hour,
            "carried": list(self.carried),
        }

    @classmethod
    def from_json(cls, data: dict) -> Grid:
        return cls(
            as_date(data["end_date"]),
            as_date(data["start_date"]),
            data["include_last_hour"],
            tuple(data["carried"]),
        )
