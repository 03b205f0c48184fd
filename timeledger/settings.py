"""Report parameters.

A report covers a period of local calendar days in one IANA zone. The period
starts at local midnight of the first day and ends at 23:59:59.000 of the last
day, so the final 999 ms of the period are outside it, as the weekly report has
always done. An empty end date means "today", which callers pin explicitly so
that re-running a report gives the same answer.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass
from zoneinfo import ZoneInfo

_DAY_TEXT = re.compile(r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})\s*$")


def parse_day(text: str | None) -> dt.date | None:
    """Read 'yyyy-M-d' text, with or without leading zeros; None when unreadable."""
    if text is None:
        return None
    m = _DAY_TEXT.match(text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def local_instant_ms(day: dt.date, tz: str, hour: int = 0, minute: int = 0, second: int = 0) -> int:
    """Epoch milliseconds of a local wall-clock time in zone ``tz``.

    A time inside a daylight-saving gap moves forward by the gap; a time that
    occurs twice resolves to the earlier instant.
    """
    local = dt.datetime(day.year, day.month, day.day, hour, minute, second, tzinfo=ZoneInfo(tz))
    return int(local.timestamp()) * 1000


@dataclass(frozen=True)
class ReportSpec:
    """One report run: period, zone, team and member selection, file wording."""

    start_date: str = "2026-03-02"
    end_date: str = "2026-03-15"
    tz: str = "America/Sao_Paulo"
    today: str | None = None
    team_pos: int = 0
    member_no: int | None = None
    lang: str = "pt"

    @property
    def start_day(self) -> dt.date:
        day = parse_day(self.start_date)
        if day is None:
            raise ValueError(f"unreadable start date {self.start_date!r}")
        return day

    @property
    def end_day(self) -> dt.date:
        if self.end_date is None or self.end_date.strip() == "":
            return parse_day(self.today) if self.today else dt.date.today()
        day = parse_day(self.end_date)
        if day is None:
            raise ValueError(f"unreadable end date {self.end_date!r}")
        return day

    @property
    def start_ms(self) -> int:
        return local_instant_ms(self.start_day, self.tz)

    @property
    def end_ms(self) -> int:
        return local_instant_ms(self.end_day, self.tz, 23, 59, 59)

    @property
    def days(self) -> list[dt.date]:
        """Every local calendar day of the period; empty when the start is after the end."""
        first, last = self.start_day, self.end_day
        return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]

    @property
    def start_label(self) -> str:
        return self.start_day.strftime("%b %d")

    @property
    def end_label(self) -> str:
        return self.end_day.strftime("%b %d")
