"""Report parameters: the reporting clock and the two kinds of period."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

from ledgerlens.functions.dates import Period, customer_period, day_period


@dataclass(frozen=True)
class ReportSettings:
    """Parameters shared by the reports.

    ``as_of`` replaces the wall clock, so a report over an extract is reproducible.  Customer reports
    use ``customer_period`` (ending 23:59:00 on the last day); channel and quota reports use
    ``channel_period`` (ending at midnight that starts the last day).
    """

    as_of: datetime
    customer_period: Period
    channel_period: Period
    main_branch: int = 0
    inactive_days: int = 90
    search_term: str | None = "12"
    seller_id: int | None = None
    extra: dict = field(default_factory=dict)


# The reporting clock of the delivered extract, whose sales end in June 2025.
EXTRACT_SETTINGS = ReportSettings(
    as_of=datetime(2025, 6, 20, 12, 0, 0),
    customer_period=customer_period(date(2025, 1, 1), date(2025, 6, 30)),
    channel_period=day_period(date(2025, 6, 1), date(2025, 6, 30)),
)


@dataclass(frozen=True)
class ReportRequest:
    """What a user asks for on a report page: first and last day, and optionally a seller and a search text."""

    first: date
    last: date
    seller_id: int | None = None
    term: str | None = None


# A month of one seller, half a year of one name, a running month of both, and a text that no name holds.
EXTRACT_REQUESTS = (
    ReportRequest(date(2025, 3, 1), date(2025, 3, 31), 1001),
    ReportRequest(date(2024, 7, 1), date(2024, 12, 31), None, "vida"),
    ReportRequest(date(2025, 6, 1), date(2025, 6, 20), 1001, "farm"),
    ReportRequest(date(2025, 1, 1), date(2025, 6, 30), None, "\\"),
)
