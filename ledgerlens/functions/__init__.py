"""Column expressions shared by the reports: code normalisation, periods, dates and ratios."""

from ledgerlens.functions.codes import (
    billed,
    channel_letter,
    norm_code,
    open_receivable,
    qualifying_order,
)
from ledgerlens.functions.dates import (
    Period,
    customer_period,
    day_period,
    days_between,
    month_label,
    shift_months,
    ts_lit,
)

__all__ = [
    "Period",
    "billed",
    "channel_letter",
    "customer_period",
    "day_period",
    "days_between",
    "month_label",
    "norm_code",
    "open_receivable",
    "qualifying_order",
    "shift_months",
    "ts_lit",
]
