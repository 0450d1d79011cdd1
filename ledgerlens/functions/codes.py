"""Status, type and origin codes.

The source database compares codes case-insensitively and ignores trailing spaces, so every test
on a code goes through :func:`norm_code`.  Leading spaces are significant: ``' F'`` is not billed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice status of a sale that counts as revenue.
BILLED_STATUS = "F"
# Receivable statuses that are still owed: open and partly paid.
OPEN_RECEIVABLE_STATUSES = ("A", "P")
# Sales-order statuses that count as orders: in progress and delivered.
ORDER_STATUSES = ("P", "D")
# Sales-order type of a quote, which is not an order.
QUOTE_ORDER_TYPE = "C"
# Channel letters: telesales and mobile app.
TELESALES = "T"
MOBILE = "M"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c: str | Column) -> Column:
    """Upper-case a code and drop its trailing spaces (NULL stays NULL)."""
    return F.upper(F.rtrim(_col(c)))


def billed(status: str | Column = "status") -> Column:
    """True for an invoice status that counts as a sale; NULL status is never billed."""
    return F.coalesce(norm_code(status) == F.lit(BILLED_STATUS), F.lit(False))


def open_receivable(status: str | Column = "status", balance: str | Column = "balance") -> Column:
    """A receivable still owed: status A or P and a positive balance."""
    return F.coalesce(
        norm_code(status).isin(*OPEN_RECEIVABLE_STATUSES) & (_col(balance) > 0), F.lit(False)
    )


def qualifying_order(order_type: str | Column = "order_type", status: str | Column = "status") -> Column:
    """A sales order that counts: a known type other than a quote, in progress or delivered."""
    t = norm_code(order_type)
    return F.coalesce(
        t.isNotNull() & (t != F.lit(QUOTE_ORDER_TYPE)) & norm_code(status).isin(*ORDER_STATUSES),
        F.lit(False),
    )


def channel_letter(origin: str | Column = "origin") -> Column:
    """Upper-cased first character of the order origin; NULL for a NULL or empty origin."""
    first = F.upper(F.substring(_col(origin), 1, 1))
    return F.when(first != F.lit(""), first)
