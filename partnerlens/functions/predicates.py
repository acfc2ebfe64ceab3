"""Row predicates of the reports, as Column expressions.

All comparisons are exact and case-sensitive: 'Delivered' is not a delivered
order, and 'Norda' is another partner than 'NORDA'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIVERED = "delivered"
ACTIVE_STATUS = "active"
READY_LIFECYCLE = "ready_for_work"


def partner_store(country: str, partner: str) -> Column:
    """A store of the given country and partner group."""
    return (F.col("country") == F.lit(country)) & (F.col("partner") == F.lit(partner))


def has_partner() -> Column:
    """A store that belongs to some (country, partner) pair."""
    return F.col("country").isNotNull() & F.col("partner").isNotNull()


def active_store() -> Column:
    """A store listed in the catalogue: status active and ready for work."""
    return (F.col("status") == F.lit(ACTIVE_STATUS)) & (
        F.col("lifecycle") == F.lit(READY_LIFECYCLE)
    )


def delivered() -> Column:
    return F.col("state") == F.lit(DELIVERED)


def undelivered() -> Column:
    """Any other non-NULL state; a NULL state is neither delivered nor failed."""
    return F.col("state") != F.lit(DELIVERED)


def counted_rating() -> Column:
    """A rating moderation did not exclude; NULL means not excluded."""
    return ~F.coalesce(F.col("is_ignored"), F.lit(False))


def has_comment(comment: Column | None = None) -> Column:
    """A comment that is still non-empty after trimming U+0020 spaces.

    Only the space character is trimmed, so a tab or a newline counts as text.
    """
    c = F.col("comment") if comment is None else comment
    return c.isNotNull() & (F.length(F.trim(c, F.lit(" "))) > 0)
