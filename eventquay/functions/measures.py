"""Business measures shared by all reports, defined as SQL aggregates."""

MONEY_TYPE = "decimal(38,2)"
IS_PURCHASE = "event_type = 'purchase'"
IS_CART_ACTION = "event_type IN ('add_to_cart', 'purchase')"


def to_money(amount: str) -> str:
    """Return SQL that casts `amount` to the reporting currency type, treating null as zero."""
    return f"CAST(coalesce({amount}, 0) AS {MONEY_TYPE})"


# Per-event revenue: null unless the event is a purchase with both a price and a quantity.
EVENT_REVENUE = f"if({IS_PURCHASE}, price * quantity, NULL)"

PURCHASES = f"count_if({IS_PURCHASE})"
UNITS_BOUGHT = f"coalesce(sum(if({IS_PURCHASE}, quantity, NULL)), 0)"
REVENUE = to_money(f"sum({EVENT_REVENUE})")
