"""Default business parameters for jobs. Callers can override them."""

from datetime import date, datetime

# Reference date for the operations reports, and the default drill-down periods.
AS_OF = date(2018, 5, 1)
DRILL_YEAR = 2017
DRILL_MONTH = 9
DRILL_DAY = date(2017, 1, 9)

# Rows received before this cutoff belong to the historical load; the rest are loaded incrementally.
LOAD_CUTOFF = datetime(2018, 5, 1)

# "This week" starts this many days before the as-of date. Both bounds are inclusive, so it spans eight dates.
WINDOW_DAYS = 7

# An order is delayed if it is still in an open status more than DELAY_DAYS days after purchase.
OPEN_STATUSES = ("processing", "invoiced", "shipped")
DELAY_DAYS = 10

# Maximum number of delayed orders listed by the daily monitor.
DELAYED_ORDERS_LIMIT = 20
