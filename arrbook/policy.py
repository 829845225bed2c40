"""Business thresholds and weights used by all flags, buckets and scores.

Fractional values use Decimal so that comparisons and scores stay exact.
"""

from decimal import Decimal

# An active account needs intervention if it is below any LOW_* threshold, or at or above HIGH_TICKET_COUNT.
LOW_UTILIZATION = Decimal("0.45")
LOW_ADOPTION = Decimal("0.4")
LOW_SATISFACTION = 72
HIGH_TICKET_COUNT = 8

# ARR that renews within this many days counts as exposed.
RENEWAL_SOON_DAYS = 90

# An account is activated once it reaches this seat utilization within this many months of signup.
ACTIVATION_UTILIZATION = Decimal("0.55")
ACTIVATION_MONTHS = 2

# Inclusive upper bounds and labels for the days-to-renewal and invoice aging buckets.
DAY_BUCKETS = (
    (30, "0-30 days"),
    (60, "31-60 days"),
    (90, "61-90 days"),
    (180, "91-180 days"),
)
LAST_DAY_BUCKET = "181+ days"

# Risk score weights.
POINTS_PER_LOST_SEAT = Decimal("0.45")
POINTS_PER_TICKET = Decimal("0.9")
POINTS_PER_TICKET_HIGH_VOLUME = Decimal("1.8")
POINTS_PER_SATISFACTION_POINT = Decimal("1.2")
POINTS_FOR_RENEWAL_SOON = 18
POINTS_FOR_LOW_USAGE = 14

# An account-month is labeled as churn if the account reports zero ARR within this many following calendar months.
CHURN_HORIZON_MONTHS = 3

# Maximum relative difference between annual billing and contracted ARR before it is flagged as off contract.
BILLING_TOLERANCE = Decimal("0.04")
