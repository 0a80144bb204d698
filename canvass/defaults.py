"""Default reporting dates and parameters for jobs.

Jobs take the run time as an argument instead of reading the system clock, so reruns and backfills
are deterministic.
"""

from datetime import datetime

AS_OF = datetime(2021, 1, 15, 12)
LAST_RUN = datetime(2021, 1, 1)

REPORT_YEAR = 2020
REPORT_START = datetime(REPORT_YEAR, 1, 1)
REPORT_END = datetime(REPORT_YEAR, 12, 31)

# Account dates before this are placeholders, not real sign-up dates.
FIRST_SIGNUP = datetime(2005, 1, 1)

# Months without activity after which a supporter is considered inactive.
INACTIVE_MONTHS = 9

# The payment account whose monthly profiles count as recurring giving.
RECURRING_ACCOUNT = "primary"

# Start of the period covered by the incremental export of changed rows.
CHANGES_SINCE = datetime(2020, 10, 15, 12)
