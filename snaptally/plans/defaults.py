"""Default report parameters.

Reports never read the system clock, so reruns are deterministic.
"""

from datetime import datetime

from snaptally.period import Period

REPORT_END = datetime(2024, 4, 8, 12)

LAST_DAY = Period.ending(REPORT_END, days=1)
LAST_WEEK = Period.ending(REPORT_END, days=7)
LAST_30_DAYS = Period.ending(REPORT_END, days=30)
LAST_SIX_MONTHS = Period.ending(REPORT_END, days=183)

# Uptime of ongoing runs is measured up to this UTC time.
UPTIME_AS_OF = datetime(2024, 4, 9)

# Default statement for the drill-down.
DETAIL_SQL_ID = "2609ttnwbrhq7"
