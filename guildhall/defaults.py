"""Default business dates for dry runs and analytics jobs.

The dates are fixed rather than read from the system clock so that results are reproducible.
The production jobs in ``guildhall.plans`` always take their run time as an argument.
"""

from datetime import date, datetime

FIRST_TRADING_DAY = date(2022, 1, 1)
WATERMARK = date(2024, 12, 1)
AS_OF = date(2024, 12, 15)
RUN_TIME = datetime(2025, 1, 1, 3)
