"""Default dates and run time for the built-in queries, in plant local time.

The queries never read the system clock, so their results are reproducible.
"""

from datetime import date, datetime

RUN_AT = datetime(2023, 8, 1, 10, 0)
RUN_DAY = RUN_AT.date()

# The work order history covers [HISTORY_START, HISTORY_END). The change feed begins at HISTORY_END.
HISTORY_START = date(2020, 1, 1)
HISTORY_END = date(2023, 7, 1)

# Models are trained on work orders before this date and evaluated on those on or after it.
TRAINING_END = date(2023, 1, 1)
