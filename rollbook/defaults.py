"""Default reporting year and run time for jobs."""

from datetime import datetime

from rollbook.functions.dates import Period

YEAR = 2026
PERIOD = Period.of_year(YEAR)

# Built-in queries use a fixed load timestamp so that their results are deterministic.
RUN_TIME = datetime(2027, 1, 4)
