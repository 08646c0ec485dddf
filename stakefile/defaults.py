"""Default dates and run times for the built-in queries."""

from datetime import date, datetime

from stakefile.settings import Days, Profile

PROFILE = Profile()

# Report date and run time of a single nightly run.
REPORT_DAY = date(2024, 1, 15)
RUN_TIME = datetime(2024, 1, 16, 2)

# A 30-day range around that run.
REPORT_DAYS = Days(date(2024, 1, 1), date(2024, 1, 30))

# A full accounting period and the nightly run that follows it.
PERIOD = Days(date(2023, 12, 1), date(2024, 2, 29))
PERIOD_RUN_TIME = datetime(2024, 3, 1, 2)

# Model training cutoffs (inclusive), chosen to leave a holdout window within the period.
CHURN_CUTOFF = date(2024, 1, 31)
FORECAST_CUTOFF = date(2024, 2, 15)
