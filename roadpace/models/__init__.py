"""Models trained on traffic data. Parameters are stored as tables, so they scale to one row per vehicle."""

from datetime import date

# Models are trained on data before this date and evaluated on data from this date onward.
HOLDOUT_START = date(2023, 5, 1)
