"""Default job parameters that define the scope of the study."""

# The city under study and its weather site.
CONTRACT = "Paris"
SITE = "07149"

# Date of the single-day extract.
DAY = "2016-08-24"

# Bounds of the study week (both exclusive).
WEEK_AFTER = "2016-08-23"
WEEK_BEFORE = "2016-08-31"

# Bounds of the study period (start inclusive, end exclusive).
PERIOD_START = "2016-08-01"
PERIOD_END = "2016-11-01"

# Models are trained on data before this date and applied from this date onward.
HOLDOUT_START = "2016-10-01"
