"""Default settings shared by all jobs."""

from lakemart.periods import Zone

# Time zone that defines business day boundaries.
LOCAL_ZONE = Zone(offset_hours=1)

# Country code for rows that are not country-specific.
DEFAULT_COUNTRY_CODE = "nal"

# Backfills save progress after this many days, so an interruption loses at most one batch.
DAYS_PER_BATCH = 31
