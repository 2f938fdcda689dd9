"""Date ranges covered by the sample tables and the job parameters used with them."""

from __future__ import annotations

import inspect
from datetime import date, datetime
from functools import partial
from lakemart.jobs import JOBS
from lakemart.periods import DayRange
from lakemart.plans.rides.driver_accounts import Tariff

RUN_DATE = date(2020, 1, 7)
RUN_DAYS = DayRange.ending(RUN_DATE, 14)
EXPECTED_DAYS = DayRange(RUN_DAYS.first, date(2020, 1, 8))
HISTORY_CUTOFFS = (datetime(2019, 12, 27, 23), datetime(2020, 1, 2, 23), None)

# Synthetic values: daily fee, phone instalment, number of instalment days, maximum share of earnings withheld.
SAMPLE_TARIFF = Tariff.parse("300,100,180,0.5")
