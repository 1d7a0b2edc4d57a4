"""Default parameters for the predefined queries."""

from datetime import date, datetime

REPORT_YEAR = 2019
LATEST_YEAR = 2021
MAIN_HUB = "Orrenvale Exchange"
MAIN_LINE = "Orrenvale Trunk"

FIRST_NEW_MONTH = date(2022, 1, 1)
LAST_NEW_MONTH = date(2023, 12, 1)
FORECAST_YEAR = 2022

SEARCH_TEXTS = ("station", "tion")

# Times are UTC.
LOAD_TIME = datetime(2026, 6, 1)
MERGE_WATERMARK = datetime(2026, 5, 30)
TRAINING_END = datetime(2026, 6, 11)
