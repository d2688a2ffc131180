"""Fixed parameters of the retail dataset and of the analyses built on it."""

from __future__ import annotations

from datetime import date

# Observation period: days are integers 1..LAST_DAY.
LAST_DAY = 711
# Year 1 is days 1..365, year 2 days 366..730 (the second year is only partly observed).
YEAR_LENGTH = 365
# Calendar day 1 used for readable month labels; indexes are never derived from it.
ANCHOR_DATE = date(2020, 1, 1)
# Day lengths of the synthetic calendar levels: week, half, quarter, month.
WEEK_DAYS = 7
HALF_DAYS = 182
QUARTER_DAYS = 91
MONTH_DAYS = 30

# Relative change in yearly spend beyond which a household is Growing or Declining.
TREND_THRESHOLD = "0.05"

# Campaign lift windows: days before the start and days from the start.
PRE_WINDOW_DAYS = 28
POST_WINDOW_DAYS = 28

# Household trend labels, in report order.
TREND_LABELS = ("Growing", "Declining", "Flat", "New", "Lost", "Inactive")

# Fill value for unknown product texts and for unsurveyed demographic answers.
UNKNOWN_TEXT = "(unknown)"
NOT_SURVEYED = "(not surveyed)"

# The seven demographic survey answers, in survey order.
DEMOGRAPHIC_COLUMNS = (
    "AGE_DESC",
    "MARITAL_STATUS_CODE",
    "INCOME_DESC",
    "HOMEOWNER_DESC",
    "HH_COMP_DESC",
    "HOUSEHOLD_SIZE_DESC",
    "KID_CATEGORY_DESC",
)

# Income brackets of the survey, lowest first.
INCOME_BRACKETS = (
    "Under 15K", "15-24K", "25-34K", "35-49K", "50-74K", "75-99K",
    "100-124K", "125-149K", "150-174K", "175-199K", "200-249K", "250K+",
)

# Groups smaller than this are flagged as small samples in demographic reports.
SMALL_SAMPLE_HOUSEHOLDS = 10

# Money columns are stored with this type everywhere.
MONEY_TYPE = "decimal(18,2)"
