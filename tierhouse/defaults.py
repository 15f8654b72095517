"""Default dates for the built-in queries. Load jobs take their dates as arguments."""

from datetime import date, datetime

# Extraction timestamp for each load number.
EXTRACT_TIMES = {
    1: datetime(2024, 12, 5),
    2: datetime(2024, 12, 20),
    3: datetime(2025, 1, 10),
}

# Reporting month. Models are trained on data from before this month.
REPORT_YEAR, REPORT_MONTH = 2024, 12
REPORT_START = date(REPORT_YEAR, REPORT_MONTH, 1)

# Reference year for computing ages in the standalone age mart.
AGE_REPORT_YEAR = 2027
