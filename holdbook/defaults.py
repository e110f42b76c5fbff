"""Business constants shared across jobs."""

from datetime import date

# Default valuation date for reports and default run date for the next load.
# No job reads the system clock, so every run is reproducible.
VALUATION_DATE = date(2024, 12, 31)
RUN_DATE = date(2025, 1, 10)
# Load dates up to and including RUN_DATE.
RUN_DATES = (date(2025, 1, 3), date(2025, 1, 9), RUN_DATE)

BASE_CURRENCY = "EUR"
DAYS_PER_YEAR = 365.25

# The four institution types with supported export formats.
BROKER = "broker"
BANK = "bank"
FUND_HOUSE = "fund_house"
VAULT = "vault"

# Vaulted gold is traded in grams and EUR, but booked in troy ounces and USD.
GOLD_TICKER = "GC.COMM"
GOLD_CURRENCY = "USD"
GRAMS_PER_TROY_OUNCE = 31.1034768
GOLD_STORAGE_RATE = 0.0099

# Benchmark indices for investors and securities.
MARKET_INDEX = "ATL400.INDX"
COMPARISON_INDICES = (MARKET_INDEX, "KJO20.INDX")
