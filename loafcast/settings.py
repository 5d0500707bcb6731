"""Keys and business rules shared by all jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

# A series is one product at one shop. Only dates from FIRST_YEAR to LAST_YEAR are accepted, so after
# daily aggregation a series has at most 73,049 rows, regardless of its number of input lines. This
# bound makes windows over a series, or over distinct dates, safe at any data size.
SERIES_KEY = ["delivery_point_id", "product_id"]
SERIES_DAY_KEY = [*SERIES_KEY, "date"]
FIRST_YEAR = 1900
LAST_YEAR = 2099

# The two movement line types, and a line's fields in source file order.
DELIVERY = "delivery"
RETURN = "return"
LINE_FIELDS = ["customer_id", "delivery_point_id", "date", "product_id", "quantity"]

# The hour at which the daily run reads the previous day's lines.
RUN_HOUR = 6

# Defaults for a history covering 2018 to 2021: the last year is held out as the test set, and the run
# time is the morning after the last day. Scheduled runs pass their own run time.
TEST_FROM = date(2021, 1, 1)
RUN_TIME = datetime(2022, 1, 1, RUN_HOUR)


@dataclass(frozen=True)
class SalesRules:
    """Rules for selecting the series to forecast and adding safety stock to their sales.

    Attributes:
        categories: Catalog categories to include. Defaults to daily and sliced bread.
        more_dates_than: A series is frequent if it has more delivery dates than this threshold.
        uplifts: Per-category multipliers applied to net sales.
        default_uplift: Multiplier for categories not listed in `uplifts`.
    """

    categories: tuple[str, ...] = ("Dnevni hleb", "Rezani hlebovi")
    more_dates_than: int = 60
    uplifts: Mapping[str, float] = field(default_factory=lambda: {"Dnevni hleb": 1.03})
    default_uplift: float = 1.04


BREAD_RULES = SalesRules()
