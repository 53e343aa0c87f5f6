"""Build parameters and the default model configuration.

The category hierarchy is an ordered list: level k of the segment model keeps
the first ``5 - k`` categories. Outcomes are named value expressions with the
status tags under which their segments are stored.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass, field, replace

# Category columns of the staging table, in hierarchy order (dropped from the right).
HIERARCHY = ("ServiceLine", "ClientType", "Industry", "NewVsExisting", "LeadSource")

# Key and name columns derived from the hierarchy.
KEY_COLUMNS = tuple(f"{c}Key" for c in HIERARCHY)
NAME_COLUMNS = tuple(f"{c}Name" for c in HIERARCHY)

# Declared widths of the staging text columns, in characters.
TEXT_WIDTHS = {
    "OpportunityID": 20,
    "ServiceLine": 50,
    "ClientType": 50,
    "Industry": 100,
    "NewVsExisting": 50,
    "LeadSource": 100,
}
REQUIRED_COLUMNS = ("OpportunityID",)

# Status members and their keys, as seeded in the Status dimension.
STATUS_OPEN = 1
STATUS_LOST = 2
STATUS_SOLD = 3
STATUS_STARTED = 4
ALL_STATUSES = (STATUS_OPEN, STATUS_LOST, STATUS_SOLD, STATUS_STARTED)

UNKNOWN_NAME = "Unknown"
DROPPED_NAME = "All"

# The six outcomes: name -> status tags of its segment rows.
OUTCOME_TAGS = {
    "WinPct": (STATUS_OPEN,),
    "NetFees": ALL_STATUSES,
    "MarginPct": ALL_STATUSES,
    "DaysSellToStart": (STATUS_SOLD,),
    "DaysStartTo50Pct": (STATUS_STARTED,),
    "DaysStartTo100Pct": (STATUS_STARTED,),
}
OUTCOMES = tuple(OUTCOME_TAGS)
# Extra outcome for the sell-date option: days from creation to sale, tagged Open.
SELL_OUTCOME = "DaysCreateToSell"
# Outcomes whose segments are looked up under the record's own status.
OWN_STATUS_OUTCOMES = ("NetFees", "MarginPct")
BACKTEST_OUTCOMES = ("WinPct", "NetFees", "MarginPct")
TIMING_OUTCOMES = ("DaysSellToStart", "DaysStartTo50Pct", "DaysStartTo100Pct")

DEFAULT_AS_OF = dt.date(2026, 11, 15)
DEFAULT_MIN_OBS = 30


def add_months(d: dt.date, n: int) -> dt.date:
    """Shift by whole months keeping the day number, capped at the month end."""
    month0 = d.month - 1 + n
    year = d.year + month0 // 12
    month = month0 % 12 + 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(d.day, last))


def month_end(d: dt.date) -> dt.date:
    return dt.date(d.year, d.month, calendar.monthrange(d.year, d.month)[1])


@dataclass(frozen=True)
class Windows:
    """Inclusive training and test windows on the resolution date."""

    training_start: dt.date
    training_end: dt.date
    test_start: dt.date
    test_end: dt.date


def rolling_windows(
    as_of: dt.date = DEFAULT_AS_OF,
    training_start: dt.date | None = None,
    training_end: dt.date | None = None,
    test_start: dt.date | None = None,
    test_end: dt.date | None = None,
    contiguous: bool = False,
) -> Windows:
    """Resolve the windows for ``as_of``.

    With E the last day of the month before ``as_of``: training is
    [E-24 months, E-7 months] and test is [E-6 months, E-1 month]. Each bound
    can be overridden on its own. With ``contiguous`` the windows cover whole
    months with no gap: each start is the day after a month end.
    """
    e = month_end(add_months(dt.date(as_of.year, as_of.month, 1), -1))
    if contiguous:
        ts = month_end(add_months(e, -24)) + dt.timedelta(days=1)
        te = month_end(add_months(e, -7))
        ss = te + dt.timedelta(days=1)
        se = month_end(add_months(e, -1))
    else:
        ts, te = add_months(e, -24), add_months(e, -7)
        ss, se = add_months(e, -6), add_months(e, -1)
    return Windows(
        training_start or ts,
        training_end or te,
        test_start or ss,
        test_end or se,
    )


@dataclass(frozen=True)
class BuildConfig:
    """Everything a build depends on besides its input tables.

    The options are off by default, so the default outputs follow the
    documented core behaviour:

    * ``global_fallback``: a level-5 segment qualifies with one observation.
    * ``estimate_sell_date``: train days from creation to sale for open deals.
    * ``live_pipeline``: keep only open, sold and unfinished started Current jobs.
    * ``lenient_names``: match category names ignoring case and trailing spaces.
    """

    as_of: dt.date = DEFAULT_AS_OF
    min_obs: int = DEFAULT_MIN_OBS
    training_start: dt.date | None = None
    training_end: dt.date | None = None
    test_start: dt.date | None = None
    test_end: dt.date | None = None
    through_batch: int | None = None
    global_fallback: bool = False
    estimate_sell_date: bool = False
    live_pipeline: bool = False
    lenient_names: bool = False
    contiguous_windows: bool = False
    outcomes: tuple[str, ...] = field(default=OUTCOMES)

    @property
    def windows(self) -> Windows:
        return rolling_windows(
            self.as_of,
            self.training_start,
            self.training_end,
            self.test_start,
            self.test_end,
            self.contiguous_windows,
        )

    def with_(self, **changes) -> BuildConfig:
        return replace(self, **changes)
