"""Static market rules: settlement methods per utility and bill type identifiers."""

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class Utility:
    """Settlement rules for one utility's accounts.

    ``pricing`` is the source of the utility's supply price and ``ufe`` is the method for adding unaccounted-for
    energy. ``regrouped`` maps a bill month to the capacity group that applies from that month on.
    """

    id: int
    pricing: str
    ufe: str
    capacity_group: int
    regrouped: dict[date, int] = field(default_factory=dict)


# The utilities that are settled. No pricing rule applies to accounts of any other utility.
UTILITIES = (
    Utility(1, pricing="tariff", ufe="flat", capacity_group=1),
    Utility(2, pricing="day_ahead", ufe="hourly", capacity_group=1),
    Utility(
        3,
        pricing="day_ahead",
        ufe="hourly",
        capacity_group=1,
        regrouped={date(2014, 5, 1): 2},
    ),
    Utility(4, pricing="day_ahead", ufe="hourly", capacity_group=2),
)

SETTLED_UTILITIES = [u.id for u in UTILITIES]
TARIFF_UTILITIES = [u.id for u in UTILITIES if u.pricing == "tariff"]
DAY_AHEAD_UTILITIES = [u.id for u in UTILITIES if u.pricing == "day_ahead"]
FLAT_UFE_UTILITIES = [u.id for u in UTILITIES if u.ufe == "flat"]
HOURLY_UFE_UTILITIES = [u.id for u in UTILITIES if u.ufe == "hourly"]

# The market's two monthly bill types, and the description prefix of the subzones
# used to price the true-up. All three are matched case-insensitively.
INITIAL_BILL = "I"
TRUE_UP_BILL = "4Month"
MARKET_SUBZONE_PREFIX = "NYISO"

# Capacity is billed in capability years, which run from 1 May to 30 April.
CAPABILITY_YEAR_FIRST_MONTH = 5

# Cohort labels for accounts that were already live a year before the bill month, and for all other accounts.
PRIOR_COHORT = "Prior"
NEW_COHORT = "Current Year Only"

KWH_PER_MWH = 1000

# The default bill month for single-month jobs.
DEFAULT_YEAR = 2014
DEFAULT_MONTH = 5
