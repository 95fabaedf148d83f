"""Vacancy classification policy: statuses, ordered rules and cutoff years."""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace
from datetime import date

VACANT_BUILDING = "Vacant Building"
POSSIBLE_BUILDING = "Possible Building"
VACANT_LOT = "Vacant Lot"
POSSIBLE_LOT = "Possible Vacant Lot"
NOT_VACANT = "Not Vacant"

# Placeholder status for parks and rights of way in comparisons that require a status.
EXCLUDED = "Excluded"

BUILDING_STATUSES = (VACANT_BUILDING, POSSIBLE_BUILDING)
LOT_STATUSES = (VACANT_LOT, POSSIBLE_LOT)
STATUSES = (*BUILDING_STATUSES, *LOT_STATUSES, NOT_VACANT)


@dataclass(frozen=True)
class Rule:
    """A rule that assigns ``status`` to parcels whose features satisfy ``test``, a Spark SQL predicate."""

    number: int
    status: str
    test: str

    def __post_init__(self) -> None:
        if self.status not in BUILDING_STATUSES + LOT_STATUSES:
            raise ValueError(
                f"rule {self.number}: {self.status!r} is not a vacancy status"
            )

    @property
    def guard(self) -> str:
        """SQL predicate that is true when no permit blocks the rule.

        A demolition or occupancy permit rules out a vacant building, and a building permit rules
        out a vacant lot.
        """
        return (
            "NOT (PrmDemo OR PrmOcc)"
            if self.status in BUILDING_STATUSES
            else "NOT PrmBldg"
        )

    @property
    def condition(self) -> str:
        return f"({self.test}) AND {self.guard}"


RuleSet = tuple[Rule, ...]


def standard_rules(building_years: int | str = 5, lot_years: int | str = 3) -> RuleSet:
    """Return the 15 vacancy rules in order of precedence.

    The arguments are the tax delinquency thresholds, in years, for buildings and lots. Each is an
    integer or a column name.
    """
    has_building = "(BldgCom OR BldgRes)"
    is_delinquent_building = (
        f"ForestryType = 'Vacant Building' AND TaxDelinq >= {building_years}"
    )
    return (
        Rule(1, VACANT_BUILDING, f"LRA_Inventory AND {has_building}"),
        Rule(2, VACANT_BUILDING, "VacantSurvery"),
        Rule(
            3, VACANT_BUILDING, f"{is_delinquent_building} AND Condemn AND BoardUp > 0"
        ),
        Rule(4, POSSIBLE_BUILDING, is_delinquent_building),
        Rule(5, POSSIBLE_BUILDING, "BoardUp > 0"),
        Rule(6, POSSIBLE_BUILDING, "VacReg > 0 OR VacPnlty > 0"),
        Rule(7, VACANT_LOT, f"LRA_Inventory AND NOT {has_building}"),
        Rule(8, VACANT_LOT, "LRA_Inventory AND PrmDemo"),
        Rule(9, VACANT_LOT, "BldgVac AND PrmDemo"),
        Rule(10, VACANT_LOT, "AsrVacLot AND ForServCnt > 0"),
        Rule(11, VACANT_LOT, f"AsrVacLot AND TaxDelinq >= {lot_years}"),
        Rule(12, VACANT_LOT, f"AsrTrade AND NOT {has_building} AND ForServCnt > 0"),
        Rule(13, VACANT_LOT, "VacantSurvery AND PrmDemo"),
        Rule(14, POSSIBLE_LOT, "AsrVacLot AND ForServCnt = 0"),
        Rule(15, POSSIBLE_LOT, "AsrVacLot AND Church"),
    )


STANDARD_RULES = standard_rules()

# The published criteria differ from the standard rules: a trade lot needs more than one service,
# and there is no separate rule for a survey finding followed by a demolition.
WRITTEN_CRITERIA_RULES: RuleSet = tuple(
    replace(rule, test=f"{rule.test} AND ForServCnt > 1") if rule.number == 12 else rule
    for rule in STANDARD_RULES
    if rule.number != 13
)


def rules_from_json(text: str) -> RuleSet:
    """Parse an ordered rule set from a JSON list of ``{"number", "status", "test"}`` objects."""
    rules = tuple(Rule(**entry) for entry in json.loads(text))
    if not rules or len({rule.number for rule in rules}) < len(rules):
        raise ValueError(
            "a rule set needs at least one rule, and a different number for each"
        )
    return rules


@dataclass(frozen=True)
class Policy:
    """Configuration for a vacancy estimate.

    as_of_year: the reference year for computing tax delinquency; defaults to the current year.
    permit_since: the earliest year for which permits are included.
    survey_since: the earliest year for which survey findings and assessor vacancy notes are included.
    lenient: if true, skip unknown service codes and undated bills. By default, one unknown code invalidates
        a parcel's board-ups, registrations and penalties, and one undated bill invalidates its years delinquent.
    """

    as_of_year: int = field(default_factory=lambda: date.today().year)
    permit_since: int = 2016
    survey_since: int = 2017
    rules: RuleSet = STANDARD_RULES
    lenient: bool = False


# Default policy for jobs, pinned to 2019 so that results do not depend on the current date.
AS_OF_2019 = Policy(as_of_year=2019)
