"""Reference codes used by the city departments."""

# Assessor property classes for religious organizations: 19 to 27 and 30 to 37.
CHURCH_CLASSES = (*range(19, 28), *range(30, 38))

# Assessor land-use codes.
VACANT_LOT_USES = (1010, 9100)
VACANT_BUILDING_USES = (9111, 9112, 9141, 9142, 9151, 9152, 9171, 9172, 9400)
COMMERCIAL_USES = (
    5000,
    5100,
    5190,
    5200,
    5300,
    5400,
    5600,
    5700,
    5800,
    5900,
    5990,
    9140,
)

# Assessor and planning department land-use codes for parks, greenways and rights of way.
EXCLUDED_ASSESSOR_USES = (4500, 7600, 7610)
EXCLUDED_PLANNING_USES = (4500, 6242, 7600, 7610)

# Commercial building use categories.
COMMERCIAL_CATEGORIES = {
    "IN": "Industrial",
    "LO": "Lodging",
    "MC": "Mercantile",
    "OF": "Office",
    "PB": "Public Building",
    "PR": "Processes",
    "PS": "Prof. Services",
    "RR": "Restaurant/Rec.",
    "SV": "Services",
}

# Inspection notice statuses.
CONDEMNATION_STATUSES = {"B": "Boarded Up", "L": "Lifted", "R": "Rehab", "W": "Wrecked"}

# Inspection notice types. Downstream consumers match on these labels, so the typo in CF must stay.
CONDEMNATION_TYPES = {
    "CB": "Notice to Board Up",
    "CD": "Condemned to be Demolished",
    "CE": "Emergency Condemnation",
    "CF": "Condmened for Occupancy",
    "CO": "Condemned Secured for Year",
    "CV": "Condemned to Vacate",
    "LB": "Notice to Board Up - LRA",
    "LD": "Condemned to be Demolished - LRA",
    "LE": "Emergency Condemnation - LRA",
    "LF": "Condemned for Occupancy - LRA",
    "NE": "Emergency Secure",
    "SG": "Sign",
    "XX": "Emergency Board Up",
}

# Service code descriptions: three that indicate a vacant building, and four that do not count as maintenance.
BOARD_UP = "Building Board Up"
VACANCY_REGISTRATION = "Vacant Building Registration"
VACANCY_PENALTY = "Vacant Building Penalty"
NON_MAINTENANCE_TYPES = ("Spraying", "Seeding", "Balance Cancellation", "Interest")
