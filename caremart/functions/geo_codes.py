"""US state codes: postal abbreviation to FIPS, state names and Census regions.

The lookups are small constant maps compiled into the plan as map literals, so they are
evaluated inside whole-stage code generation and never shuffle.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from caremart.functions.text import col_

# Postal abbreviation -> two-digit state FIPS code: 50 states, DC and five territories.
STATE_FIPS = {
    "AL": "01", "AK": "02", "AZ": "04", "AR": "05", "CA": "06", "CO": "08", "CT": "09",
    "DE": "10", "DC": "11", "FL": "12", "GA": "13", "HI": "15", "ID": "16", "IL": "17",
    "IN": "18", "IA": "19", "KS": "20", "KY": "21", "LA": "22", "ME": "23", "MD": "24",
    "MA": "25", "MI": "26", "MN": "27", "MS": "28", "MO": "29", "MT": "30", "NE": "31",
    "NV": "32", "NH": "33", "NJ": "34", "NM": "35", "NY": "36", "NC": "37", "ND": "38",
    "OH": "39", "OK": "40", "OR": "41", "PA": "42", "RI": "44", "SC": "45", "SD": "46",
    "TN": "47", "TX": "48", "UT": "49", "VT": "50", "VA": "51", "WA": "53", "WV": "54",
    "WI": "55", "WY": "56",
    "AS": "60", "GU": "66", "MP": "69", "PR": "72", "VI": "78",
}

# State FIPS -> (state name, Census region, Census division) for the 50 states and DC.
# Territories have no Census region and are absent on purpose.
STATE_CENSUS = {
    "01": ("Alabama", "South", "East South Central"),
    "02": ("Alaska", "West", "Pacific"),
    "04": ("Arizona", "West", "Mountain"),
    "05": ("Arkansas", "South", "West South Central"),
    "06": ("California", "West", "Pacific"),
    "08": ("Colorado", "West", "Mountain"),
    "09": ("Connecticut", "Northeast", "New England"),
    "10": ("Delaware", "South", "South Atlantic"),
    "11": ("District of Columbia", "South", "South Atlantic"),
    "12": ("Florida", "South", "South Atlantic"),
    "13": ("Georgia", "South", "South Atlantic"),
    "15": ("Hawaii", "West", "Pacific"),
    "16": ("Idaho", "West", "Mountain"),
    "17": ("Illinois", "Midwest", "East North Central"),
    "18": ("Indiana", "Midwest", "East North Central"),
    "19": ("Iowa", "Midwest", "West North Central"),
    "20": ("Kansas", "Midwest", "West North Central"),
    "21": ("Kentucky", "South", "East South Central"),
    "22": ("Louisiana", "South", "West South Central"),
    "23": ("Maine", "Northeast", "New England"),
    "24": ("Maryland", "South", "South Atlantic"),
    "25": ("Massachusetts", "Northeast", "New England"),
    "26": ("Michigan", "Midwest", "East North Central"),
    "27": ("Minnesota", "Midwest", "West North Central"),
    "28": ("Mississippi", "South", "East South Central"),
    "29": ("Missouri", "Midwest", "West North Central"),
    "30": ("Montana", "West", "Mountain"),
    "31": ("Nebraska", "Midwest", "West North Central"),
    "32": ("Nevada", "West", "Mountain"),
    "33": ("New Hampshire", "Northeast", "New England"),
    "34": ("New Jersey", "Northeast", "Middle Atlantic"),
    "35": ("New Mexico", "West", "Mountain"),
    "36": ("New York", "Northeast", "Middle Atlantic"),
    "37": ("North Carolina", "South", "South Atlantic"),
    "38": ("North Dakota", "Midwest", "West North Central"),
    "39": ("Ohio", "Midwest", "East North Central"),
    "40": ("Oklahoma", "South", "West South Central"),
    "41": ("Oregon", "West", "Pacific"),
    "42": ("Pennsylvania", "Northeast", "Middle Atlantic"),
    "44": ("Rhode Island", "Northeast", "New England"),
    "45": ("South Carolina", "South", "South Atlantic"),
    "46": ("South Dakota", "Midwest", "West North Central"),
    "47": ("Tennessee", "South", "East South Central"),
    "48": ("Texas", "South", "West South Central"),
    "49": ("Utah", "West", "Mountain"),
    "50": ("Vermont", "Northeast", "New England"),
    "51": ("Virginia", "South", "South Atlantic"),
    "53": ("Washington", "West", "Pacific"),
    "54": ("West Virginia", "South", "South Atlantic"),
    "55": ("Wisconsin", "Midwest", "East North Central"),
    "56": ("Wyoming", "West", "Mountain"),
}

# Abbreviations that are not states for statistics that count states (DC and territories).
NON_STATES = ("DC", "AS", "GU", "MP", "PR", "VI", "UM")


def _map_literal(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(d.items())])


def state_fips(abbrev) -> Column:
    """Two-digit FIPS for a postal abbreviation; NULL when unknown."""
    return F.try_element_at(_map_literal(STATE_FIPS), col_(abbrev))


def state_name(fips) -> Column:
    return F.try_element_at(_map_literal({k: v[0] for k, v in STATE_CENSUS.items()}), col_(fips))


def census_region(fips) -> Column:
    return F.try_element_at(_map_literal({k: v[1] for k, v in STATE_CENSUS.items()}), col_(fips))


def census_division(fips) -> Column:
    return F.try_element_at(_map_literal({k: v[2] for k, v in STATE_CENSUS.items()}), col_(fips))
