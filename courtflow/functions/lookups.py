"""Fixed lookup tables used while typing the feeds.

They are small, fixed by the feed's vocabulary, and travel inside the plan as
literal map columns, so no join or broadcast is needed to apply them.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Game-id prefix -> game type: 002 regular season, 004 playoffs, 005 play-in.
GAME_TYPES = {"002": 0, "004": 2, "005": 1}

# Upper-cased foul key found in a play's text -> stored foul type.
FOUL_TYPES = {
    "C.P": "Clear Path",
    "D": "Defensive 3 second",
    "IN": "Reach-in",
    "L.B": "Loose Ball",
    "OFF": "Offensive",
    "P": "Personal",
    "S": "Shooting",
    "T": "Technical",
    "AWAY.FROM.PLAY": "Away From Play",
    "BLOCK": "Personal",
    "CHARGE": "Offensive",
    "ELBOW": "Elbowing",
    "FLAGRANT": "Flagrant",
    "HANGING.TECH": "Technical",
    "NON-UNSPORTSMANLIKE": "Unsportsmanlike",
    "PUNCH": "Punching",
    "TAKE": "Personal",
    "TEAM": "Team",
}

# Two-letter US state or district -> its first IANA time zone.  States that
# span several zones take the zone of their most populous part.
STATE_ZONES = {
    "AK": "America/Anchorage",
    "AL": "America/Chicago",
    "AR": "America/Chicago",
    "AZ": "America/Phoenix",
    "CA": "America/Los_Angeles",
    "CO": "America/Denver",
    "CT": "America/New_York",
    "DC": "America/New_York",
    "DE": "America/New_York",
    "FL": "America/New_York",
    "GA": "America/New_York",
    "HI": "Pacific/Honolulu",
    "IA": "America/Chicago",
    "ID": "America/Denver",
    "IL": "America/Chicago",
    "IN": "America/Indiana/Indianapolis",
    "KS": "America/Chicago",
    "KY": "America/New_York",
    "LA": "America/Chicago",
    "MA": "America/New_York",
    "MD": "America/New_York",
    "ME": "America/New_York",
    "MI": "America/Detroit",
    "MN": "America/Chicago",
    "MO": "America/Chicago",
    "MS": "America/Chicago",
    "MT": "America/Denver",
    "NC": "America/New_York",
    "ND": "America/Chicago",
    "NE": "America/Chicago",
    "NH": "America/New_York",
    "NJ": "America/New_York",
    "NM": "America/Denver",
    "NV": "America/Los_Angeles",
    "NY": "America/New_York",
    "OH": "America/New_York",
    "OK": "America/Chicago",
    "OR": "America/Los_Angeles",
    "PA": "America/New_York",
    "PR": "America/Puerto_Rico",
    "RI": "America/New_York",
    "SC": "America/New_York",
    "SD": "America/Chicago",
    "TN": "America/Chicago",
    "TX": "America/Chicago",
    "UT": "America/Denver",
    "VA": "America/New_York",
    "VT": "America/New_York",
    "WA": "America/Los_Angeles",
    "WI": "America/Chicago",
    "WV": "America/New_York",
    "WY": "America/Denver",
}


def literal_map(mapping: dict) -> Column:
    """A literal MapType column holding ``mapping``."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def game_type_map() -> Column:
    """Game-id prefix to game type, as a map column."""
    return literal_map(GAME_TYPES)


def foul_type_map() -> Column:
    """Upper-cased foul key to stored foul type, as a map column."""
    return literal_map(FOUL_TYPES)


def state_zone_map() -> Column:
    """State to time zone, as a map column."""
    return literal_map(STATE_ZONES)
