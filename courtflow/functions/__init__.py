"""Column-expression helpers and fixed lookup tables."""

from courtflow.functions.text import first_present, present, strip_ws, text_or_null
from courtflow.functions.lookups import (
    FOUL_TYPES,
    GAME_TYPES,
    STATE_ZONES,
    foul_type_map,
    game_type_map,
)

__all__ = [
    "FOUL_TYPES",
    "GAME_TYPES",
    "STATE_ZONES",
    "first_present",
    "foul_type_map",
    "game_type_map",
    "present",
    "strip_ws",
    "text_or_null",
]
