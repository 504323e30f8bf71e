"""Column-name styles."""

from __future__ import annotations

import re

_CASE_CHANGE = re.compile(r"(?<=[a-z])(?=[A-Z])")
_SEPARATORS = re.compile(r"[\s\-]+")


def snake_case(name: str) -> str:
    """``Route ID`` -> ``route_id``, ``ClimberId`` -> ``climber_id``, ``route_id`` unchanged.

    Splits at spaces, hyphens and lower-to-upper case changes, lower-cases the
    parts and joins them with ``_``.
    """
    parts = []
    for chunk in _SEPARATORS.split(name.strip()):
        parts.extend(p for p in _CASE_CHANGE.split(chunk) if p)
    return "_".join(p.lower() for p in parts)


def all_caps(name: str) -> str:
    """``ClimberId`` -> ``CLIMBER_ID``."""
    return snake_case(name).upper()
