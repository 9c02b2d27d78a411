"""The standard parameters of the packaged queries.

One channel (gas, ``GDT``), November 2025 at +01:00 as the range, the tag
exclusions (key ``asset``, value ``channel``), ``zipCode`` as the lookup key
and 2025 as the calendar year.
"""

from __future__ import annotations

from ..functions.time import Period

CHANNEL = "GDT"
PERIOD = Period.parse("2025-11-01T00:00+01:00", "2025-12-01T00:00+01:00")
YEAR = 2025
LOOKUP_KEY = "zipCode"
PAIR_KEYS = ("zipCode", "segment")
TOP_K = 10
LATENESS_HOURS = 24
HEAVY_SHARE = 0.01
