"""Business rules of the occupancy warehouse, stated once.

Every value here decides a result, so the builds, checks and reports read
them from this module instead of repeating literals.
"""

from __future__ import annotations

# Raw zone name that marks the placeholder row of the register; only this
# exact text is dropped (case and surrounding spaces matter).
SENTINEL_ZONE_NAME = "Unknown"

# The two valid occupancy statuses, exact text.
OCCUPIED = "Occupied"
VACANT = "Vacant"
VALID_STATUSES = (OCCUPIED, VACANT)

# Wall-clock hours counted as peak: 07:00-09:59 and 17:00-19:59, every day.
PEAK_HOURS = (7, 8, 9, 17, 18, 19)

# Labels of the peak flag in reports.
PEAK_LABEL = "Peak hours"
OFF_PEAK_LABEL = "Off-peak"

# Declared maximum text lengths of the warehouse columns.
TEXT_LIMITS = (
    ("dim_zones.zone_name", "zone_name", 100),
    ("dim_zones.parking_area", "parking_area", 100),
    ("fact_occupancy.vehicle_type", "vehicle_type", 50),
    ("fact_occupancy.occupancy_status", "occupancy_status", 20),
    ("fact_occupancy.traffic_level", "traffic_level", 20),
)

# Tokens that CSV inputs use for a missing value.
MISSING_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "None")

# Unicode White_Space code points, stripped from both ends of zone names.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# Weekday names by Spark's dayofweek number (1 = Sunday ... 7 = Saturday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# How long a dashboard snapshot may be served before it is recomputed.
DASHBOARD_TTL_SECONDS = 60
