"""Category labels added to position reports during cleaning, and congestion levels."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.sql_text import case_when_sql

# Exclusive upper bound of each speed category, in m/s. Anything faster is VERY_FAST.
SPEED_LIMITS = {"SLOW": 50, "NORMAL": 200, "FAST": 350}

# Exclusive upper bound of each altitude zone, in metres. Anything higher is VERY_HIGH.
ALTITUDE_LIMITS = {"LOW": 3000, "MEDIUM": 9000, "HIGH": 12000}

# Inclusive (west, east, south, north) bounding boxes. They overlap, and the first match wins.
REGION_BOUNDING_BOXES = {
    "NORTH_AMERICA": (-130, -60, 10, 70),
    "EUROPE": (-15, 45, 35, 70),
    "ASIA": (60, 150, -10, 55),
    "SOUTH_AMERICA": (-80, -35, -55, 15),
    "AFRICA": (-20, 55, -35, 35),
    "OCEANIA": (110, 180, -50, -10),
}
REGIONS = (*REGION_BOUNDING_BOXES, "OTHER")

# Exclusive lower bound on the report count for each congestion level. Anything else is LOW.
CONGESTION_THRESHOLDS = {"VERY_HIGH": 500, "HIGH": 200, "MEDIUM": 50}


class CleaningRules(Enum):
    """The two supported sets of cleaning rules.

    The scheduled job labels null measurements UNKNOWN and flags negative speeds. The console rules
    do neither: a null measurement falls into the highest category and any speed is valid.
    """

    JOB = "job"
    CONSOLE = "console"


def _build_threshold_cases(
    column: str, limits: dict[str, int], rules: CleaningRules
) -> list[tuple[str, str]]:
    null_cases = (
        [(f"{column} IS NULL", "UNKNOWN")] if rules is CleaningRules.JOB else []
    )
    return null_cases + [
        (f"{column} < {limit}", label) for label, limit in limits.items()
    ]


def speed_category(rules: CleaningRules = CleaningRules.JOB) -> Column:
    return F.expr(
        case_when_sql(
            _build_threshold_cases("velocity", SPEED_LIMITS, rules), "VERY_FAST"
        )
    )


def altitude_zone(rules: CleaningRules = CleaningRules.JOB) -> Column:
    cases = [
        ("on_ground", "GROUND"),
        *_build_threshold_cases("baro_altitude", ALTITUDE_LIMITS, rules),
    ]
    return F.expr(case_when_sql(cases, "VERY_HIGH"))


def geographic_region() -> Column:
    in_bbox = (
        "longitude >= {} AND longitude <= {} AND latitude >= {} AND latitude <= {}"
    )
    cases = [
        (in_bbox.format(*bbox), region)
        for region, bbox in REGION_BOUNDING_BOXES.items()
    ]
    return F.expr(case_when_sql(cases, "OTHER"))


def data_quality_flag(rules: CleaningRules = CleaningRules.JOB) -> Column:
    """Return the quality flag. Only raw rows can be INVALID or NO_POSITION; cleaning drops them."""
    cases = [
        ("icao24 IS NULL OR origin_country IS NULL", "INVALID"),
        ("longitude IS NULL AND latitude IS NULL", "NO_POSITION"),
    ]
    if rules is CleaningRules.JOB:
        cases.append(("velocity < 0", "INVALID_SPEED"))
    return F.expr(case_when_sql(cases, "VALID"))


def speed_and_altitude_labels(
    rules: CleaningRules = CleaningRules.JOB,
) -> dict[str, Column]:
    """Return the label columns that depend on speed and altitude, keyed by column name."""
    return {
        "speed_category": speed_category(rules),
        "altitude_zone": altitude_zone(rules),
        "data_quality_flag": data_quality_flag(rules),
    }


def congestion_level(count: str = "flight_count") -> Column:
    cases = [
        (f"{count} > {threshold}", level)
        for level, threshold in CONGESTION_THRESHOLDS.items()
    ]
    return F.expr(f"{case_when_sql(cases, 'LOW')} AS congestion_level")
