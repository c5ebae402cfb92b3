"""Risk levels, bands and the readable text of driver reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabrisk import config


def score_level(score: Column) -> Column:
    """Driver risk level on the rounded 10-80 score; NULL with the score."""
    expr = None
    for bound, label in config.SCORE_LEVELS:
        cond = score < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(score.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(config.TOP_SCORE_LEVEL)
    )


def operation_band(risk: Column) -> Column:
    """Band of a 0-1 zone risk; values above 1 are High, NULL stays NULL."""
    expr = None
    for bound, label in config.OPERATION_BANDS:
        cond = risk < F.lit(bound).cast("decimal(10,4)")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(risk.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(config.TOP_OPERATION_BAND)
    )


def zone_list_text(zones: Column) -> Column:
    """``Name (Zone 7), Other (Zone 9)`` from an array of (zone_id, zone_name) sorted by id."""
    return F.array_join(
        F.transform(zones, lambda z: F.format_string("%s (Zone %d)", z["zone_name"], z["zone_id"])),
        ", ",
    )


def hour_list_text(hours: Column) -> Column:
    """``7:00, 17:00`` from a sorted array of hours."""
    return F.array_join(F.transform(hours, lambda h: F.format_string("%d:00", h)), ", ")


def report_message(name: Column, zones_text: Column, hours_text: Column, score: Column, level: Column) -> Column:
    """The driver's result in one line, with where and when it was earned."""
    return F.format_string(
        "%s: %s risk, %s points on the 10-80 scale, from trips picked up in %s at %s.",
        name,
        level,
        score.cast("string"),
        zones_text,
        hours_text,
    )


def report_explanation(
    zone_count: Column,
    zones_text: Column,
    hours_text: Column,
    trips: Column,
    score: Column,
    level: Column,
) -> Column:
    """The calculation behind the score, with the driver's own figures."""
    return F.format_string(
        "%s = 10 + 70 x the mean zone-hour risk (0 to 1) of %d trips, every trip counting once. "
        "They started in %d zones (%s), at these hours: %s. %s covers this score.",
        score.cast("string"),
        trips,
        zone_count,
        zones_text,
        hours_text,
        level,
    )
