"""Text rules on alert headers and the display strings of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.config import Policy


def facility_noise(header: Column, policy: Policy) -> Column:
    """True when a header is a parking or garage notice that names no line early on.

    Both tests ignore case and have no word boundaries; a null header is not noise.
    """
    mentions_facility = header.rlike("(?i)(" + policy.facility_pattern + ")")
    early = F.substring(header, 1, policy.line_mention_chars)
    mentions_line_early = early.rlike("(?i)(" + policy.line_name_pattern + ")")
    return F.coalesce(mentions_facility & ~mentions_line_early, F.lit(False))


def signed_minutes(sec: Column) -> Column:
    """'+1.0 min' / '-0.5 min' from seconds; zero gets '+'; null gives null."""
    sign = F.when(sec < 0, F.lit("-")).otherwise(F.lit("+"))
    minutes = F.round(F.abs(sec).cast("decimal(38,9)") / F.lit(60), 1)
    return F.when(sec.isNull(), None).otherwise(
        F.concat(sign, minutes.cast("decimal(38,1)").cast("string"), F.lit(" min"))
    )


def whole_minutes(sec: Column) -> Column:
    """'31 min' from seconds, rounded half up to whole minutes; null gives null."""
    minutes = F.round(sec.cast("decimal(38,9)") / F.lit(60), 0).cast("long")
    return F.when(sec.isNull(), None).otherwise(F.concat(minutes.cast("string"), F.lit(" min")))


def percent(p: Column) -> Column:
    """'80.0%' with one decimal, rounded half up; null gives null."""
    v = F.round(p.cast("decimal(38,9)"), 1)
    return F.when(p.isNull(), None).otherwise(F.concat(v.cast("decimal(38,1)").cast("string"), F.lit("%")))


def thousands(n: Column) -> Column:
    """'12,345' from a count; null gives null."""
    return F.when(n.isNull(), None).otherwise(F.format_number(n.cast("long"), 0))


def short_date(d: Column) -> Column:
    """'Mar 25, 24': English month abbreviation, unpadded day, two-digit year."""
    return F.date_format(d, "MMM d, yy")


def or_dash(s: Column) -> Column:
    """Display a missing value as an em dash."""
    return F.coalesce(s, F.lit("—"))
