"""Business rules of the warehouse, as Column expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestar.functions.dates import year_diff

# Share of an approved bill that is paid.
PAID_RATE = Decimal("0.85")
# Flat share of beds assumed occupied.
OCCUPANCY_RATE = Decimal("0.75")

# Severity by the first character of the diagnosis code (loaded rule).
HIGH_CHAPTERS = ["I", "R", "J"]
MEDIUM_CHAPTERS = ["E", "K", "M"]
# Severity of the alternative preview rule.
ALT_HIGH_CHAPTERS = ["A", "B", "C"]
ALT_MED_CHAPTERS = ["D", "E", "F", "G", "H"]


def age_band(birth_date: Column, as_of: Column) -> Column:
    """Age band by calendar years between birth and the load date; an
    unknown birth date falls in ``60+``."""
    years = year_diff(birth_date, as_of)
    return (F.when(years < 18, "0-17")
            .when(years < 40, "18-39")
            .when(years < 60, "40-59")
            .otherwise("60+"))


def claim_decision(status: Column) -> Column:
    """``active`` is approved and ``cancelled`` denied, exactly as written;
    anything else (other case, blanks, NULL) is pending."""
    return (F.when(status == "active", "APPROVED")
            .when(status == "cancelled", "DENIED")
            .otherwise("PENDING"))


def paid_amount(billed_cents: Column, decision: Column, rate: Decimal = PAID_RATE) -> Column:
    """Approved claims pay ``billed * rate`` rounded to cents; others pay 0."""
    paid = F.round(billed_cents * F.lit(rate), 2)
    return F.when(decision == "APPROVED", paid).otherwise(F.lit(Decimal("0.00")))


def capacity_tier(pct: Column) -> Column:
    """Tier by occupancy percentage; unknown occupancy is ``CRITICAL``."""
    return (F.when(pct >= 85, "OVER CAPACITY")
            .when(pct >= 70, "OPTIMAL")
            .when(pct >= 50, "UNDER UTILIZED")
            .otherwise("CRITICAL"))


def drug_type(brand: Column, generic: Column) -> Column:
    """``GENERIC`` when brand and generic names are exactly equal."""
    return F.when(brand == generic, "GENERIC").otherwise("BRANDED")


def severity_tier(chapter: Column) -> Column:
    """Severity of the loaded rule (case-sensitive)."""
    return (F.when(chapter.isin(HIGH_CHAPTERS), "HIGH")
            .when(chapter.isin(MEDIUM_CHAPTERS), "MEDIUM")
            .otherwise("LOW"))


def severity_tier_alt(chapter: Column) -> Column:
    """Severity of the alternative preview rule (case-sensitive)."""
    return (F.when(chapter.isin(ALT_HIGH_CHAPTERS), "HIGH")
            .when(chapter.isin(ALT_MED_CHAPTERS), "MED")
            .otherwise("LOW"))
