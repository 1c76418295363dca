"""Column expressions shared by the jobs (all built-in Spark functions)."""

from carestar.functions.dates import date_parts, parse_iso_date, parse_us_date, year_diff
from carestar.functions.numbers import parse_number, safe_pct
from carestar.functions.rules import (
    age_band, capacity_tier, claim_decision, drug_type, paid_amount,
    severity_tier, severity_tier_alt,
)

__all__ = [
    "age_band", "capacity_tier", "claim_decision", "date_parts", "drug_type",
    "paid_amount", "parse_iso_date", "parse_number", "parse_us_date", "safe_pct",
    "severity_tier", "severity_tier_alt", "year_diff",
]
