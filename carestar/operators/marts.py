"""Gold marts and the dashboard roll-ups over them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions import capacity_tier, drug_type, parse_number, parse_us_date, safe_pct
from carestar.functions.numbers import WHOLE
from carestar.operators.dims import current
from carestar.operators.facts import capacity_measures
from carestar.operators.joins import lookup
from carestar.sources.raw import DRUG_FIELDS

SUMMARY_GROUPS = ("year", "month", "quarter", "month_name", "claim_decision", "gender",
                  "age_band", "insurance_tier", "state_code", "type_of_control",
                  "severity_tier", "chapter")


def claims_summary(fact_claims: DataFrame, patient_dim: DataFrame, date_dim: DataFrame,
                   facility_dim: DataFrame | None = None,
                   diagnosis_dim: DataFrame | None = None) -> DataFrame:
    """Claims, patients, money and rates per month, decision and attributes.

    Facts keep their rows when a dimension has no current match (the
    attributes are NULL). Leave out the facility and diagnosis dimensions where
    claims carry no such keys: their attributes are then NULL without a lookup.
    """
    patients = current(patient_dim).select(
        F.col("patient_sk").alias("__psk"), "gender", "age_band", "insurance_tier")
    dates = date_dim.select(F.col("date_sk").alias("__dsk"), "year", "month", "quarter", "month_name")
    rows = fact_claims.select("patient_sk", "date_sk", "facility_sk", "diag_sk", "billed_amount",
                              "paid_amount", "claim_decision")
    rows = lookup(rows, patients, "patient_sk", "__psk")
    rows = lookup(rows, dates, "date_sk", "__dsk")
    rows = _attributes(rows, "facility_sk", facility_dim if facility_dim is None else current(facility_dim),
                       ("state_code", "type_of_control"))
    rows = _attributes(rows, "diag_sk", diagnosis_dim, ("severity_tier", "chapter"))
    agg = rows.groupBy(*SUMMARY_GROUPS).agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_distinct("patient_sk").alias("unique_patients"),
        F.sum("billed_amount").cast(WHOLE).alias("total_billed"),
        F.sum("paid_amount").cast(WHOLE).alias("total_paid"),
        F.count_if(F.col("claim_decision") == "DENIED").alias("__denied"),
    )
    return agg.select(
        *SUMMARY_GROUPS, "total_claims", "unique_patients", "total_billed", "total_paid",
        safe_pct(F.col("__denied"), F.col("total_claims")).alias("denial_rate_pct"),
        safe_pct(F.col("total_paid"), F.col("total_billed")).alias("collection_rate_pct"))


def _attributes(rows: DataFrame, key: str, dim: DataFrame | None, names: tuple[str, ...]) -> DataFrame:
    """``rows`` with text attributes of a dimension, all NULL without one."""
    if dim is None:
        return rows.withColumns({name: F.lit(None).cast("string") for name in names})
    return lookup(rows, dim.select(F.col(key).alias("__key"), *names), key, "__key")


def claims_by_month(summary: DataFrame) -> DataFrame:
    """Per year and month: summary rows (not claims), billed and paid."""
    return summary.groupBy("year", "month", "month_name").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("total_billed").cast(WHOLE).alias("total_billed"),
        F.sum("total_paid").cast(WHOLE).alias("total_paid"))


def monthly_trend(by_month: DataFrame) -> DataFrame:
    """Year, month name and totals in calendar order, unknown months last."""
    return (by_month.orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())
            .select("year", "month_name", "total_claims", "total_billed", "total_paid"))


def prescriber_sums(drug_data: DataFrame) -> DataFrame:
    """Claims, cost and beneficiaries by prescriber and drug, each raw value rounded to a whole number.

    A map-side partial aggregate, which also collapses the dominant prescribers. Sums of
    different rows can be stored and added up later.
    """
    return drug_data.groupBy("prscrbr_npi", "brnd_name", "gnrc_name").agg(
        F.sum(parse_number("tot_clms")).cast(WHOLE).alias("__clms"),
        F.sum(parse_number("tot_drug_cst")).cast(WHOLE).alias("__cost"),
        F.sum(parse_number("tot_benes")).cast(WHOLE).alias("__benes"))


def add_up(sums: DataFrame, single: bool = False) -> DataFrame:
    """Stored sums of several batches as one row a prescriber and drug.

    The sums of a ``single`` batch are that already.
    """
    if single:
        return sums
    return sums.groupBy("prscrbr_npi", "brnd_name", "gnrc_name").agg(
        *(F.sum(name).cast(WHOLE).alias(name) for name in ("__clms", "__cost", "__benes")))


def drug_analytics(drug_data: DataFrame, physician_dim: DataFrame) -> DataFrame:
    """Claims, cost and beneficiaries by drug and the prescriber's current
    specialty and state, from raw rows."""
    return drug_mart(prescriber_sums(drug_data), physician_dim)


def drug_mart(per_prescriber: DataFrame, physician_dim: DataFrame) -> DataFrame:
    """The drug mart from sums by prescriber and drug.

    Sums are matched to the prescriber versions that are current now, so a prescriber who
    changed takes all earlier prescriptions along.
    """
    prescribers = current(physician_dim).select(
        F.col("npi").alias("__npi"), F.col("prscrbr_type").alias("specialty"),
        F.col("prscrbr_state").alias("state"))
    rows = lookup(per_prescriber, prescribers, "prscrbr_npi", "__npi")
    agg = rows.groupBy(F.col("brnd_name").alias("brand_name"),
                       F.col("gnrc_name").alias("generic_name"), "specialty", "state").agg(
        F.sum("__clms").cast(WHOLE).alias("total_claims"),
        F.sum("__cost").cast(WHOLE).alias("total_cost"),
        F.sum("__benes").cast(WHOLE).alias("total_benes"))
    return agg.select("brand_name", "generic_name", "specialty", "state",
                      drug_type(F.col("brand_name"), F.col("generic_name")).alias("drug_type"),
                      "total_claims", "total_cost", "total_benes")


def drug_cost_by_year(drug_data: DataFrame) -> DataFrame:
    """Yearly cost of each drug, and its growth since the latest earlier year that has it.

    The year is the folder that the prescriptions landed in. Lines of a year that are
    equal in all data fields count once, whichever files they came from; they are compared by a
    digest, so that whole lines are not shuffled.
    """
    fields = F.to_json(F.struct(*DRUG_FIELDS), {"ignoreNullFields": "false"})
    year = F.nullif(F.regexp_extract("source_file", "^MUP_CSV/([0-9]{4})/", 1), F.lit("")).cast("int")
    lines = drug_data.select(
        year.alias("data_year"), F.unhex(F.sha2(fields, 256)).alias("line"), F.col("gnrc_name").alias("generic_name"), "prscrbr_npi",
        parse_number("tot_clms").alias("claims"), parse_number("tot_drug_cst").alias("cost")).distinct()
    years = lines.groupBy("data_year", "generic_name").agg(
        F.count_distinct("prscrbr_npi").alias("prescribers"), F.sum("claims").cast(WHOLE).alias("total_claims"),
        F.sum("cost").cast(WHOLE).alias("total_cost"))
    known = F.col("data_year").isNotNull()
    # A drug has one row a year.
    by_year = Window.partitionBy("generic_name", known).orderBy("data_year")
    previous = F.when(known, F.lag("total_cost").over(by_year))
    growth = (F.col("total_cost") - F.col("previous_cost")).cast("double") * 100 / F.nullif(F.col("previous_cost").cast("double"), F.lit(0.0))
    return years.withColumn("previous_cost", previous).withColumn("growth_pct", growth).select(
        "data_year", "generic_name", "prescribers", "total_claims", "total_cost", "previous_cost", "growth_pct")


def dashboard_figures(claims_mart: DataFrame, patient_mart: DataFrame, drug_mart: DataFrame, capacity_mart: DataFrame) -> DataFrame:
    """The headline figures of the four marts, a row each; every mart is read once."""
    def total(name: str) -> Column:
        return F.sum(name).cast(WHOLE)

    claims, billed, paid = map(total, ("total_claims", "total_billed", "total_paid"))
    denied = F.coalesce(F.sum(F.when(F.col("claim_decision") == "DENIED", F.col("total_claims"))), F.lit(0))
    over = F.when(F.col("capacity_tier") == "OVER CAPACITY", F.col("provider_ccn"))
    figures = [
        (claims_mart, {"claims": claims, "billed": billed, "paid": paid, "denial_rate_pct": safe_pct(denied, claims),
                       "collection_rate_pct": safe_pct(paid, billed)}),
        (patient_mart, {"patients": F.count_distinct("patient_id")}),
        (drug_mart, {"drug_claims": total("total_claims"), "drug_cost": total("total_cost"), "drug_benes": total("total_benes")}),
        (capacity_mart, {"facilities": F.count_distinct("provider_ccn"), "facilities_over_capacity": F.count_distinct(over)}),
    ]
    rows = [mart.agg(*(value.cast("decimal(38,2)").alias(kpi) for kpi, value in named.items()))
            .unpivot([], list(named), "kpi", "value") for mart, named in figures]
    return reduce(DataFrame.unionByName, rows)


def capacity_kpi(fact_capacity: DataFrame, facility_dim: DataFrame, date_dim: DataFrame,
                 hospital_cost: DataFrame) -> DataFrame:
    """Each capacity fact with facility attributes, licensed beds from every
    raw report of the facility, fiscal year and tier."""
    facilities = current(facility_dim).select(
        F.col("facility_sk").alias("__fsk"), "provider_ccn", "facility_name", "state_code",
        "type_of_control")
    dates = date_dim.select(F.col("date_sk").alias("__dsk"), F.col("year").alias("fiscal_year"))
    licensed = hospital_cost.select(F.col("provider_ccn").alias("__ccn"),
                                    parse_number("number_of_beds").alias("licensed_beds"))
    rows = lookup(fact_capacity, facilities, "facility_sk", "__fsk")
    rows = lookup(rows, dates, "date_sk", "__dsk")
    rows = lookup(rows, licensed, "provider_ccn", "__ccn")
    return rows.select(
        "provider_ccn", "facility_name", "state_code", "type_of_control", "licensed_beds",
        "fiscal_year", "staffed_beds", "occupied_beds", "occupancy_pct",
        F.col("occupancy_pct").alias("occupancy_pct_rounded"),
        capacity_tier(F.col("occupancy_pct")).alias("capacity_tier"))


def patient_summary(patient_dim: DataFrame, fact_claims: DataFrame) -> DataFrame:
    """Every current patient version with its claim count, money and denials.

    Facts are aggregated per patient key before the join, so the join sees
    one row per key.
    """
    per_key = (fact_claims.where(F.col("patient_sk").isNotNull()).groupBy("patient_sk").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("billed_amount").cast(WHOLE).alias("total_billed"),
        F.sum("paid_amount").cast(WHOLE).alias("total_paid"),
        F.count_if(F.col("claim_decision") == "DENIED").alias("__denied")))
    patients = current(patient_dim).select("patient_sk", "patient_id", "gender", "birth_date",
                                           "age_band", "insurance_tier")
    rows = patients.join(per_key, "patient_sk", "left")
    return rows.select("patient_sk", "patient_id", "gender", "birth_date", "age_band",
                       "insurance_tier", F.coalesce("__n", F.lit(0)).alias("total_claims"),
                       "total_billed", "total_paid",
                       F.coalesce("__denied", F.lit(0)).alias("total_denied"))


def billed_by_age_band(summary: DataFrame) -> DataFrame:
    return summary.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("summary_rows"),
        F.sum("total_billed").cast(WHOLE).alias("total_billed"))


def claims_by_decision(summary: DataFrame) -> DataFrame:
    return summary.groupBy("claim_decision").agg(
        F.count(F.lit(1)).alias("summary_rows"),
        F.sum("total_claims").cast("bigint").alias("total_claims"))


def benes_by_specialty(drug_mart: DataFrame) -> DataFrame:
    """Beneficiaries per specialty, largest first (unknown totals lead)."""
    agg = drug_mart.groupBy("specialty").agg(
        F.sum("total_benes").cast(WHOLE).alias("total_benes"),
        F.count(F.lit(1)).alias("mart_rows"))
    return agg.orderBy(F.col("total_benes").desc_nulls_first(), F.col("specialty").asc_nulls_last())


def capacity_tier_counts(kpi: DataFrame) -> DataFrame:
    return kpi.groupBy("state_code", "capacity_tier").agg(
        F.count(F.lit(1)).alias("kpi_rows"),
        F.sum("staffed_beds").cast(WHOLE).alias("staffed_beds"),
        F.count_distinct("provider_ccn").alias("distinct_facilities"))


def spend_by_drug_type(drug_mart: DataFrame) -> DataFrame:
    """Claims and cost per specialty and drug type; ``drugs`` counts distinct
    (brand, generic) pairs, a pair with a NULL name included."""
    return drug_mart.groupBy("specialty", "drug_type").agg(
        F.sum("total_claims").cast(WHOLE).alias("total_claims"),
        F.sum("total_cost").cast(WHOLE).alias("total_cost"),
        F.count_distinct(F.struct("brand_name", "generic_name")).alias("drugs"))


def top_patients_by_billed(patient_mart: DataFrame, k: int = 100) -> DataFrame:
    """The k patient rows with the highest billed totals (a top-k report)."""
    return (patient_mart.orderBy(F.col("total_billed").desc_nulls_last(),
                                 F.col("patient_id").asc_nulls_last(),
                                 F.col("total_claims").desc())
            .limit(k)
            .select("patient_id", "total_claims", "total_billed", "total_paid", "total_denied"))


def drug_spend_by_state(fact_drug_spend: DataFrame, physician_dim: DataFrame) -> DataFrame:
    """The drug-spend fact by the prescriber's state and the type of drug.

    Rows are summed for each prescriber before states are looked up, so that
    the join sees a few rows a prescriber instead of every prescription.
    """
    sums = ("total_claims", "total_drug_cost", "total_benes")
    each = (fact_drug_spend.groupBy("physician_sk", drug_type(F.col("brand_name"), F.col("generic_name")).alias("drug_type"))
            .agg(F.count("*").alias("fact_rows"), *(F.sum(c).alias(c) for c in sums)))
    prescribers = physician_dim.select(F.col("physician_sk").alias("__sk"), F.col("prscrbr_state").alias("state"), "npi")
    return (lookup(each, prescribers, "physician_sk", "__sk").groupBy("state", "drug_type")
            .agg(F.sum("fact_rows").alias("fact_rows"), F.count_distinct("npi").alias("prescribers"),
                 *(F.sum(c).cast(WHOLE).alias(c) for c in sums)))


def capacity_by_fiscal_year(hospital_cost: DataFrame) -> DataFrame:
    """Beds and facilities by the fiscal year of each cost report and its capacity tier."""
    reports = (hospital_cost.select("provider_ccn", F.year(parse_us_date("fiscal_year_end_date")).alias("fiscal_year"),
                                    parse_number("number_of_beds").alias("beds"))
               .where("beds is not null").withColumns(capacity_measures(F.col("beds"))))
    return (reports.groupBy("fiscal_year", capacity_tier(F.col("occupancy_pct")).alias("capacity_tier"))
            .agg(F.count("*").alias("reports"), F.count_distinct("provider_ccn").alias("facilities"),
                 *(F.sum(c).cast(WHOLE).alias(c) for c in ("staffed_beds", "occupied_beds"))))


def current_claims(adjudicated: DataFrame, billed_cents: str = "billed_cents") -> DataFrame:
    """The latest submission of every claim, and how many there were.

    Submissions that were loaded together are ordered by their other fields, so
    the choice doesn't depend on the order of rows. Maxima are combined before
    the shuffle, however often a claim was sent.
    """
    order = ("load_time", "claim_status", "claim_date", billed_cents, "patient_id_raw")
    latest = F.max(F.struct(*order, "claim_decision", "billed_amount", "paid_amount")).alias("latest")
    return (adjudicated.groupBy("claim_id").agg(latest, F.count("*").alias("submissions"))
            .select("claim_id", *(f"latest.{c}" for c in ("patient_id_raw", "claim_date", "claim_status", "claim_decision",
                                                          "billed_amount", "paid_amount")),
                    "submissions", F.col("latest.load_time").alias("last_loaded")))
