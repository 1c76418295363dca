"""Patient bundles: JSON documents held as Spark variants.

A document is loaded only if every document of its file is valid JSON (a
file with a malformed document contributes nothing). Resources are read with
``try_variant_get`` so a field of the wrong type gives NULL instead of failing
the job, and JSON keys are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.dates import parse_iso_date
from carestar.functions.numbers import parse_number
from carestar.operators.joins import bounded_broadcast

BILLED = "decimal(14,2)"
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
# Where a bundle's entry holds its resource.
_RESOURCE = "$.resource"


def _get(v: Column, path: str, typ: str = "string") -> Column:
    return F.try_variant_get(v, path, typ)


# Marker closing the array a document is parsed in, and the same marker as a
# JSON literal. It holds NUL characters, which raw JSON text can only write
# as escapes.
_END = "\u0000end of document\u0000"
_END_LITERAL = '"\\u0000end of document\\u0000"'


# Shorter texts always fit into a variant (128 MiB), whose arrays of short
# numbers take up to three times the room of their text.
_SURELY_FITS = 32 << 20


def parse_document(text: Column, source: Column | None = None) -> tuple[Column, Column]:
    """(variant, is_valid) of a document's text.

    Valid means the whole text is exactly one JSON value, surrounding white
    space allowed. The JSON parser stops after the first complete value, so
    the text is parsed as ``[<text>, <end marker>]``: it is one whole value
    only if that array parses with the marker as its second and last
    element (trailing content, a second value or an early closing bracket in
    the text all break that).

    A valid document that is too large for a variant is not malformed: it
    stops the load with an error that names its file, if ``source`` gives it.
    """
    closed = F.concat(F.lit("["), text, F.lit("," + _END_LITERAL + "]"))
    too_large = ((F.octet_length(text) > _SURELY_FITS)
                 & (F.get_json_object(closed, "$[1]") == _END) & F.get_json_object(closed, "$[2]").isNull())
    wrapped = F.coalesce(F.try_parse_json(closed), F.when(too_large, F.raise_error(F.concat(
        F.lit("A valid JSON document is too large to load: "), F.lit("") if source is None else source)).cast("variant")))
    doc = F.try_variant_get(wrapped, "$[0]", "variant")
    valid = (wrapped.isNotNull()
             & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END))
             & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    return F.when(valid, doc), F.coalesce(valid, F.lit(False))


def document_checks(bundle_docs: DataFrame) -> DataFrame:
    """Each landed document with its parsed value and validity flag."""
    doc, ok = parse_document(F.col("raw_json"), F.col("source_file"))
    return bundle_docs.select("source_file", "load_time", doc.alias("doc"), ok.alias("valid"))


def bad_files(checked: DataFrame) -> DataFrame:
    """Files holding a malformed document, with document counts."""
    return (checked.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count_if(~F.col("valid")).alias("malformed"))
            .where(F.col("malformed") > 0))


def loaded_documents(bundle_docs: DataFrame, stage=None) -> DataFrame:
    """Parsed documents of the files that load whole.

    ``stage`` (optional) materialises the parsed documents, e.g. by writing
    them to a table, so each document is parsed once although it is read
    several times: for the per-file check and for the result. The per-file
    check shuffles only file names and flags. The bad files are counted first and,
    if they are few, sent to every task, so that documents are not shuffled.
    """
    checked = document_checks(bundle_docs)
    if stage is None:
        rejected = bad_files(checked).select("source_file")
    else:
        checked = stage(checked)
        rejected = bad_files(checked).select("source_file")
        few = bounded_broadcast(rejected)
        rejected = rejected if few is None else few
    return (checked.join(rejected, "source_file", "left_anti")
            .select("source_file", "load_time", "doc"))


def bundle_rows(documents: DataFrame) -> DataFrame:
    """The raw bundle table: whole document, top-level id, type and entry count.

    ``entry_count`` is NULL when ``entry`` is missing or not an array.
    """
    doc = F.col("doc")
    return documents.select(
        doc.alias("complete_raw"),
        _get(doc, "$.id").alias("patient_id"),
        _get(doc, "$.resourceType").alias("resource_type"),
        F.array_size(entry_array(doc)).cast("int").alias("entry_count"),
        "load_time", "source_file",
    )


def entry_array(doc: Column) -> Column:
    """A document's entries; NULL if ``entry`` is missing or not an array."""
    return _get(doc, "$.entry", "array<variant>")


def entries(bundles: DataFrame) -> DataFrame:
    """One row per element of each bundle's ``entry`` array, as ``entry``.

    A bundle whose ``entry`` is missing, empty or not an array gives no rows.
    """
    return bundles.select(
        F.col("patient_id").alias("bundle_id"), "load_time", "source_file",
        F.explode(entry_array(F.col("complete_raw"))).alias("entry"))


def _field(path: str) -> Column:
    """A field of an entry's resource as text.

    It is read by its whole path, since taking the resource out of the entry copies it,
    and Spark would do so again for every field and filter.
    """
    return _get(F.col("entry"), f"{_RESOURCE}.{path}")


def flatten_entries(bundles: DataFrame) -> DataFrame:
    return entries(bundles).select(
        "bundle_id",
        _field("id").alias("resource_id"),
        _field("resourceType").alias("resource_type"),
        _field("gender").alias("gender"),
        _field("birthDate").alias("birth_date"),
    )


def _of_type(entry_rows: DataFrame, resource_type: str) -> DataFrame:
    return entry_rows.where(_field("resourceType") == F.lit(resource_type))


def extract_patients(bundles: DataFrame, lineage: bool = False) -> DataFrame:
    """Patient resources: id, gender as written and a strict ISO birth date."""
    extra = ["load_time", "source_file"] if lineage else []
    return _of_type(entries(bundles), "Patient").select(
        _field("id").alias("patient_id"),
        _field("gender").alias("gender"),
        parse_iso_date(_field("birthDate")).alias("birth_date"),
        *extra,
    )


def extract_conditions(bundles: DataFrame) -> DataFrame:
    """Condition resources with their first coded diagnosis and text."""
    return _of_type(entries(bundles), "Condition").select(
        _field("id").alias("condition_id"),
        _field("code.coding[0].code").alias("diagnosis_code"),
        _field("code.text").alias("description"),
    )


def billed_value(holder: Column, resource: str = "$") -> Column:
    """``total.value`` as decimal(14,2), rounding half away from zero.

    JSON numbers and numeric strings convert; booleans, objects, words and
    values too large for the type give NULL. ``resource`` is the path of the resource in ``holder``.
    """
    path = f"{resource}.total.value"
    kind = F.schema_of_variant(_get(holder, path, "variant"))
    as_number = _get(holder, path, BILLED)
    as_text = parse_number(_get(holder, path), scale=2).try_cast(BILLED)
    return (F.when(kind.rlike(NUMERIC_VARIANT), as_number)
            .when(kind == "STRING", as_text))


def claim_amount(resource: Column) -> Column:
    """The billed value of a valid claim; NULL for any other resource."""
    billed = billed_value(resource)
    is_claim = (_get(resource, "$.resourceType") == "Claim") & _get(resource, "$.id").isNotNull()
    return F.when(is_claim & (billed > 0), billed)


def extract_claims(bundles: DataFrame, lineage: bool = False, details: bool = False) -> DataFrame:
    """Valid claims: an id and a billed value above zero.

    ``patient_id_raw`` drops every ``urn:uuid:`` prefix; ``claim_date`` is the
    first ten characters of ``created`` read as an ISO date, so the local
    date of a zoned timestamp is kept. ``details`` adds the hospital and the first
    diagnosis that the claim names, as written.
    """
    extra = ["bundle_id", "load_time", "source_file"] if lineage else []
    if details:
        extra += [F.regexp_replace(_field("provider.reference"), "^Organization/", "").alias("provider_ccn"),
                  _field("diagnosis[0].diagnosisCodeableConcept.coding[0].code").alias("diagnosis_code")]
    claims = _of_type(entries(bundles), "Claim").select(
        _field("id").alias("claim_id"),
        F.replace(_field("patient.reference"), F.lit("urn:uuid:"), F.lit("")).alias("patient_id_raw"),
        parse_iso_date(F.left(_field("created"), F.lit(10))).alias("claim_date"),
        billed_value(F.col("entry"), _RESOURCE).alias("billed_amount"),
        _field("status").alias("claim_status"),
        *extra,
    )
    return claims.where(F.col("claim_id").isNotNull() & (F.col("billed_amount") > 0))
