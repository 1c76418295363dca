"""Plain-Python statements of the extraction and parsing rules, used as
brute-force checks in tests (small inputs only)."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

PLAIN = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _reject_constant(name):
    raise ValueError(name)


def parse_doc(text):
    try:
        return True, json.loads(text, parse_float=Decimal, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None


def loaded_docs(rows):
    """rows: (source_file, raw_json) -> parsed documents of whole files."""
    parsed = [(f, *parse_doc(t)) for f, t in rows]
    bad = {f for f, ok, _ in parsed if not ok}
    return [(f, d) for f, ok, d in parsed if f not in bad]


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, Decimal)):
        return str(v)
    return json.dumps(v)


def entries(docs):
    for _, d in docs:
        if not isinstance(d, dict) or not isinstance(d.get("entry"), list):
            continue
        for e in d["entry"]:
            r = e.get("resource") if isinstance(e, dict) else None
            yield _text(d.get("id")), (r if isinstance(r, dict) else {})


def iso_date(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def number(text, scale):
    t = text.strip(" ")
    if not PLAIN.match(t):
        return None
    try:
        return Decimal(t).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def billed(resource):
    total = resource.get("total")
    v = total.get("value") if isinstance(total, dict) else None
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, Decimal)):
        out = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    elif isinstance(v, str):
        out = number(v, 2)
    else:
        return None
    if out is None or abs(out) >= Decimal(10) ** 12:
        return None
    return out


def claims(docs):
    out = []
    for _, r in entries(docs):
        if r.get("resourceType") != "Claim" or r.get("id") is None:
            continue
        b = billed(r)
        if b is None or b <= 0:
            continue
        patient = r.get("patient")
        ref = _text(patient.get("reference")) if isinstance(patient, dict) else None
        created = _text(r.get("created"))
        out.append((_text(r.get("id")), None if ref is None else ref.replace("urn:uuid:", ""),
                    iso_date(created[:10]) if created is not None else None, b,
                    _text(r.get("status"))))
    return out


def patients(docs):
    return [(_text(r.get("id")), _text(r.get("gender")), iso_date(r.get("birthDate")))
            for _, r in entries(docs) if r.get("resourceType") == "Patient"]


def conditions(docs):
    out = []
    for _, r in entries(docs):
        if r.get("resourceType") != "Condition":
            continue
        code = r.get("code") if isinstance(r.get("code"), dict) else {}
        coding = code.get("coding")
        first = coding[0] if isinstance(coding, list) and coding and isinstance(coding[0], dict) else {}
        out.append((_text(r.get("id")), _text(first.get("code")), _text(code.get("text"))))
    return out


def csv_fields(line):
    """Split one line by the quoting rule; None if the quoting is broken.

    Unquoted empty and \\N fields are None; quoted fields keep their text.
    """
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
            if i < n and line[i] != ",":
                return None
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            raw = line[i:j]
            fields.append(None if raw in ("", "\\N") else raw)
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(None)
            return fields


def scd2_simulate(runs, key, tracked, has_eff_to=True, on_insert=None):
    """Brute-force type-2 loads over dict rows.

    runs: list of (as_of, [row dict, ...]). Returns the version dicts in
    insertion order (each with eff_from, eff_to, is_current).
    """
    out = []
    for as_of, source in runs:
        for r in out:
            if not r["is_current"] or r[key] is None:
                continue
            if any(s[key] == r[key] and any(s[t] != r[t] for t in tracked) for s in source):
                r["is_current"] = False
                if has_eff_to:
                    r["eff_to"] = as_of - dt.timedelta(days=1)
        live = {r[key] for r in out if r["is_current"] and r[key] is not None}
        for s in source:
            if s[key] is None or s[key] not in live:
                row = dict(s, eff_from=as_of, is_current=True)
                if has_eff_to:
                    row["eff_to"] = dt.date(9999, 12, 31)
                if on_insert:
                    row.update(on_insert(row, as_of))
                out.append(row)
    return out


def age_band(birth, as_of):
    if birth is None:
        return "60+"
    years = as_of.year - birth.year
    return "0-17" if years < 18 else "18-39" if years < 40 else "40-59" if years < 60 else "60+"


def adjudicate(claim):
    """(billed, paid, decision) in whole units for one extracted claim."""
    cid, pid, day, billed, status = claim
    decision = {"active": "APPROVED", "cancelled": "DENIED"}.get(status, "PENDING")
    paid = (billed * Decimal("0.85")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) \
        if decision == "APPROVED" else Decimal(0)
    return _whole(billed), _whole(paid), decision


def _whole(v):
    return v.quantize(Decimal(1), rounding=ROUND_HALF_UP)
