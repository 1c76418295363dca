"""Format-preserving pseudonyms for personal data, by keyed Feistel permutations.

Everything here is a Spark SQL expression: texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.rows import bind

ROUNDS = 10
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# What counts as personal data, in the order in which a match is tried.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ipv4": rf"(?<![A-Za-z0-9.]){OCTET}(?:\.{OCTET}){{3}}(?![A-Za-z0-9]|\.\d)",
    "phone": r"(?<![A-Za-z0-9+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?![A-Za-z0-9])"
             r"|(?<![A-Za-z0-9(])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![A-Za-z0-9])",
    "date": r"(?<![A-Za-z0-9.-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d?(?<dot>[./])\d\d?\k<dot>(?:19|20)\d\d)(?![A-Za-z0-9-])",
    "card": r"(?<![A-Za-z0-9])(?:\d{13,19}|\d{4}(?<gap>[ -])\d{4}\k<gap>\d{4}\k<gap>\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?![A-Za-z0-9])",
}
ANY = "|".join(PATTERNS.values())
# Dates from 1900 to 2099 are 73,049 days, which is 17 times 4,297.
FIRST_DAY, DAY_PARTS = "1900-01-01", (17, 4297)


def _keyed(key: str, *parts: Column) -> Column:
    """A pseudo-random number below 2**48 from the key and the parts."""
    text = F.concat_ws(":", F.lit(key), *(p.cast("string") for p in parts))
    return F.conv(F.substring(F.sha2(text, 256), 1, 12), 16, 10).cast("long")


def feistel(left: Column, right: Column, high: Column, low: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs ``left < high``, ``right < low``.

    A Feistel network whose halves may differ in size: rounds by turns add to
    one half a keyed function of the other, so every step can be undone.
    """
    def turn(state: Column, step: Column) -> Column:
        odd = step % 2 == 1
        return F.struct(
            F.when(odd, (state["left"] + _keyed(key, F.lit(kind), step, state["right"])) % high)
            .otherwise(state["left"]).alias("left"),
            F.when(odd, state["right"])
            .otherwise((state["right"] + _keyed(key, F.lit(kind), step, state["left"])) % low).alias("right"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)),
                       F.struct(left.cast("long").alias("left"), right.cast("long").alias("right")), turn)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _power(digits: Column) -> Column:
    """Ten to the power of a small number, exactly."""
    return F.rpad(F.lit("1"), (digits + 1).cast("int"), F.lit("0")).cast("long")


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the strings of as many digits."""
    size = F.length(digits)
    left = F.floor(size / 2).cast("int")
    halves = feistel(F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, size - left),
                     _power(left), _power(size - left), key, kind)
    return bind(halves, lambda h: F.concat(F.lpad(h["left"].cast("string"), left, F.lit("0")),
                                           F.lpad(h["right"].cast("string"), size - left, F.lit("0"))))


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order by ``digits``."""
    return F.array_join(F.transform(F.split(shape, ""), lambda char, i: F.when(
        char.rlike(r"\d"), F.substring(digits, F.length(_digits(F.substring(shape, F.lit(1), i + 1))), F.lit(1)))
        .otherwise(char)), "")


def check_digit(body: Column) -> Column:
    """The Luhn digit that completes a card number."""
    def weigh(digit: Column, i: Column) -> Column:
        twice = 2 * digit.cast("int")
        return F.when(i % 2 == 0, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(digit.cast("int"))

    total = F.aggregate(F.transform(F.split(F.reverse(body), ""), weigh), F.lit(0), lambda a, b: a + b)
    return ((10 - total % 10) % 10).cast("string")


def _card(text: Column, key: str) -> Column:
    def permuted(digits: Column) -> Column:
        body = F.substring(digits, F.lit(1), F.length(digits) - 1)
        return F.when(check_digit(body) == F.substring(digits, -1, 1), bind(
            permute_digits(body, key, "card"), lambda new: _refill(text, F.concat(new, check_digit(new)))))

    return F.coalesce(bind(_digits(text), permuted), text)


def _phone(text: Column, key: str) -> Column:
    """Permutes all digits after the country code, which needs a leading plus sign."""
    code = F.when(text.startswith("+"), F.greatest(
        F.length(F.regexp_extract(text, r"^\+(\d{1,3})\D", 1)), F.lit(1))).otherwise(0)
    return bind(F.struct(_digits(text).alias("all"), code.alias("code")), lambda x: _refill(text, F.concat(
        F.substring(x["all"], F.lit(1), x["code"]),
        permute_digits(F.substring(x["all"], x["code"] + 1, F.length(x["all"])), key, "phone"))))


def _ipv4(text: Column, key: str) -> Column:
    def join(parts: Column) -> Column:
        number = [parts[i].cast("long") for i in range(4)]
        return bind(feistel(number[0] * 256 + number[1], number[2] * 256 + number[3], F.lit(65536), F.lit(65536),
                            key, "ipv4"),
                    lambda h: F.concat_ws(".", *(F.floor(half / 256).cast("string") if first else
                                                 (half % 256).cast("string")
                                                 for half in (h["left"], h["right"]) for first in (True, False))))
    return bind(F.split(text, r"\."), join)


def _date_as(text: Column, pattern: str, written: str, key: str) -> Column:
    """The pseudonym of a date in one format; null if the text is no date in it."""
    first = F.lit(FIRST_DAY).cast("date")
    high, low = DAY_PARTS

    def permuted(day: Column) -> Column:
        halves = feistel(F.floor(day / low), day % low, F.lit(high), F.lit(low), key, "date")
        return F.when(day.isNotNull(), bind(halves, lambda h: F.date_format(
            F.date_add(first, (h["left"] * low + h["right"]).cast("int")), written)))

    return bind(F.datediff(F.try_to_timestamp(text, F.lit(pattern)).cast("date"), first), permuted)


def _date(text: Column, key: str) -> Column:
    """Permutes the dates from 1900 to 2099; month first, unless only day first is a date."""
    return F.coalesce(F.when(text.contains("-"), _date_as(text, "yyyy-MM-dd", "yyyy-MM-dd", key)),
                      F.when(text.contains("."), _date_as(text, "d.M.yyyy", "dd.MM.yyyy", key)),
                      F.when(text.contains("/"), _date_as(text, "M/d/yyyy", "MM/dd/yyyy", key)),
                      F.when(text.contains("/"), _date_as(text, "d/M/yyyy", "dd/MM/yyyy", key)), text)


def _email(text: Column, key: str) -> Column:
    """An address of the same form; letters have no fixed range to permute, so a keyed digest names it."""
    return F.concat(F.lit("user-"), F.substring(F.sha2(F.concat_ws(":", F.lit(key), F.lit("email"), F.lower(text)), 256),
                                                1, 16), F.lit("@example.com"))


def pseudonym(text: Column, key: str) -> Column:
    """The pseudonym of one match; a number that fails validation stays as it is."""
    chosen = F.when(text.contains("@"), _email(text, key))
    for kind, replace in (("ipv4", _ipv4), ("phone", _phone), ("date", _date), ("card", _card)):
        chosen = chosen.when(text.rlike(f"^(?:{PATTERNS[kind]})$"), replace(text, key))
    return chosen.otherwise(text)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """Replace e-mail and IPv4 addresses, phone and card numbers and dates in every whole text.

    Under one ``key`` equal values get equal pseudonyms in all documents, and
    different numbers of one format different ones, so links between documents
    hold. Card numbers must pass their check digit, and their pseudonyms do;
    octets, dates and country codes stay valid. Other text is not touched.

    Returns the columns of ``docs``; ``count_col`` names a further one with the
    number of values that have the form of one of these, also those that stay as
    they are because their check digit or range is wrong. A null text stays null
    and has none. Repeated rows are treated alike, and an empty table gives no rows.
    """
    text = F.col("row")[text_col]
    # Texts without a digit or an at sign, which are most, skip the search.
    found = F.when(text.rlike(r"[0-9@]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    rows = docs.select(F.struct("*").alias("row")).withColumn("found", found)
    replaced = F.when(F.size("found") > 0, F.array_join(F.zip_with(
        F.split(text, ANY, -1), F.transform("found", lambda match: pseudonym(match, key)),
        lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")).otherwise(text)
    columns = [replaced.alias(name) if name == text_col else F.col("row")[name].alias(name) for name in docs.columns]
    if count_col:
        columns.append(F.coalesce(F.size("found"), F.lit(0)).alias(count_col))
    return rows.select(*columns)
