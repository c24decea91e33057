"""Replacing personal numbers, dates and addresses by keyed pseudonyms of the same format.

Found values are validated first (checksums, octets, calendar dates). A
Feistel network then permutes the values of a format: the halves of a value
shift one another, character by character within digits or letters, so
separators and lengths stay, equal values get equal pseudonyms in every
document, and different ones stay different. All of it is built-in column
functions; nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
DAY_OR_MONTH_FIRST = r"\d{1,2}(?:\.\d{1,2}\.|/\d{1,2}/|-\d{1,2}-)\d{4}"
NATIONAL = "|".join([
    r"(?:\([2-9]\d{2}\) ?|[2-9]\d{2}[ .-])\d{3}[ .-]\d{4}(?!\d|-\d)",  # (415) 555-0134
    r"0[1-9](?:[ .-]\d{2}){4}(?!\d|[.-]\d)",  # 01 23 45 67 89
    r"(?:\(0[1-9]\d{1,4}\) ?|0[1-9]\d{1,4}(?: ?[/-] ?| ))\d{3,8}(?:[ -]\d{1,5})?(?!\d|[ -]\d{4})",  # 030 1234567
    r"[6-9]\d{2}(?: \d{3} (?!000)\d{3}| \d{2} \d{2} \d{2})(?! ?\d)",  # 612 34 56 78
])
# + and the country's code, which a pseudonym keeps
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# one alternative per kind, longest first; a match's kind is told from its form
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)",
    "date": r"(?<!\d)\d{4}-\d{2}-\d{2}(?!\d)",
    "written date": rf"(?<![\d./-]){DAY_OR_MONTH_FIRST}(?!\d|[./-]\d)",
    "phone": r"(?<![\d+])\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    "foreign phone": r"(?<![\d+])\+[2-9](?:[ ./-]?[()]?[ ]?\d){7,14}(?!\d)",
    "national phone": rf"(?<![\d+.,/-])(?<![\d+] )(?:{NATIONAL})",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
}
ANY = "|".join(PATTERNS.values())
FIRST_DAY, DAYS = "1900-01-01", 73049  # pseudonyms of dates lie in the years 1900 to 2099


def digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def luhn_sum(number: Column) -> Column:
    """Luhn sum of a digit string whose last digit is the check digit."""
    each = F.transform(
        F.split(F.reverse(number), ""),
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise((c.cast("int") * 2) % 10 + (c.cast("int") * 2 / 10).cast("int")),
    )
    return F.aggregate(each, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0)))


def shifted(part: Column, by: Column, key: str, turn: int, sign: int = 1) -> Column:
    """``part`` with each digit or letter moved within its kind by an amount keyed on ``by``."""

    def move(c: Column, i: Column) -> Column:
        amount = F.pmod(F.xxhash64(by, F.lit(key), F.lit(turn), i), F.lit(1_000_000)) * sign
        code = F.ascii(c)
        moved = lambda low, size: F.char(F.lit(low) + F.pmod(code - low + amount, F.lit(size)))
        return (
            F.when(c.between("0", "9"), moved(48, 10)).when(c.between("a", "z"), moved(97, 26)).when(c.between("A", "Z"), moved(65, 26)).otherwise(c)
        )

    return F.array_join(F.transform(F.split(part, ""), move), "")


def permuted(value: Column, key: str, invert: bool = False) -> Column:
    """Feistel permutation of the strings with the same length, separators and kinds of characters."""
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b"))

    def turn(k: int) -> Callable[[Column], Column]:
        sign = -1 if invert else 1
        if k % 2:
            return lambda h: F.struct(h["a"].alias("a"), shifted(h["b"], h["a"], key, k, sign).alias("b"))
        return lambda h: F.struct(shifted(h["a"], h["b"], key, k, sign).alias("a"), h["b"].alias("b"))

    order = range(ROUNDS - 1, -1, -1) if invert else range(ROUNDS)
    # each round is bound to a lambda variable, so its halves are computed once
    bound = reduce(lambda s, k: F.transform(s, turn(k)), order, F.array(start))
    return F.concat(bound[0]["a"], bound[0]["b"])


def numbers_permuted(
    value: Column, size: int, key: str, allowed: Callable[[Column], Column] = lambda n: F.lit(True), steps: int = 200
) -> Column:
    """Permutation of the ``allowed`` ones of 0 .. size-1: Feistel on two halves of bits, walked on until one is met."""
    bits = (size - 1).bit_length() + 1 & ~1
    half, mask = bits // 2, (1 << bits // 2) - 1

    def turn(k: int) -> Callable[[Column], Column]:
        drawn = lambda b: F.xxhash64(b, F.lit(key), F.lit(k)).bitwiseAND(F.lit(mask))
        return lambda h: F.struct(h["b"].alias("a"), h["a"].bitwiseXOR(drawn(h["b"])).alias("b"))

    def once(x: Column) -> Column:
        start = F.array(F.struct(F.shiftright(x, half).alias("a"), x.bitwiseAND(F.lit(mask)).alias("b")))
        halves = reduce(lambda s, k: F.transform(s, turn(k)), range(ROUNDS), start)
        return F.shiftleft(halves[0]["a"], half) + halves[0]["b"]

    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)), F.lit(-1).cast("long"),
        lambda at, step: F.when((at >= 0) & (at < size) & allowed(at), at).otherwise(once(F.when(step == 1, value.cast("long")).otherwise(at))),
    )
    return walk


def written_date(value: Column, key: str) -> Column:
    """Another date in the same form, or the value itself if it is none.

    The day comes first unless only the other order gives a date. Forms are
    kept apart (order, digits of day and month), so no two dates meet.
    """
    parts = F.split(value, "[./-]")
    month_first = parts[1].cast("int") > 12
    first, second = F.length(parts[0]), F.length(parts[1])
    day_size, month_size = F.when(month_first, second).otherwise(first), F.when(month_first, first).otherwise(second)
    day, month = F.when(month_first, parts[1]).otherwise(parts[0]), F.when(month_first, parts[0]).otherwise(parts[1])
    iso = F.concat_ws("-", parts[2], F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    start = F.lit(FIRST_DAY).cast("date")
    number = F.datediff(F.try_to_date(iso), start)

    def same_form(n: Column) -> Column:
        date = F.date_add(start, n.cast("int"))
        return (
            ((day_size == 2) | (F.dayofmonth(date) < 10))
            & ((month_size == 2) | (F.month(date) < 10))
            & (~month_first | (F.dayofmonth(date) > 12))
        )

    new = F.date_add(start, numbers_permuted(number, DAYS, key, same_form, 1000).cast("int"))
    new_day = F.lpad(F.dayofmonth(new).cast("string"), day_size, F.lit("0"))
    new_month = F.lpad(F.month(new).cast("string"), month_size, F.lit("0"))
    mark = F.substring(value, first + 1, F.lit(1))
    written = F.concat(
        F.when(month_first, new_month).otherwise(new_day), mark, F.when(month_first, new_day).otherwise(new_month), mark, F.year(new).cast("string")
    )
    return F.when(number.between(0, DAYS - 1), written).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match, or the match itself if it is not a valid value of its kind."""
    octets = F.split(value, r"\.")
    number = digits(value)
    payload = F.substring(number, F.lit(2), F.length(number) - 2)
    new_number = F.concat(F.substring(number, 1, 1), permuted(payload, key))
    check = F.pmod(-luhn_sum(F.concat(new_number, F.lit("0"))), F.lit(10)).cast("string")
    # the new digits go where the old ones stood
    card = F.aggregate(
        F.split(value, ""),
        F.struct(F.lit("").alias("out"), F.concat(new_number, check).alias("left")),
        lambda s, c: F.when(
            c.between("0", "9"),
            F.struct(F.concat(s["out"], F.substring(s["left"], 1, 1)).alias("out"), F.substring(s["left"], F.lit(2), F.length(s["left"])).alias("left")),
        ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["left"].alias("left"))),
        lambda s: s["out"],
    )
    packed = F.aggregate(octets, F.lit(0).cast("long"), lambda a, o: a * 256 + o.cast("long"))
    address = numbers_permuted(packed, 1 << 32, key)
    ip = F.concat_ws(".", *[F.shiftright(address, k).bitwiseAND(F.lit(255)).cast("string") for k in (24, 16, 8, 0)])
    day = F.datediff(F.try_to_date(value), F.lit(FIRST_DAY).cast("date"))
    date = F.date_add(F.lit(FIRST_DAY).cast("date"), numbers_permuted(day, DAYS, key).cast("int")).cast("string")
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    # what tells a phone number's country or kind stays
    kept = F.regexp_extract(value, rf"{COUNTRY}|^\(?0?\d", 0)
    phone = F.concat(kept, permuted(F.substring(value, F.length(kept) + 1, F.length(value)), key))
    return (
        F.when(value.contains("@"), F.concat(permuted(local, key), F.lit("@"), domain))
        .when(value.startswith("+") | value.rlike(f"^(?:{NATIONAL})$"), phone)
        .when(value.rlike(f"^{DAY_OR_MONTH_FIRST}$"), written_date(value, key))
        .when(value.contains("."), F.when(F.forall(octets, lambda o: o.cast("int") < 256), ip).otherwise(value))
        .when(value.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.when(day.between(0, DAYS - 1), date).otherwise(value))
        .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), F.when(~value.rlike(r"^(000|666|9)|-00-|-0000$"), permuted(value, key)).otherwise(value))
        .when(luhn_sum(number) % 10 == 0, card)
        .otherwise(value)
    )


def pseudonymize(docs: DataFrame, key: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its text with pseudonyms, how many values were replaced, and the (value, pseudonym) digests.

    ``links`` holds a keyed digest of every replaced value, the same in all
    documents that hold the value. NULL texts count as empty; repeated rows
    get equal results.
    """
    held = docs.select(F.col(id_column), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    found = held.withColumn(
        "_found", F.when(F.col("_text").rlike(r"\d[\d.()/ -]{6}|@"), F.regexp_extract_all("_text", F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))
    )
    new = found.withColumn("_new", F.transform("_found", lambda v: pseudonym(v, key)))
    changed = F.filter(F.arrays_zip("_found", "_new"), lambda p: p["_found"] != p["_new"])
    woven = F.flatten(F.zip_with(F.split("_text", ANY, -1), "_new", lambda gap, value: F.array(gap, F.coalesce(value, F.lit("")))))
    return new.select(
        id_column,
        F.when(F.size("_found") > 0, F.array_join(woven, "")).otherwise(F.col("_text")).alias("text"),
        F.size(changed).cast("long").alias("n_replaced"),
        F.transform(changed, lambda p: F.sha2(F.concat(F.lit(key), p["_found"]), 256)).alias("links"),
    )
