"""Format-preserving pseudonyms for personal data in texts, with Spark's own functions only.

Card numbers, phone numbers, social security numbers, IP addresses, e-mail
addresses and dates are found by patterns and validated.  Each is replaced by
another value of the same format: a keyed Feistel network permutes all values
of a format among themselves.  Equal values get equal pseudonyms in every
document, different values different ones, and the key takes them back.

Not found are phone numbers without plus sign, brackets or separators, and
dates with one-digit or written-out months or days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

#: Formats in the order in which they are tried.
FORMATS = {
    "email": r"[._%+-]*+[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}",
    "ip": r"(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)",
    "date": r"\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])|(?:(?:0[1-9]|[12]\d|3[01])[./-](?:0[1-9]|1[0-2])|(?:0[1-9]|1[0-2])[./-](?:1[3-9]|2\d|3[01]))[./-]\d{4}",
    "phone": r"(?:(?:\+\d{1,3}|1)[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}|(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "card": r"\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})|\d{13,16}",
}
NUMBERS = "|".join(pattern for kind, pattern in FORMATS.items() if kind != "email")
#: Every format at once, apart from letters, digits and numbers that go on.  An e-mail address takes the marks before it along, or follows another one.
ANY = rf"(?:\G|(?<![\w.%+-])){FORMATS['email']}(?![A-Za-z0-9@])|(?<![\w.+-])(?:{NUMBERS})(?![\w@]|[-./]\d)"
ROUNDS = 8
#: Days in 400 years, after which the calendar repeats, as a product of two halves.
HIGH, LOW = 189, 773
#: Steps to a day past the 12th; two of five days are none, so the chance to need more is below 1e-25.
STEPS = 64


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def char_at(text: Column, i: Column) -> Column:
    return F.substring(text, i, F.lit(1))


def hex_number(digest: Column, i: Column, digits: int) -> Column:
    return F.conv(F.substring(digest, i, F.lit(digits)), 16, 10).cast("long")


def shift(text: Column, digest: Column, sign: int) -> Column:
    """Each letter and digit moved within its kind by the digest's bytes; all else as it is."""

    def move(i: Column) -> Column:
        def moved(c: Column) -> Column:
            by = sign * hex_number(digest, 4 * F.pmod(i - 1, F.lit(32)) + 1, 4)
            within = lambda first, size: F.char((F.pmod(F.ascii(c) - first + by, F.lit(size)) + first).cast("long"))
            return F.when(c.between("0", "9"), within(48, 10)).when(c.between("a", "z"), within(97, 26)).when(c.between("A", "Z"), within(65, 26)).otherwise(c)

        return let(char_at(text, i), moved)

    return F.when(F.length(text) == 0, text).otherwise(F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), move), ""))


def permute_text(text: Column, key: str, back: bool) -> Column:
    """A keyed permutation of the texts that have letters and digits in the same places."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))

    def turn(state: Column, n: Column) -> Column:
        digest = lambda side: F.sha2(F.concat_ws("|", F.lit(key), n.cast("string"), side), 512)
        odd = n % 2 == 1
        sign = -1 if back else 1
        return F.when(odd, F.struct(state["a"].alias("a"), let(digest(state["a"]), lambda d: shift(state["b"], d, sign)).alias("b"))).otherwise(
            F.struct(let(digest(state["b"]), lambda d: shift(state["a"], d, sign)).alias("a"), state["b"].alias("b"))
        )

    return F.aggregate(turns(back), start, turn, lambda s: F.concat(s["a"], s["b"]))


def turns(back: bool) -> Column:
    return F.array(*map(F.lit, range(ROUNDS, 0, -1) if back else range(1, ROUNDS + 1)))


def permute_number(value: Column, high: int, low: int, key: str, back: bool) -> Column:
    """A keyed permutation of 0 .. high * low - 1."""
    start = F.struct(F.floor(value / low).cast("long").alias("a"), F.pmod(value, F.lit(low)).cast("long").alias("b"))

    def turn(state: Column, n: Column) -> Column:
        drawn = lambda side: (-1 if back else 1) * hex_number(F.sha2(F.concat_ws("|", F.lit(key), n.cast("string"), side.cast("string")), 256), F.lit(1), 12)
        return F.when(n % 2 == 1, F.struct(state["a"].alias("a"), F.pmod(state["b"] + drawn(state["a"]), F.lit(low)).alias("b"))).otherwise(
            F.struct(F.pmod(state["a"] + drawn(state["b"]), F.lit(high)).alias("a"), state["b"].alias("b"))
        )

    return F.aggregate(turns(back), start, turn, lambda s: s["a"] * low + s["b"])


def luhn_digit(digits: Column) -> Column:
    """The check digit that makes a card number of the digits before it."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    value = lambda i: char_at(digits, i).cast("int")
    weighed = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.when((F.length(digits) - i) % 2 == 0, doubled(value(i))).otherwise(value(i)))
    return F.pmod(-F.aggregate(weighed, F.lit(0), lambda a, b: a + b), F.lit(10)).cast("string")


def card(number: Column, key: str, back: bool) -> Column:
    """A card number with another one's digits, its check digit right again; null if it is none."""
    digits = F.regexp_replace(number, "[ -]", "")
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    last = F.length(number) - 1
    moved = permute_text(F.substring(number, F.lit(1), last), key + "card", back)
    return F.when(luhn_digit(body) == F.right(number, F.lit(1)), let(moved, lambda m: F.concat(m, luhn_digit(F.regexp_replace(m, "[ -]", "")))))


def address(number: Column, key: str, back: bool) -> Column:
    parts = F.split(number, r"\.")
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda a, b: a * 256 + b.cast("long"))
    return let(permute_number(value, 1 << 16, 1 << 16, key + "ip", back), lambda v: F.concat_ws(".", *(F.shiftright(v, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0))))


def past_the_12th(number: Column, step: Callable[[Column], Column]) -> Column:
    """The first day after ``number`` in the order of ``step`` that is past the 12th of its month."""
    late = lambda n: F.dayofmonth(F.date_add(F.lit("1600-01-01").cast("date"), n.cast("int"))) > 12
    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), step(number), lambda n, _: F.when(late(n), n).otherwise(step(n)))


def date(text: Column, key: str, back: bool) -> Column:
    """Another day of the same 400 years in the same notation; null if the calendar has no such day.

    Dates are read day first where that is possible.  Month-first ones become
    others that can only be read month first, so that the key takes them back.
    """
    iso = char_at(text, F.lit(5)) == "-"
    month_first = F.substring(text, F.lit(4), F.lit(2)) > "12"
    dashed = F.translate(text, "./", "--")
    day = F.when(iso, F.try_to_date(text, "yyyy-MM-dd")).when(month_first, F.try_to_date(dashed, "MM-dd-yyyy")).otherwise(F.try_to_date(dashed, "dd-MM-yyyy"))
    number = F.datediff(day, F.lit("1600-01-01").cast("date"))
    cycle = F.floor(number / (HIGH * LOW)) * HIGH * LOW
    step = lambda n: permute_number(n, HIGH, LOW, key + "date", back)
    within = F.pmod(number, F.lit(HIGH * LOW))
    moved = let(F.when(~iso & month_first, past_the_12th(within, step)).otherwise(step(within)), lambda n: F.date_add(F.lit("1600-01-01").cast("date"), (n + cycle).cast("int")))

    def written(d: Column) -> Column:
        first, second = (F.when(month_first, F.date_format(d, a)).otherwise(F.date_format(d, b)) for a, b in (("MM", "dd"), ("dd", "MM")))
        return F.when(iso, F.date_format(d, "yyyy-MM-dd")).otherwise(F.concat(first, char_at(text, F.lit(3)), second, char_at(text, F.lit(6)), F.date_format(d, "yyyy")))

    return F.when(day.isNotNull(), let(moved, written))


def phone(number: Column, key: str, back: bool) -> Column:
    """Another number with the same marks; a 1 dialled before the area code stays."""
    dialled = F.regexp_extract(number, r"^1(?:[ .-]|(?=\())", 0)
    return F.concat(dialled, permute_text(F.substring(number, F.length(dialled) + 1, F.length(number)), key + "phone", back))


def email(text: Column, key: str, back: bool) -> Column:
    """Another name at the same domain; marks before the name stay."""
    marks = F.regexp_extract(text, "^[._%+-]*", 0)
    start, at = F.length(marks) + 1, F.instr(text, "@")
    return F.concat(marks, permute_text(F.substring(text, start, at - start), key + "email", back), F.substring(text, at, F.length(text)))


def pseudonym(found: Column, key: str, back: bool) -> Column:
    is_a = lambda kind: found.rlike(f"^(?:{FORMATS[kind]})$")
    new = F.when(is_a("email"), email(found, key, back)).when(is_a("ip"), address(found, key, back)).when(is_a("date"), date(found, key, back))
    return F.coalesce(new.when(is_a("phone"), phone(found, key, back)).when(is_a("ssn"), permute_text(found, key + "ssn", back)).when(is_a("card"), card(found, key, back)), found)


def replace_personal_data(documents: DataFrame, key: str, back: bool = False) -> DataFrame:
    """``documents`` with pseudonyms in ``text``, and ``n_replaced``.

    Numbers that fail their check (a card's check digit, a date's calendar)
    stay.  A pseudonym that equals its value by chance counts as not replaced.
    ``back=True`` with the same key restores the texts.  A null text stays
    null with ``n_replaced`` 0; a column of that name is replaced.
    """
    rows = documents.drop("n_replaced").withColumn("pii_found", F.when(F.col("text").rlike(ANY), F.regexp_extract_all("text", F.lit(ANY), F.lit(0))))
    rows = rows.withColumn("pii_new", F.transform("pii_found", lambda value: pseudonym(value, key, back)))
    between = F.split("text", ANY, -1)
    text = F.array_join(F.flatten(F.transform(between, lambda part, i: F.array(part, F.coalesce(F.get("pii_new", i), F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with("pii_found", "pii_new", lambda a, b: a != b), lambda x: x))
    return (
        rows.withColumn("n_replaced", F.when(F.col("pii_found").isNull(), 0).otherwise(changed).cast("long"))
        .withColumn("text", F.when(F.col("pii_found").isNull(), F.col("text")).otherwise(text))
        .drop("pii_found", "pii_new")
    )
