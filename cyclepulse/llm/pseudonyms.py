"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

A value that passes its format's check is written as two numbers within fixed bounds, a
keyed Feistel network permutes that pair, and the result is written in the same format.
Equal values therefore get equal pseudonyms in every document, different values get
different ones, and every pseudonym passes the same check. Without the key they cannot
be told from random valid values.

- payment card numbers of 13 to 19 digits with a right check digit: the first digit stays;
  beside other numbers they are found if unbroken or in one of the usual groupings
- North American telephone numbers and social security numbers; an area code in brackets
  may be any, and codes below 200 stay below 200
- IPv4 addresses
- calendar dates from 1900 to 2099, year first or last: the century stays; a date with
  the year last is read with the day first if that is a date, else with the month first
- e-mail addresses: the letters and digits before the at sign are permuted, 22 at a time

Everything runs in built-in Spark expressions. Texts that are null stay null, and texts
without such values stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
_EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
_ADDRESS = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
_SECURITY = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
_YEAR_FIRST = r"(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}"
_YEAR_LAST = r"[0-9]{2}[/.][0-9]{2}[/.](?:19|20)[0-9]{2}"
_PHONE = r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-]?[0-9]{4}"
_OTHERS = "|".join((_EMAIL, _ADDRESS, _SECURITY, _YEAR_FIRST, _YEAR_LAST, _PHONE))
_DIGITS = rf"[0-9](?:(?:[ -](?!(?:{_OTHERS})(?![A-Za-z0-9])))?[0-9]){{12,999}}"
_CARD = (
    r"^(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){2}[ -][0-9]{1,4}|[0-9]{4}(?:[ -][0-9]{4}){3}[ -][0-9]{1,3}"
    r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}|[0-9]{8}[ -][0-9]{8}|[0-9]{6}[ -][0-9]{13})[ -]?$"
)
PATTERN = rf"(?<![A-Za-z0-9])(?:{_OTHERS}|{_DIGITS})(?![A-Za-z0-9])"


def _whole(pattern: str) -> Column:
    return F.lit(f"^(?:{pattern})$")


def _number(text: Column) -> Column:
    return F.when(F.length(text) == 0, F.lit(0)).otherwise(text).cast("bigint")


def _digit(digits: Column, at: Column) -> Column:
    return F.substring(digits, at, F.lit(1)).cast("int")


def _check_sum(digits: Column) -> Column:
    """Sum of the digits with every second one from the right doubled, modulo 10."""

    def add(total: Column, at: Column) -> Column:
        doubled = _digit(digits, at) * (1 + (F.length(digits) - at) % 2)
        return total + doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10


def _pieces(value: Column) -> Column:
    """The parts of a value that are permuted on their own.

    A row of numbers is cut before and after each card number. An e-mail address is cut after
    every 22 letters and digits before the at sign, and each part ends with an at sign.
    """
    groups = F.regexp_extract_all(value, F.lit("[0-9]+[ -]?"), F.lit(0))

    def is_card(text: Column) -> Column:
        return F.when(F.rlike(text, F.lit(_CARD)), _check_sum(F.regexp_replace(text, "[^0-9]", "")) == 0).otherwise(False)

    def cut(state: Column, at: Column) -> Column:
        joined = lambda count: F.array_join(F.slice(groups, at, count), "")
        cards = F.filter(F.sequence(F.lit(1), F.lit(5)), lambda count: is_card(joined(count)))
        count = F.coalesce(F.get(cards, F.lit(0)), F.lit(1))
        longer = F.struct(F.concat(state["pieces"], F.array(joined(count))).alias("pieces"), (at + count).alias("next"))
        return F.when(at < state["next"], state).otherwise(longer)

    start = F.struct(F.array().cast("array<string>").alias("pieces"), F.lit(1).alias("next"))
    parts = F.aggregate(F.sequence(F.lit(1), F.size(groups)), start, cut, lambda state: state["pieces"])
    numbers = (F.length(value) > 13) & F.rlike(value, F.lit("^[0-9 -]+$")) & F.rlike(value, F.lit("[ -]"))
    local = F.regexp_extract_all(F.substring_index(value, "@", 1), F.lit("(?:[A-Za-z0-9][^A-Za-z0-9]*){1,22}"), F.lit(0))
    domain = F.substring_index(value, "@", -1)
    address = F.transform(local, lambda part, at: F.concat(part, F.lit("@"), F.when(at == F.size(local) - 1, domain).otherwise("")))
    return F.when(F.contains(value, F.lit("@")), address).otherwise(F.coalesce(F.when(numbers, F.get(F.filter(F.array(parts), lambda p: F.exists(p, is_card)), F.lit(0))), F.array(value)))


def _year_last_date(value: Column) -> Column:
    day_first = F.concat(F.substring(value, 7, 4), F.lit("-"), F.substring(value, 4, 2), F.lit("-"), F.substring(value, 1, 2))
    month_first = F.concat(F.substring(value, 7, 4), F.lit("-"), F.substring(value, 1, 2), F.lit("-"), F.substring(value, 4, 2))
    return F.coalesce(day_first.try_cast("date"), month_first.try_cast("date"))


def _read(value: Column) -> Column:
    """The value's kind, its letters and digits, and the date if it is one."""
    plain = F.regexp_replace(value, "[^0-9]", "")
    octets = F.split(value, r"\.")
    kind = (
        F.when(F.contains(value, F.lit("@")), "email")
        .when(F.rlike(value, _whole(_ADDRESS)), F.when(F.forall(octets, lambda o: o.cast("int") < 256), "address"))
        .when(
            F.rlike(value, _whole(_SECURITY)),
            F.when(F.rlike(value, F.lit("^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$")), "security"),
        )
        .when(F.rlike(value, _whole(_YEAR_FIRST)), F.when(value.try_cast("date").isNotNull(), "year_first"))
        .when(F.rlike(value, _whole(_YEAR_LAST)), F.when(_year_last_date(value).isNotNull(), "year_last"))
        .when(F.rlike(value, _whole(_PHONE)), "phone")
        .when(F.length(plain).between(13, 19) & (_check_sum(plain) == 0), "card")
    )
    local = F.regexp_replace(F.lower(F.substring_index(value, "@", 1)), "[^a-z0-9]", "")
    date = F.when(kind == "year_first", value.try_cast("date")).when(kind == "year_last", _year_last_date(value))
    return F.struct(
        value.alias("value"), kind.alias("kind"), F.when(kind == "email", local).otherwise(plain).alias("marks"), date.alias("date")
    )


def _power(base: int, exponent: Column) -> Column:
    return F.pow(F.lit(float(base)), exponent).cast("bigint")


def _pair(v: Column) -> Column:
    """Two numbers, ``a`` below ``limit_a`` and ``b`` below ``limit_b``, that stand for the value."""
    marks, kind = v["marks"], v["kind"]
    size = F.length(marks)
    octets = F.split(v["value"], r"\.")
    octet = lambda k: octets[k].cast("bigint")
    early = F.year(v["date"]) < 2000
    days = F.datediff(v["date"], F.when(early, F.lit("1900-01-01")).otherwise(F.lit("2000-01-01")).cast("date")).cast("bigint")
    column = F.when(early, 397).otherwise(487).cast("bigint")
    half = F.when(kind == "email", F.floor(size / 2)).otherwise(F.floor((size - 2) / 2)).cast("int")
    head = F.when(kind == "email", F.substring(marks, F.lit(1), half)).otherwise(F.substring(marks, F.lit(2), half))
    tail = F.when(kind == "email", F.substring(marks, half + 1, size - half)).otherwise(
        F.substring(marks, half + 2, size - 2 - half)
    )
    radix_36 = lambda text: _number(F.conv(F.concat(F.lit("0"), text), 36, 10))
    phone = F.substring(marks, size - 9, F.lit(10))
    phone_area = _number(F.substring(phone, 1, 3))
    area, exchange = F.substring(marks, F.lit(1), F.lit(3)), F.substring(marks, F.lit(4), F.lit(2))
    serial = F.substring(marks, F.lit(6), F.lit(4))

    def choose(email: Column, address: Column, security: Column, phone_part: Column, date: Column, card: Column) -> Column:
        return (
            F.when(kind == "email", email).when(kind == "address", address).when(kind == "security", security)
            .when(kind == "phone", phone_part).when(kind == "card", card).otherwise(date)
        ).cast("bigint")

    # Areas run from 001 to 899 without 666; 20th-century days are 92 * 397, later ones 75 * 487.
    return F.struct(
        v["value"].alias("value"), kind.alias("kind"), marks.alias("marks"), early.alias("early"), half.alias("half"),
        choose(
            radix_36(head), octet(0) * 256 + octet(1), _number(area) - 1 - (_number(area) > 666).cast("int"),
            phone_area - F.when(phone_area < 200, 0).otherwise(200), F.floor(days / column), _number(head),
        ).alias("a"),
        choose(
            radix_36(tail), octet(2) * 256 + octet(3), (_number(exchange) - 1) * 9999 + _number(serial) - 1,
            _number(F.substring(phone, 4, 7)) - 2_000_000, days % column, _number(tail),
        ).alias("b"),
        choose(
            _power(36, half), F.lit(65_536), F.lit(898), F.when(phone_area < 200, 200).otherwise(800),
            F.when(early, 92).otherwise(75), _power(10, half),
        ).alias("limit_a"),
        choose(
            _power(36, size - half), F.lit(65_536), F.lit(99 * 9999), F.lit(8_000_000), column, _power(10, size - 2 - half)
        ).alias("limit_b"),
    )


def _permuted(v: Column, key: str) -> Column:
    """Add a keyed hash of one half to the other, in turns."""

    def keyed(turn: Column, half: Column) -> Column:
        kind = F.regexp_replace(v["kind"], "^year_.*", "date")
        message = F.concat_ws(":", F.lit(key), kind, v["limit_a"], v["limit_b"], turn, half)
        return F.conv(F.substring(F.sha2(message, 256), 1, 15), 16, 10).cast("bigint")

    def turned(pair: Column, turn: Column) -> Column:
        a = F.when(turn % 2 == 1, (pair["a"] + keyed(turn, pair["b"]) % v["limit_a"]) % v["limit_a"]).otherwise(pair["a"])
        b = F.when(turn % 2 == 0, (pair["b"] + keyed(turn, pair["a"]) % v["limit_b"]) % v["limit_b"]).otherwise(pair["b"])
        return F.struct(a.alias("a"), b.alias("b"))

    start = F.struct(v["a"].alias("a"), v["b"].alias("b"))
    pair = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turned)
    return F.struct(*[v[n].alias(n) for n in ("value", "kind", "marks", "early", "half", "limit_b")], pair.alias("pair"))


def _padded(number: Column, length: Column) -> Column:
    return F.lpad(number.cast("string"), length, F.lit("0"))


def _marks(v: Column) -> Column:
    """The new letters and digits; for an IPv4 address, the whole new value."""
    a, b, kind, half = v["pair"]["a"], v["pair"]["b"], v["kind"], v["half"]
    size = F.length(v["marks"])
    radix_36 = lambda number, length: F.lpad(F.lower(F.conv(number.cast("string"), 10, 36)), length, F.lit("0"))
    column = F.when(v["early"], 397).otherwise(487)
    since = F.when(v["early"], F.lit("1900-01-01")).otherwise(F.lit("2000-01-01")).cast("date")
    date = F.date_add(since, (a * column + b).cast("int"))
    area = a + 1 + (a >= 665).cast("int")
    card = F.concat(F.substring(v["marks"], 1, 1), F.when(half > 0, _padded(a, half)).otherwise(""), _padded(b, size - 2 - half))
    check = (10 - _check_sum(F.concat(card, F.lit("0")))) % 10
    lowest_area = F.when(_digit(v["marks"], size - 9) < 2, 0).otherwise(200)
    octets = [F.floor(a / 256), a % 256, F.floor(b / 256), b % 256]
    return (
        F.when(kind == "email", F.concat(F.when(half > 0, radix_36(a, half)).otherwise(""), radix_36(b, size - half)))
        .when(kind == "address", F.concat_ws(".", *octets))
        .when(
            kind == "security",
            F.concat(_padded(area, F.lit(3)), _padded(F.floor(b / 9999) + 1, F.lit(2)), _padded(b % 9999 + 1, F.lit(4))),
        )
        .when(
            kind == "phone",
            F.concat(
                F.substring(v["marks"], F.lit(1), size - 10), _padded(a + lowest_area, F.lit(3)), (b + 2_000_000).cast("string")
            ),
        )
        .when(kind == "card", F.concat(card, check.cast("string")))
        .when(kind == "year_first", F.date_format(date, "yyyyMMdd"))
        .when(kind == "year_last", F.date_format(date, "ddMMyyyy"))
    )


def _written(v: Column) -> Column:
    """Put the new letters and digits where the old ones stood."""
    value, kind = v["value"], v["kind"]
    marks = v["new"]
    other = F.when(kind == "email", F.lit("[^A-Za-z0-9]")).otherwise(F.lit("[^0-9]"))
    local = F.when(kind == "email", F.substring_index(value, "@", 1)).otherwise(value)

    def character(at: Column) -> Column:
        own = F.substring(local, at, F.lit(1))
        place = F.length(F.regexp_replace(F.substring(local, F.lit(1), at), other, F.lit("")))
        return F.when(F.rlike(own, other) | (place > F.length(marks)), own).otherwise(F.substring(marks, place, F.lit(1)))

    refilled = F.array_join(F.transform(F.sequence(F.lit(1), F.length(local)), character), "")
    domain = F.when(kind == "email", F.concat(F.lit("@"), F.substring_index(value, "@", -1))).otherwise("")
    return F.when(kind.isNull(), value).when(kind == "address", marks).otherwise(F.concat(refilled, domain))


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every valid value replaced by its pseudonym under ``key``."""
    found = F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))
    steps = (
        _read,
        _pair,
        lambda v: _permuted(v, key),
        lambda v: F.struct(v["value"].alias("value"), v["kind"].alias("kind"), _marks(v).alias("new")),
        _written,
    )
    joined = lambda value: F.array_join(reduce(F.transform, steps, _pieces(value)), "")
    new = F.transform(F.transform(found, joined), lambda value: F.regexp_replace(value, "@(?=.*@)", ""))
    between = F.split(text, PATTERN, -1)
    joined = F.zip_with(between, new, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    return F.when(F.rlike(text, F.lit("[0-9]|@")), F.array_join(joined, "")).otherwise(text)


def without_personal_data(documents: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """The same rows and columns with pseudonyms in ``text_column``."""
    return documents.withColumn(text_column, pseudonymised(F.col(text_column), key))


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` with pseudonyms; the key is ``spark.cyclepulse.pseudonym.key`` if the session has one."""
    key = spark.conf.get("spark.cyclepulse.pseudonym.key", "demonstration key")
    return without_personal_data(spark.read.parquet(f"{folder}/documents.parquet"), key)
