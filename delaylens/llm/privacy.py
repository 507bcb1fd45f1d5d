"""Pseudonyms for personal numbers, dates and addresses that keep their format.

Each value is permuted within its own format by a keyed Feistel network: a card number stays a valid card number, a
date a date. Equal values get equal pseudonyms in every document, and only the key's owner can link them back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
MOST_STEPS = 100  # three in five dates lie after the 12th, so fewer than one walk in 10**39 is longer
DAY_ZERO, DAYS = "1900-01-01", 270 * 270
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![/.-]?\d)"
PHONE = (r"(?<![\d+])(?:\+?(?:\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}|(?:\+?1 )?[2-9]\d\d [2-9]\d\d \d{4}"
         r"|\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}(?:[ .-]\(?\d{1,8}\)?){1,5}|\+\d{8,15})(?![ .-]?\d)")  # in American groups, or international after a +
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])"
SECRET = r"(?<![0-9A-Za-z])(?=[a-fA-F]*\d)[0-9a-fA-F]{28,64}(?![0-9A-Za-z])"
PRIVATE = "|".join((EMAIL, ADDRESS, DATE, PHONE, SOCIAL, SECRET, r"(?<![\d-])\d{13,19}(?![\d-])", CARD))


def _draw(*parts: Column | str) -> Column:
    """A 60-bit number from the digest of the parts."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", *[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]), 256), 1, 15), 16, 10).cast("bigint")


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str) -> Column:
    """A keyed permutation of the pairs with left < left_size and right < right_size, as a struct of left and right."""
    def step(s: Column, i: Column) -> Column:
        turned = (s.left + _draw(key, i, s.right) % left_size) % left_size
        other = (s.right + _draw(key, i, s.left) % right_size) % right_size
        return F.struct(F.when(i % 2 == 0, turned).otherwise(s.left).alias("left"), F.when(i % 2 == 0, s.right).otherwise(other).alias("right"))

    start = F.struct(left.cast("bigint").alias("left"), right.cast("bigint").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _bound(value: Column, then) -> Column:
    """then(value) with value computed once."""
    return F.transform(F.array(value), then)[0]


def permute_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.pow(F.lit(10.0), n).cast("bigint")
    pair = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), size(half), size(rest), key)
    return _bound(pair, lambda p: F.concat(F.lpad(p.left.cast("string"), half, "0"), F.lpad(p.right.cast("string"), rest, "0")))


def luhn_sum(digits: Column) -> Column:
    """The weighted digit sum that is a multiple of ten for a valid card number."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n - F.when(n > 9, 9).otherwise(0))


def _refill(value: Column, digits: Column) -> Column:
    """`value` with its digits replaced in order; everything else stays in place."""
    step = lambda s, c: F.struct(F.concat(s.out, F.when(c.between("0", "9"), F.substring(digits, s.at, F.lit(1))).otherwise(c)).alias("out"),
                                 (s.at + F.when(c.between("0", "9"), 1).otherwise(0)).alias("at"))
    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), step, lambda s: s.out)


def _card(value: Column, digits: Column, key: str) -> Column:
    """The first digit (the card network) stays, the last one is the check digit of the others."""
    inner = F.concat(F.substring(digits, 1, 1), permute_digits(F.substring(digits, F.lit(2), F.length(digits) - 2), key + "card"))
    return _bound(inner, lambda d: _refill(value, F.concat(d, ((10 - luhn_sum(F.concat(d, F.lit("0"))) % 10) % 10).cast("string"))))


def _day(value: Column, form: str) -> Column:
    """The number of a date written in `form`, counted from DAY_ZERO; NULL for other values."""
    day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(DAY_ZERO).cast("date"))
    return F.when(day.between(0, DAYS - 1), day)


def _move_day(day: Column, key: str) -> Column:
    return _bound(feistel(F.floor(day / 270), day % 270, F.lit(270), F.lit(270), key + "date"), lambda p: (p.left * 270 + p.right).cast("int"))


def _date(value: Column, key: str) -> Column:
    """A date between 1900 and 2096 written in the same way; other values stay.

    A date with slashes has its day first, unless only month first makes it a date. Those move on until they are such a date
    again, so no two dates get one pseudonym.
    """
    date = lambda day: F.date_add(F.lit(DAY_ZERO).cast("date"), day.cast("int"))
    moved_in = lambda form: lambda d: F.when(d.isNotNull(), F.date_format(date(_move_day(d, key)), form))
    out = value
    for pattern, form in ((r"^\d{4}-", "yyyy-MM-dd"), (r"^\d{2}/", "dd/MM/yyyy"), (r"^\d{2}\.", "dd.MM.yyyy")):
        moved = _bound(_day(value, form), moved_in(form))
        out = F.when(value.rlike(pattern), F.coalesce(moved, value)).otherwise(out)
    step = lambda day, _: F.when(F.dayofmonth(date(day)) > 12, day).otherwise(_move_day(day, key))
    month_first = _bound(_day(value, "MM/dd/yyyy"), lambda d: F.when(d.isNotNull(), F.date_format(date(
        F.aggregate(F.sequence(F.lit(1), F.lit(MOST_STEPS)), _move_day(d, key), step)), "MM/dd/yyyy")))
    return F.when(value.rlike("^(?:0[1-9]|1[0-2])/(?:1[3-9]|[23][0-9])/"), F.coalesce(month_first, value)).otherwise(out)


def _address(value: Column, key: str) -> Column:
    part = lambda i: F.split(value, r"\.")[i].cast("int")
    pair = feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536), key + "address")
    moved = _bound(pair, lambda p: F.concat_ws(".", *[x.cast("string") for x in (F.floor(p.left / 256), p.left % 256, F.floor(p.right / 256), p.right % 256)]))
    return F.when((part(0) < 256) & (part(1) < 256) & (part(2) < 256) & (part(3) < 256), moved).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of PRIVATE; a value that doesn't pass its format's check is returned as it is."""
    digits = F.regexp_replace(value, r"\D", "")
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    local = F.lower(F.substring(F.sha2(F.concat_ws("|", F.lit(key + "mail"), F.lower(value)), 256), 1, 12))
    secret = F.substring(F.concat(F.sha2(F.concat_ws("|", F.lit(key + "secret"), F.lower(value)), 256)), F.lit(1), F.length(value))
    country = F.when(value.rlike(r"^\+\d{1,3}[ .(-]"), F.length(F.regexp_extract(value, r"^\+(\d+)", 1))).when(
        value.startswith("+"), F.greatest(F.length(digits) - 10, F.lit(2))).otherwise(F.length(digits) - 10)
    phone = F.concat(F.substring(digits, F.lit(1), country), permute_digits(F.right(digits, F.length(digits) - country), key + "phone"))
    return (F.when(value.contains("@"), F.concat(F.lit("u"), local, F.lit("@"), F.substring_index(value, "@", -1)))
            .when(whole(ADDRESS), _address(value, key))
            .when(whole(DATE), _date(value, key))
            .when(whole(SOCIAL), _refill(value, permute_digits(digits, key + "social")))
            .when(whole(PHONE), _refill(value, phone))
            .when((F.length(digits) == F.length(F.regexp_replace(value, "[ -]", ""))) & (F.length(value) < 40) & whole(CARD),
                  F.when((luhn_sum(digits) % 10 == 0) & F.substring(value, 1, 1).between("2", "6"), _card(value, digits, key)).otherwise(value))
            .otherwise(F.when(value == F.upper(value), F.upper(secret)).otherwise(secret)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with personal values in text replaced, and n_private, how many values were.

    Covered: e-mail addresses (the part before @), IP addresses, dates, telephone, social security and card numbers, and
    hexadecimal keys. Numbers that fail their check (Luhn, byte range, calendar) are left alone. A NULL text stays NULL
    with 0 values; all rows and other columns stay. A column n_private in `docs` is replaced.
    """
    text = F.col("text").cast("string")
    found = docs.withColumn("_values", F.regexp_extract_all(text, F.lit(PRIVATE), F.lit(0)))
    named = found.withColumn("_names", F.when(F.size("_values") > 0, F.transform("_values", lambda v: pseudonym(v, key))))
    changed = F.size(F.filter(F.arrays_zip("_values", "_names"), lambda p: p["_values"] != p["_names"]))
    pieces = F.zip_with(F.split(text, PRIVATE), "_names", lambda piece, name: F.concat(piece, F.coalesce(name, F.lit(""))))
    return (named.withColumn("n_private", F.when(F.size("_values") > 0, changed).otherwise(0))
            .withColumn("text", F.when(F.size("_values") > 0, F.array_join(pieces, "")).otherwise(text)).drop("_values", "_names"))
