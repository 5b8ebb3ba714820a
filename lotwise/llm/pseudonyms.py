"""Pseudonyms that keep the format of private numbers and dates, so that equal values stay linked."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
#: 28 years hold the same number of days wherever they begin, from 1901 to 2099; these are seven times 28.
FIRST_DAY, DAY_SIZES = "1904-01-01", (147, 487)

EMAIL = r"(?<![\w.+-])[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63})+"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<!\d)(?:\d{4}-\d{2}-\d{2}|\d{2}([./])\d{2}\1\d{4})(?!\d)"
PHONE = r"(?<!\d)(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
#: Groups of digits among which cards may be. They end before a group that begins another private value or a card's expiry.
NUMBERS = rf"(?<!\d)\d(?:(?:[ -](?!{PHONE}|\d{{4}}-\d\d-\d\d(?!\d)|\d{{1,3}}[./]\d))?\d){{12,}}+"
PRIVATE = "|".join((EMAIL, ADDRESS, DATE, PHONE, NUMBERS))
#: Digits in a card number, longest first, and the mark that is set before one of each length.
CARD_MARKS = {size: chr(0xE000 + size) for size in range(19, 12, -1)}
MARK = f"[{''.join(CARD_MARKS.values())}]"
MARKED_CARD = "|".join(rf"{mark}\d(?:[ -]?{MARK}?\d){{{size - 1}}}" for size, mark in CARD_MARKS.items())


def permuted(value: Column, left: Column, right: Column, key: Column) -> Column:
    """Another number below left * right, a different one for each: a Feistel network with a keyed hash.

    ``value`` is taken apart into two halves. Each round adds a hash of one half to the other,
    which can be undone, so no two values meet.
    """

    def hashed(half: Column, step: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, step, size, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size

    def step(state: Column, n: Column) -> Column:
        first = F.when(n % 2 == 0, (state.a + hashed(state.b, n, left)) % left).otherwise(state.a)
        second = F.when(n % 2 == 1, (state.b + hashed(state.a, n, right)) % right).otherwise(state.b)
        return F.struct(first.cast("long").alias("a"), second.cast("long").alias("b"))

    halves = F.struct(F.floor(value / right).cast("long").alias("a"), (value % right).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, step, lambda state: state.a * right + state.b)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def permuted_digits(digits: Column, key: Column) -> Column:
    """As many other digits."""
    size = F.length(digits)
    left = F.pow(F.lit(10), F.floor(size / 2)).cast("long")
    right = F.pow(F.lit(10), size - F.floor(size / 2)).cast("long")
    return F.lpad(permuted(digits.cast("long"), left, right, key).cast("string"), size, "0")


def check_digit(digits: Column) -> Column:
    """The digit that makes a card number valid (Luhn)."""
    doubled = F.transform(F.reverse(F.split(digits, "")), lambda d, i: d.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    total = F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d))
    return ((10 - total % 10) % 10).cast("string")


def in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order."""
    characters = F.transform(
        F.split(value, ""),
        lambda c, i: F.when(c.rlike("[0-9]"), F.substring(digits, F.length(digits_of(F.substring(value, F.lit(1), i + 1))), F.lit(1))).otherwise(c),
    )
    return F.array_join(characters, "")


def with_marked_cards(numbers: Column) -> Column:
    """Groups of digits with a mark before each that begins a card: the longest run of whole groups with a right check digit."""
    groups = F.regexp_extract_all(numbers, F.lit(r"\d+[ -]?"), F.lit(0))
    ahead = F.regexp_extract_all(numbers, F.lit(r"(?<!\d)(?=(\d(?:[ -]?\d){0,18}))"), F.lit(1))

    def marked(group: Column, ahead: Column) -> Column:
        mark = F.lit("")
        for size, sign in reversed(CARD_MARKS.items()):
            digits = F.substring(digits_of(ahead), 1, size)
            whole = ahead.rlike(rf"^\d(?:[ -]?\d){{{size - 1}}}(?!\d)")
            mark = F.when(whole & (check_digit(F.substring(digits, 1, size - 1)) == F.substring(digits, -1, 1)), sign).otherwise(mark)
        return F.concat(mark, group)

    return F.array_join(F.zip_with(groups, ahead, marked), "")


def with_other_cards(numbers: Column, key: Column) -> Column:
    """(text, count): groups of digits with each card among them replaced by another valid one; null if there are none."""

    def replaced(marked: Column) -> Column:
        def other(card: Column) -> Column:
            value = F.regexp_replace(card, MARK, "")
            digits = digits_of(value)
            body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
            return in_format(value, F.concat(body, check_digit(body)))

        others = F.transform(F.regexp_extract_all(marked, F.lit(MARKED_CARD), F.lit(0)), other)
        between = F.transform(F.split(marked, MARKED_CARD, -1), lambda gap: F.regexp_replace(gap, MARK, ""))
        text = F.array_join(F.zip_with(between, F.concat(others, F.array(F.lit(""))), lambda gap, card: F.concat(gap, card)), "")
        return F.when(marked.rlike(MARK), F.struct(text.alias("text"), F.size(others).alias("count")))

    return F.transform(F.array(with_marked_cards(numbers)), replaced)[0]


def pseudonym(value: Column, key: Column) -> Column:
    """(text, count): what stands for one private value, or for all cards among some numbers; null if it only looks like one.

    Card numbers must pass their check digit and get a valid one. Network addresses must have
    parts up to 255. Dates must exist, between 1904 and 2099, and become another day of these years.
    Mail addresses are no numbers, so they become a keyed digest.
    """
    parts = F.split(value, r"\.")
    octets = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part.cast("long"))
    moved = permuted(octets, F.lit(65536), F.lit(65536), key)
    address = F.array_join(F.transform(F.array(*(F.lit(256**n) for n in (3, 2, 1, 0))), lambda size: F.floor(moved / size) % 256), ".")
    dated = F.lit(None).cast("string")
    days = F.lit(DAY_SIZES[0] * DAY_SIZES[1])
    for shape in ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy"):
        day = F.datediff(F.try_to_timestamp(value, F.lit(shape)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        other = F.date_add(F.lit(FIRST_DAY).cast("date"), permuted(day.cast("long"), *map(F.lit, DAY_SIZES), key).cast("int"))
        dated = F.coalesce(dated, F.when((day >= 0) & (day < days), F.date_format(other, shape)))
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    single = (
        F.when(value.contains("@"), F.concat(F.lit("id"), F.substring(F.sha2(F.concat_ws("|", key, F.lower(value)), 256), 1, 16), F.lit("@mail.invalid")))
        .when(whole(ADDRESS), F.when(~F.exists(parts, lambda part: part.cast("int") > 255), address))
        .when(whole(DATE), dated)
        .otherwise(in_format(value, permuted_digits(digits_of(value), key)))
    )
    numbers = whole(NUMBERS) & ~whole(PHONE)
    return F.when(numbers, with_other_cards(value, key)).otherwise(F.struct(single.alias("text"), single.isNotNull().cast("int").alias("count")))


def pseudonymised(text: Column | str, key: str) -> Column:
    """(text, replaced): the text with every private value replaced, and how many there were.

    Mail and network addresses, phone and card numbers, and dates are private. ``key`` is secret: with
    it, the same value gets the same pseudonym in every document. A null text stays null, with none.
    """
    text = F.col(text) if isinstance(text, str) else text
    values = F.regexp_extract_all(text, F.lit(PRIVATE), F.lit(0))
    others = F.transform(values, lambda value: pseudonym(value, F.lit(key)))
    between = F.split(text, PRIVATE, -1)
    shown = F.concat(F.zip_with(values, others, lambda value, other: F.coalesce(other["text"], value)), F.array(F.lit("")))
    joined = F.array_join(F.zip_with(between, shown, lambda gap, value: F.concat(gap, value)), "")
    replaced = F.aggregate(others, F.lit(0), lambda total, other: total + F.coalesce(other["count"], F.lit(0)))
    may_hold = text.rlike("[0-9@]")
    return F.struct(
        F.when(may_hold, joined).otherwise(text).alias("text"),
        F.when(may_hold, replaced).otherwise(0).alias("replaced"),
    )
