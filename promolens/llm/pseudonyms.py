"""Pseudonyms in place of personal numbers, dates and addresses.

Every value is moved by a keyed permutation of all values of its format: a Feistel network,
which changes one half of the value by a keyed hash of the other, in turns.  Equal values get
equal pseudonyms in every document, different ones never collide, and a card number, date or
network address turns into another valid one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.matches import SPANS, replaced, spans

ROUNDS = 8
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
DATE = r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d([./])\d\d\1\d{4})(?!\d)"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
# Country codes by the number of digits that follow them; other numbers have 7 to 15 in all.
LENGTHS = {"10": "1|7|30|52|57|58|90|91|98", "9": "27|31|33|34|40|41|48|56|61|93|94|351|380|420|421|966",
           "8": "45|47|53|65|370|371|386", "9,10": "44|81|84|92", "8,9": "32|36|51|66|353|359|385|971|972",
           "8,10": "20|60|63|64|82", "10,11": "54|55|86", "6,11": "39|49", "7,9": "46"}
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:[ .-]?\(0\))?"
_DIGIT = r"(?:[ .-]?\(|\)?[ .-]?)\d"
PHONE = "(?:" + "|".join(
    [rf"\+(?:{codes})(?:[ .-]?\(0\))?(?:{_DIGIT}){{{count}}}(?!\d)" for count, codes in LENGTHS.items()]
    + [rf"(?=\+\d(?:{_DIGIT}){{6}}){COUNTRY}(?:{_DIGIT}){{4,12}}(?!\d)"]) + ")"
# Digit groups in a row, up to a date or network address: a card may stand next to other numbers.
CARD = (r"(?<!\d)(?=\d(?:[ -]?\d){12})\d++(?:[ -](?!\d{4}-\d\d-\d\d(?!\d)|\d\d[./]\d\d[./]\d{4}(?!\d)"
        r"|\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))\d++)*+")
CARD_PART = r"^(?=\d(?:[ -]?\d){12,18}$)\d{3,}(?:[ -]\d{3,})*$"
# Numbers as the large card schemes issue them.
ISSUED = r"^(?:4\d{12}(?:\d{3}){0,2}|(?:5[1-5]|2[2-7]|35|6\d)\d{14}|3[47]\d{13}|3[068]\d{12})$"
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # 17 x 4297 days: 1900 to 2099
FORMATS = ["yyyy-MM-dd", "dd/MM/yyyy", "dd.MM.yyyy", "MM/dd/yyyy"]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _noise(key: Column, turn: Column, other: Column) -> Column:
    """64 hexadecimal digits that depend on the key, the turn and the half that stays."""
    return F.sha2(F.concat_ws("|", key, turn, other), 256)


def _number(hexes: Column) -> Column:
    return F.conv(hexes, 16, 10).cast("bigint")


def permuted_pair(a: Column, b: Column, sizes: tuple[int, int], key: Column) -> Column:
    """Permute the pairs with ``a < sizes[0]`` and ``b < sizes[1]``; returns ``(a, b)``."""
    def turn(pair: Column, i: Column) -> Column:
        moved = F.pmod(pair["a"] + _number(F.substring(_noise(key, i, pair["b"]), 1, 12)), pair["m"])
        return F.struct(pair["b"].alias("a"), moved.alias("b"), pair["n"].alias("m"), pair["m"].alias("n"))

    whole = [F.lit(size).cast("bigint") for size in sizes]
    start = F.struct(a.cast("bigint").alias("a"), b.cast("bigint").alias("b"), whole[0].alias("m"), whole[1].alias("n"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permuted_text(value: Column, key: Column) -> Column:
    """Permute the texts of one shape: digits stay digits, small and capital letters stay so."""
    def moved(half: Column, noise: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            step = _number(F.substr(noise, i % 32 * 2 + 1, F.lit(2)))
            first = F.when(c.rlike("[0-9]"), 48).when(c.rlike("[a-z]"), 97).when(c.rlike("[A-Z]"), 65)
            ways = F.when(first == 48, 10).otherwise(26)
            return F.coalesce(F.char(first + (F.ascii(c) - first + step) % ways), c)
        return F.array_join(F.transform(F.split(half, ""), one), "")

    def turn(pair: Column, i: Column) -> Column:
        return F.struct(pair["b"].alias("a"), moved(pair["a"], _noise(key, i, pair["b"])).alias("b"))

    cut = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), cut).alias("a"), F.substr(value, cut + 1).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda p: F.concat(p["a"], p["b"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced by ``digits`` in turn."""
    return F.array_join(F.transform(F.split(shape, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substr(digits, F.length(_digits(F.substr(shape, F.lit(1), i + 1))), F.lit(1)))
        .otherwise(c)), "")


def _valid(value: Column) -> Column:
    return F.call_function("luhn_check", _digits(value))


def _card(value: Column, key: Column) -> Column:
    """Another card number in place of one whose check digit holds."""
    def numbered(body: Column) -> Column:
        checks = F.array(*(F.lit(str(d)) for d in range(10)))
        return F.concat(body, F.filter(checks, lambda d: F.call_function("luhn_check", F.concat(body, d)))[0])
    digits = _digits(value)
    body = permuted_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    return _let(_let(body, numbered), lambda new: _refilled(value, new))


def _cards_within(row: Column) -> Column:
    """Places of the cards among the groups of a row, without overlap; the likeliest ones win."""
    def from_group(groups: Column) -> Column:
        return F.flatten(F.transform(groups, lambda first, i: F.transform(F.slice(groups, i + 1, 6), lambda last: F.struct(
            first["start"].alias("start"), last["end"].alias("end"),
            F.substr(row, first["start"] + 1, last["end"] - first["start"]).alias("value")))))

    def add(taken: Column, part: Column) -> Column:
        free = ~F.exists(taken, lambda t: (t["start"] < part["end"]) & (part["start"] < t["end"]))
        return F.when(free, F.array_append(taken, part["part"])).otherwise(taken).cast(SPANS)

    parts = F.filter(_let(spans(row, r"\d+"), from_group), lambda p: p["value"].rlike(CARD_PART) & _valid(p["value"]))
    ranked = F.array_sort(F.transform(parts, lambda p: F.struct(
        (~_digits(p["value"]).rlike(ISSUED)).alias("unusual"), (-F.length(_digits(p["value"]))).alias("shortness"),
        p["start"].alias("start"), p["end"].alias("end"), p.alias("part"))))
    return F.array_sort(F.aggregate(ranked, F.array().cast(SPANS), add))


def _cards(row: Column, key: Column) -> Column:
    """A row of digit groups with the card numbers in it replaced; other numbers stay."""
    whole = F.array(F.struct(F.lit(0).alias("start"), F.length(row).alias("end"), row.alias("value"))).cast(SPANS)
    cards = F.when(F.length(_digits(row)).between(13, 19) & _valid(row), whole).otherwise(_cards_within(row))

    def add(done: Column, card: Column) -> Column:
        gap = F.substr(row, done["at"] + 1, card["start"] - done["at"])
        return F.struct(card["end"].alias("at"), F.concat(done["text"], gap, _card(card["value"], key)).alias("text"))

    return F.aggregate(cards, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add,
                       lambda done: F.concat(done["text"], F.substr(row, done["at"] + 1)))


def _phone(value: Column, key: Column) -> Column:
    """A phone number; its country code stays, and so does a zero in brackets after it."""
    country = F.regexp_extract(value, COUNTRY, 0)
    rest = F.substr(value, F.length(country) + 1)
    return F.concat(country, _let(permuted_text(_digits(rest), key), lambda new: _refilled(rest, new)))


def _email(value: Column, key: Column) -> Column:
    """An e-mail address; its domain stays."""
    name = F.substring_index(value, "@", 1)
    return F.concat(permuted_text(name, key), F.substr(value, F.length(name) + 1))


def _address(value: Column, key: Column) -> Column:
    """A network address with four numbers up to 255."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    pair = permuted_pair(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (65_536, 65_536), key)
    new = _let(pair, lambda p: F.concat_ws(".", *(x.cast("string") for x in (
        F.shiftright(p["a"], 8), p["a"] % 256, F.shiftright(p["b"], 8), p["b"] % 256))))
    return F.when(F.array_max(parts) < 256, new).otherwise(value)


def _date_in(value: Column, form: str, key: Column) -> Column:
    """The pseudonym of a date written in one form; null for anything else."""
    first = F.lit(FIRST_DAY).cast("date")

    def moved(day: Column) -> Column:
        pair = permuted_pair(F.floor(day / DAYS[1]), day % DAYS[1], DAYS, key)
        return _let(pair, lambda p: F.date_format(
            F.date_add(first, (p["a"] * DAYS[1] + p["b"]).cast("int")), form))

    day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), first)
    return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), _let(day, moved))


def _date(value: Column, key: Column) -> Column:
    """A date that exists, from 1900 to 2099, in one of ``FORMATS``."""
    return F.coalesce(*(_date_in(value, form, key) for form in FORMATS), value)


def pseudonymised(text: Column, key: Column) -> Column:
    """The text with all personal values replaced by pseudonyms under ``key``."""
    kinds = [(EMAIL, _email), (DATE, _date), (ADDRESS, _address), (PHONE, _phone), (CARD, _cards)]

    def change(value: Column) -> Column:
        out = value
        for pattern, new in reversed(kinds):
            out = F.when(value.rlike(f"^(?:{pattern})$"), new(value, key)).otherwise(out)
        return out
    # The date pattern refers to its first group, so it comes first.
    return replaced(text, "|".join([DATE, EMAIL, ADDRESS, PHONE, CARD]), change)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced; all else stays.

    Covers e-mail addresses (the name before the @), dates, IPv4 addresses, phone numbers in
    international form and card numbers with a right check digit.  The same value gets the
    same pseudonym wherever it stands and however its digits are grouped; a card right next to
    other numbers is found if its groups have three digits or more, since rows of small numbers
    often pass the check.  What fails its check is left alone, as are null and empty texts, and
    repeated rows stay repeated.  Keep ``key`` secret: it undoes the pseudonyms.  It reaches the tasks
    as the one row of a subquery, since a literal would stand in the plan and in Spark's event log.
    """
    held = "_key"
    while held in docs.columns:
        held = "_" + held
    secret = docs.sparkSession.sql("SELECT * FROM VALUES (:key) AS held(key)", args={"key": key}).scalar()
    return docs.withColumn(held, secret).withColumn(text, pseudonymised(F.col(text), F.col(held))).drop(held)
