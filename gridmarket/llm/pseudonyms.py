"""Format-preserving pseudonyms for personal data, from keyed Feistel permutations.

A value always gets the same pseudonym under one key, so it stays linked across
documents, and different values of a format get different pseudonyms. Whoever
holds the key can undo the permutation.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmarket.llm.spans import let, replace_matches

ROUNDS = 8
DIGITS = "0123456789"
# Days from 1900-01-01 to 2099-12-31, as two factors for the permutation's halves.
FIRST_DAY, DAY_FACTORS = "1900-01-01", (17, 4297)
# 13 to 19 digits in any groups, and the groups that cards are printed in or may be written in.
CARD = r"(?<![\w.-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-])"
CARD_GROUPS = (r"^[ -]?(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})$",
               r"^(?=(?:[ -]?[0-9]){13,19}$)[ -]?[0-9]{3,}(?:[ -][0-9]{3,})*$")
MOST_GROUPS = 6
# Country codes, none of which starts another: one digit, two digits, else three.
COUNTRY = r"^\+(?:[0-9]{1,3}(?=[ (.-])|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
# With a plus sign; area code and seven digits; a leading zero and the area code; seven digits.
PHONE = (r"(?<![\w+])(?:(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3}(?:\)[ .-]?|[ .-])[0-9]{3}[ .-][0-9]{4}"
         r"|\+[1-9](?:[ ().-]{0,2}[0-9]){6,14}"
         r"|(?<![0-9]{4}[ -])(?<![.,/-])(?=(?:[ /-]?[0-9]){7,12}(?![ /-]?[0-9]))0[1-9][0-9]{0,3}(?:[ /-][0-9]{3,8}){1,2}"
         r"|(?<![.,/-])[0-9]{3}-[0-9]{4}(?!\.[0-9]))(?![\w-])")


def permute(value: Column, high: int | Column, low: int | Column, format_name: str, key: str) -> Column:
    """A keyed permutation of the longs from 0 to ``high * low - 1``.

    The value is split into a high and a low half; each round adds a keyed
    digest of one half to the other, modulo its range, which can be undone.
    """
    high, low = (F.lit(x).cast("bigint") if isinstance(x, int) else x for x in (high, low))

    def mixed(half: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(format_name), turn.cast("string"), half.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")

    def step(state: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        return F.struct(
            F.when(even, (state["high"] + mixed(state["low"], turn)) % high).otherwise(state["high"]).alias("high"),
            F.when(even, state["low"]).otherwise((state["low"] + mixed(state["high"], turn)) % low).alias("low"))

    start = F.struct(F.call_function("div", value, low).alias("high"), (value % low).alias("low"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: s["high"] * low + s["low"])


def _digits_only(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _permute_digits(digits: Column, format_name: str, key: str) -> Column:
    """A digit string of 2 to 18 digits permuted within its length."""
    def permuted(text: Column) -> Column:
        low_width = F.floor(F.length(text) / 2).cast("int")
        ten = lambda width: F.rpad(F.lit("1"), width + 1, F.lit("0")).cast("bigint")
        name = F.length(text)
        value = permute(text.cast("bigint"), ten(F.length(text) - low_width), ten(low_width), format_name, key)
        return F.lpad(value.cast("string"), name, F.lit("0"))
    return let(digits, permuted)


def _fill(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced in turn by those of ``digits``."""
    def put(state: Column, char: Column) -> Column:
        digit = char.rlike("[0-9]")
        return F.struct(F.concat(state["text"], F.when(digit, F.substring(digits, state["next"], 1)).otherwise(char)).alias("text"),
                        (state["next"] + digit.cast("int")).alias("next"))
    return F.aggregate(F.split(layout, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), put,
                       lambda s: s["text"])


def luhn_digit(payload: Column) -> Column:
    """The check digit that follows a card number's other digits."""
    def weigh(total: Column, char: Column) -> Column:
        value = char.cast("int")
        doubled = F.when(value > 4, 2 * value - 9).otherwise(2 * value)
        return F.struct((total["sum"] + F.when(total["double"], doubled).otherwise(value)).alias("sum"),
                        (~total["double"]).alias("double"))
    start = F.struct(F.lit(0).alias("sum"), F.lit(True).alias("double"))
    total = F.aggregate(F.filter(F.split(F.reverse(payload), ""), lambda c: c != ""), start, weigh, lambda s: s["sum"])
    return ((10 - total % 10) % 10).cast("string")


def _whole_card(match: Column, key: str) -> Column:
    """A card number with a right check digit: the others are permuted, then the check digit follows anew."""
    def changed(digits: Column) -> Column:
        new = _permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), "card", key)
        return F.when(_is_card(digits), _fill(match, let(new, lambda n: F.concat(n, luhn_digit(n))))).otherwise(match)
    return let(_digits_only(match), changed)


def _is_card(digits: Column) -> Column:
    return luhn_digit(F.substring(digits, F.lit(1), F.length(digits) - 1)) == F.substring(digits, -1, 1)


def _cards_between(run: Column, layout: str, key: str) -> Column:
    """``run`` with the card numbers of one layout replaced that whole digit groups of it make up.

    The first group that starts a card wins, then the longest card from there.
    """
    def replaced(groups: Column) -> Column:
        written = lambda at, width: F.array_join(F.slice(groups, at + 1, width), "")
        card = lambda text: F.when(F.rlike(text, F.lit(layout)), _is_card(_digits_only(text))).otherwise(False)
        widths = F.transform(groups, lambda _, at: F.coalesce(F.get(F.filter(
            F.array(*map(F.lit, range(MOST_GROUPS, 0, -1))),
            lambda width: (at + width <= F.size(groups)) & let(written(at, width), card)), F.lit(0)), F.lit(0)))
        places = F.filter(F.transform(widths, lambda width, at: F.struct(at.alias("at"), (at + width).alias("end"))),
                          lambda p: p["end"] > p["at"])
        apart = F.aggregate(places, F.slice(places, 1, 0), lambda done, p: F.when(
            F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) <= p["at"], F.array_append(done, p)).otherwise(done))

        def joined(cards: Column) -> Column:
            end = lambda i: F.coalesce(F.get(cards, i - 1)["end"], F.lit(0))
            parts = F.transform(cards, lambda c, i: F.concat(
                written(end(i), c["at"] - end(i)), _whole_card(written(c["at"], c["end"] - c["at"]), key)))
            return F.concat(F.array_join(parts, ""), written(end(F.size(cards)), F.size(groups)))
        return let(apart, joined)
    return let(F.regexp_extract_all(run, F.lit("[ -]?[0-9]+"), F.lit(0)), replaced)


def _card(run: Column, key: str) -> Column:
    """Card numbers in a run of digit groups, which may hold other numbers before and after them.

    Cards written in the usual groups are looked for first, then those in other
    groups of three digits or more. Shorter groups only count when they are all
    there is: among the small numbers of a table, chance would find many cards.
    """
    whole = lambda text: replace_matches(text, CARD, lambda match: _whole_card(match, key))
    other = lambda text: let(_cards_between(text, CARD_GROUPS[1], key), lambda new: F.when(new != text, new).otherwise(whole(text)))
    return let(_cards_between(run, CARD_GROUPS[0], key), lambda new: F.when(new != run, new).otherwise(other(run)))


def iban_check(country: Column, account: Column) -> Column:
    """The two check digits of a bank account number (IBAN), by its remainder modulo 97."""
    def add(rest: Column, char: Column) -> Column:
        digit = char.rlike("[0-9]")
        value = F.when(digit, char.try_cast("int")).otherwise(F.ascii(char) - 55)  # A is 10, B is 11 and so on
        return (rest * F.when(digit, 10).otherwise(100) + value) % 97
    letters = F.filter(F.split(F.concat(account, country, F.lit("00")), ""), lambda c: c != "")
    return F.lpad((98 - F.aggregate(letters, F.lit(0), add)).cast("string"), 2, F.lit("0"))


def _iban(match: Column, key: str) -> Column:
    """Bank account numbers with right check digits: up to 16 last digits are permuted, then the check follows anew."""
    def changed(plain: Column) -> Column:
        country, account = F.substring(plain, 1, 2), F.substring(plain, 5, 30)
        digits = _digits_only(account)
        bank = F.greatest(F.length(digits) - 16, F.lit(0))
        new = F.concat(F.substring(digits, F.lit(1), bank), _permute_digits(F.substring(digits, bank + 1, F.lit(16)), "iban", key))
        filled = let(new, lambda n: F.struct(n.alias("digits"), iban_check(country, _fill(account, n)).alias("check")))
        right = (F.length(digits) > 1) & (iban_check(country, account) == F.substring(plain, 3, 2))
        return F.when(right, let(filled, lambda f: _fill(match, F.concat(f["check"], f["digits"])))).otherwise(match)
    return let(F.replace(match, F.lit(" "), F.lit("")), changed)


def _social_number(match: Column, key: str) -> Column:
    """Social security numbers, permuted among those that may be given out."""
    area, rest = F.substring(match, 1, 3).cast("bigint"), 99 * 9999
    group, serial = F.substring(match, 5, 2).cast("bigint"), F.substring(match, 8, 4).cast("bigint")
    place = area - F.when(area > 666, 2).otherwise(1)  # 000 and 666 are left out

    def written(value: Column) -> Column:
        high, low = F.call_function("div", value, F.lit(rest)), value % rest
        parts = (high + F.when(high >= 665, 2).otherwise(1), F.call_function("div", low, F.lit(9999)) + 1, low % 9999 + 1)
        return F.concat_ws("-", *[F.lpad(part.cast("string"), width, F.lit("0")) for part, width in zip(parts, (3, 2, 4))])
    return let(permute(place * rest + (group - 1) * 9999 + serial - 1, 898, rest, "social", key), written)


def _address(match: Column, key: str) -> Column:
    """IPv4 addresses whose numbers are below 256, permuted among all addresses."""
    def changed(parts: Column) -> Column:
        value = F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, part: total * 256 + part)
        dotted = lambda v: F.concat_ws(".", *[F.shiftright(v, by).bitwiseAND(F.lit(255)).cast("string") for by in (24, 16, 8, 0)])
        return F.when(F.forall(parts, lambda p: p < 256), let(permute(value, 65536, 65536, "address", key), dotted)
                      ).otherwise(match)
    return let(F.transform(F.split(match, r"\."), lambda p: p.cast("bigint")), changed)


def _phone(match: Column, key: str) -> Column:
    """Phone numbers of 7 to 15 digits: the country code stays, the other digits are permuted."""
    country = F.regexp_extract(match, COUNTRY, 0)
    rest = F.substring(match, F.length(country) + 1, F.length(match))
    return F.concat(country, _fill(rest, _permute_digits(_digits_only(rest), "phone", key)))


def _date(order: str) -> Callable[[Column, str], Column]:
    """Calendar dates from 1900 to 2099 in one written order, permuted among these days."""
    def changed(match: Column, key: str) -> Column:
        day = F.try_to_timestamp(match, F.lit(order)).cast("date")
        days = F.date_diff(day, F.lit(FIRST_DAY).cast("date")).cast("bigint")
        moved = F.date_add(F.lit(FIRST_DAY).cast("date"), permute(days, *DAY_FACTORS, "date", key).cast("int"))
        return F.when(days.between(0, DAY_FACTORS[0] * DAY_FACTORS[1] - 1), F.date_format(moved, order)).otherwise(match)
    return changed


def _email(match: Column, key: str) -> Column:
    """Email addresses: 16 keyed letters in place of the name; the domain stays."""
    name = F.sha2(F.concat(F.lit(f"{key}|email|"), F.lower(match)), 256)
    letters = F.translate(F.substring(name, 1, 16), DIGITS + "abcdef", "ghijklmnopabcdef")
    return F.concat(letters, F.regexp_extract(match, "@.*$", 0))


class Format(NamedTuple):
    """A kind of personal data: where it stands in a text, and its pseudonym."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, str], Column]


FORMATS = (
    Format("email", r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63})+", _email),
    # Before cards, since its digit groups may look like one.
    Format("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}"
                   r"(?: ?(?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _iban),
    Format("social", r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])", _social_number),
    Format("card", r"(?<![\w.-])(?=(?:[ -]?[0-9]){13})(?:[ -]?[0-9]++(?!\w|-(?![0-9])))++", _card),
    Format("address", r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|\.[0-9])", _address),
    Format("phone", PHONE, _phone),
    Format("date", r"(?<![\w-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![\w-])", _date("yyyy-MM-dd")),
    Format("year_slash_date", r"(?<![\w/])[0-9]{4}/[0-9]{2}/[0-9]{2}(?![\w/])", _date("yyyy/MM/dd")),
    Format("slash_date", r"(?<![\w/])[0-9]{2}/[0-9]{2}/[0-9]{4}(?![\w/])", _date("MM/dd/yyyy")),
    Format("dot_date", r"(?<![\w.])[0-9]{2}\.[0-9]{2}\.[0-9]{4}(?![\w]|\.[0-9])", _date("dd.MM.yyyy")),
)


def pseudonymise(text: Column, key: str, wanted: Format) -> Column:
    """The text with every valid value of one format replaced by its pseudonym; null stays null.

    Numbers that fail their format's check (a wrong check digit, a part above
    255, no such day) stay as they are.
    """
    return let(text, lambda t: replace_matches(t, wanted.pattern, lambda match: wanted.pseudonym(match, key)))


def pseudonymise_documents(docs: DataFrame, key: str, text_column: str = "text", length_column: str | None = None,
                           formats: tuple[Format, ...] = FORMATS) -> DataFrame:
    """``docs`` with personal data in ``text_column`` replaced, all rows and columns kept.

    ``length_column``, if given, is set to the new text's code points. Whole
    texts are changed where they lie, without a shuffle. Null and empty texts
    stay as they are.
    """
    # One column per format: nested in one expression, their functions are too deep for Spark to resolve.
    changed = reduce(lambda df, f: df.withColumn(text_column, pseudonymise(F.col(text_column), key, f)), formats, docs)
    if length_column is None:
        return changed
    return changed.withColumn(length_column, F.length(text_column).cast(docs.schema[length_column].dataType))
