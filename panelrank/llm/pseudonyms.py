"""Replace personal values in texts by pseudonyms of the same format.

Values are found by pattern and validated: card numbers by their check digit, IPv4 addresses
by their range, dates by the calendar.  Each is permuted within its format by a keyed Feistel
network, so equal values get equal pseudonyms in every document, different values get
different ones, and card numbers, addresses and dates stay valid.  Everything is a Spark SQL
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
DIGITS, SMALL, CAPITAL, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"

# In order of precedence.  Numbers don't continue a word or a longer number.
_FREE, _END = r"(?<![\p{L}\p{N}_])", r"(?![\p{L}\p{N}_])"
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": _FREE + r"(?=[a-fA-F]*[0-9])[0-9a-fA-F]{32,}" + _END,
    "address": _FREE + r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}" + _END + r"(?!\.\d)",
    "date": _FREE + r"(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})" + _END,
    "card": _FREE + r"(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4})" + _END,
}
# A phone number of country code 1 has ten more digits.  Others have groups of open length, none of which starts another
# value; where that leaves too few, such as in +33 (06) 12.34.56.78, they take the other value whole.
# The last of the other patterns is the card's: four groups of four digits before a fifth may begin within the phone number.
_AREA, _OTHER = r"\d{1,3}[ .-]?\(?\d{2,4}\)?", "|".join(PATTERNS.values()) + r"(?![ -]\d{4}" + _END + ")"
_LENGTHS = (
    r"1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}" + _END,
    _AREA + rf"(?:[ .-]?(?!{_OTHER})\d{{2,4}}){{2,4}}" + _END,
    _AREA + r"(?:[ .-]?\d{2,4}){2,4}" + _END + r"(?![./@-][\p{L}\p{N}])",
)
PATTERNS["phone"] = rf"(?<![\p{{L}}\p{{N}}_+])\+(?:{'|'.join(_LENGTHS)})|" + _FREE + r"\(\d{3}\) ?\d{3}[ .-]\d{4}" + _END
# Every value of these patterns holds one of these characters; most texts hold none.
MARK = "[@0-9]"
# Dates of the years 1900 to 2099 are 17 x 4297 days.
FIRST_DAY, DAY_PARTS = "1900-01-01", (17, 4297)


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def permuted(parts: Column, key: str, kind: Column) -> Column:
    """A keyed permutation of arrays of structs ``(v, r)`` with ``0 <= v < r``, keeping every ``r``.

    The halves of the array take turns: each value is shifted, modulo its range, by a digest of
    the other half.  Every turn can be undone, so no two inputs meet.
    """

    def turn(halves: Column, number: Column) -> Column:
        seen = F.concat_ws("|", F.lit(key), kind, number.cast("string"), F.array_join(F.transform(halves.b, lambda x: x.v.cast("string")), ","))
        shift = lambda i: F.conv(F.left(F.sha2(F.concat_ws("|", i.cast("string"), seen), 256), F.lit(12)), 16, 10).cast("long")
        moved = F.transform(halves.a, lambda x, i: F.struct(((x.v + shift(i)) % x.r).alias("v"), x.r.alias("r")))
        return F.struct(halves.b.alias("a"), moved.alias("b"))

    half = F.ceil(F.size(parts) / 2).cast("int")
    halves = F.struct(F.slice(parts, F.lit(1), half).alias("a"), F.slice(parts, half + 1, F.size(parts)).alias("b"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), halves, turn, lambda h: F.concat(h.a, h.b))


def _part(value: Column, size: Column | int) -> Column:
    return F.struct(value.cast("long").alias("v"), (F.lit(size) if isinstance(size, int) else size).cast("long").alias("r"))


def characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, r"\D+", "")


def refilled(form: Column, digits: Column) -> Column:
    """The text ``form`` with its digits replaced by ``digits`` in turn."""
    place = lambda i: F.length(digits_of(F.left(form, i + 1)))
    return F.array_join(F.transform(characters(form), lambda c, i: F.when(c.between("0", "9"), F.substr(digits, place(i), F.lit(1))).otherwise(c)), "")


def luhn_sum(digits: Column) -> Column:
    """The check sum of a card number, a multiple of ten if it is valid."""
    doubled = lambda d, i: F.when((F.length(digits) - i) % 2 == 0, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    values = F.transform(characters(digits), lambda c, i: doubled(c.cast("int"), i).cast("int"))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _alphabet(char: Column, kind: Column) -> Column:
    """The characters that may stand in for this one; only itself if it belongs to no alphabet."""
    known = F.when(kind == "secret", F.lit(HEX)).when(char.between("0", "9"), F.lit(DIGITS))
    return known.when(char.between("a", "z"), F.lit(SMALL)).when(char.between("A", "Z"), F.lit(CAPITAL)).otherwise(char)


def _date_format(value: Column) -> Column:
    """The order of a date's parts; with slashes the day comes first unless only the month can."""
    slashed = F.when(F.try_to_timestamp(value, F.lit("dd/MM/yyyy")).isNull(), "MM/dd/yyyy").otherwise("dd/MM/yyyy")
    return F.when(F.contains(value, F.lit("-")), "yyyy-MM-dd").when(F.contains(value, F.lit(".")), "dd.MM.yyyy").otherwise(slashed)


def _day(value: Column) -> Column:
    """Days from the first day to a date; null if it isn't in the calendar."""
    return F.datediff(F.try_to_timestamp(value, _date_format(value)).cast("date"), F.lit(FIRST_DAY).cast("date"))


def _octets(value: Column) -> Column:
    return F.transform(F.split(value, r"\."), lambda o: o.cast("int"))


def kind_of(value: Column) -> Column:
    """The first kind whose pattern a value matches, if it is valid; else null."""
    valid = {
        "address": F.forall(_octets(value), lambda o: o < 256),
        "date": _day(value).between(0, DAY_PARTS[0] * DAY_PARTS[1] - 1),
        "card": luhn_sum(digits_of(value)) % 10 == 0,
    }
    out = F.lit(None).cast("string")
    for kind in reversed(PATTERNS):
        out = F.when(F.regexp_like(value, F.lit(f"^(?:{PATTERNS[kind]})$")), F.when(valid.get(kind, F.lit(True)), F.lit(kind))).otherwise(out)
    return out


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a value that matches one of ``PATTERNS``; the value itself if it isn't valid.

    Of an email address the part before the ``@`` changes, of a phone number all but the country code.  A hexadecimal
    secret gets the same pseudonym in small and capital letters, in capitals if it holds any.
    """
    number, at, code = digits_of(value), F.instr(value, "@"), F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    high, low = DAY_PARTS

    def of(kind: Column) -> Column:
        text = F.when(kind == "email", F.left(value, at - 1)).when(kind == "card", F.left(number, F.length(number) - 1))
        text = text.when(kind == "secret", F.lower(value)).when(kind == "phone", digits_of(F.substr(value, F.length(code) + 1))).otherwise(value)
        parts = (
            F.when(kind == "address", F.transform(_octets(value), lambda o: _part(o, 256)))
            .when(kind == "date", F.array(_part(F.floor(_day(value) / low), high), _part(_day(value) % low, low)))
            .otherwise(F.transform(characters(text), lambda c: _part(F.instr(_alphabet(c, kind), c) - 1, F.length(_alphabet(c, kind)))))
        )
        letter = lambda c, x: F.substr(_alphabet(c, kind), (x.v + 1).cast("int"), F.lit(1))

        def written(new: Column) -> Column:
            day = F.date_add(F.lit(FIRST_DAY).cast("date"), (new[0].v * low + new[1].v).cast("int"))
            checked = lambda t: F.concat(t, ((10 - luhn_sum(F.concat(t, F.lit("0"))) % 10) % 10).cast("string"))
            spelled = lambda t: (
                F.when(kind == "email", F.concat(t, F.substr(value, at)))
                .when(kind == "card", refilled(value, checked(t)))
                .when((kind == "secret") & (value != F.lower(value)), F.upper(t))
                .when(kind == "phone", F.concat(code, refilled(F.substr(value, F.length(code) + 1), t)))
                .otherwise(t)
            )
            return (
                F.when(kind == "address", F.array_join(F.transform(new, lambda x: x.v.cast("string")), "."))
                .when(kind == "date", F.call_function("date_format", day, _date_format(value)))
                .otherwise(let(F.array_join(F.zip_with(characters(text), new, letter), ""), spelled))
            )

        return F.when(kind.isNull(), value).otherwise(let(permuted(parts, key, kind), written))

    return let(kind_of(value), of)


def pseudonymised(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The documents as one struct column ``document``, with ``text`` rewritten and ``n_replaced`` values.

    Whoever knows ``key`` can undo the permutation, so it is a secret.  A null text stays null and has no values; texts
    without values stay as they are.
    """
    pattern = "|".join(f"(?:{p})" for p in PATTERNS.values())
    old = F.col(text).cast("string")
    values = F.when(F.regexp_like(old, F.lit(MARK)), F.regexp_extract_all(old, F.lit(pattern), F.lit(0)))
    found = docs.select(F.struct("*").alias("document"), old.alias("_old"), values.alias("_found"))
    found = found.withColumn("_new", F.when(F.size("_found") > 0, F.transform("_found", lambda m: pseudonym(m, key))))
    pairs = F.zip_with(F.split("_old", pattern, -1), F.concat("_new", F.array(F.lit(""))), lambda gap, new: F.concat(gap, new))
    return found.select(
        "document",
        F.when(F.size("_found") > 0, F.array_join(pairs, "")).otherwise(F.col("_old")).alias("text"),
        F.coalesce(F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x)), F.lit(0)).alias("n_replaced"),
    )
