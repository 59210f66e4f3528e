"""Format-preserving pseudonyms for personal data in text.

Payment card numbers, phone numbers, internet addresses and dates are found by
pattern, validated (check digit, octets, calendar), and replaced by another
valid value of the same format through a keyed Feistel permutation. A
permutation never maps two values to one, and equal values get the same
pseudonym in every document, so records stay linked. E-mail addresses, which
have no fixed format to permute, get a keyed hash.

All of it is Spark SQL expressions; texts without a match pass unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.tables import documents

ROUNDS = 8
EMAIL = r"(?<![\w.%+-])[\w%+-]++(?:\.[\w%+-]++)*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
CARD = r"(?<![\w.-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?![\w-]|\.\d)"
PHONE = r"(?<![\w+.-])(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d{1,3}[ .-]\d{1,2}(?:[ .-]\d{2}){3,5}|\+\d{1,3}[ .-]\d(?:[ .-]\d{3,4}){2}|\(\d{3}\) ?\d{3}-\d{4}|(?:1-)?\d{3}-\d{3}-\d{4}|(?:1\.)?\d{3}\.\d{3}\.\d{4}(?!\.\d)|\d{3}-\d{2}-\d{4})(?![\w-])"
ADDRESS = r"(?<![\w.-])\d{1,3}(?:\.\d{1,3}){3}(?![\w-]|\.\d)"
DATE = r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d([./-])\d\d\3\d{4})(?![\w/-]|\.\d)"
# Country calling codes: one digit, two digits, or else three.
CALLING_CODE = r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
ANY = "|".join([EMAIL, CARD, PHONE, ADDRESS, DATE])

_CYCLE_DAYS = (189, 773)  # their product is the 146,097 days after which the calendar repeats
_CYCLE_START = "1800-01-01"


def permuted(a: Column, b: Column, size_a: Column, size_b: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs (a, b) below (size_a, size_b), as a struct of a and b.

    Each round adds a hash of one half to the other, modulo its size, which
    can always be undone; hence no two inputs meet.
    """
    def mixed(x: Column, turn: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), size_a, size_b, turn, x).cast("binary"), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size)

    def step(pair: Column, turn: Column) -> Column:
        new_a = F.when(turn % 2 == 0, (pair["a"] + mixed(pair["b"], turn, size_a)) % size_a).otherwise(pair["a"])
        new_b = F.when(turn % 2 == 1, (pair["b"] + mixed(pair["a"], turn, size_b)) % size_b).otherwise(pair["b"])
        return F.struct(new_a.alias("a"), new_b.alias("b"))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, step)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits."""
    n = F.length(digits)
    left = F.floor(n / 2).cast("int")
    sizes = [F.rpad(F.lit("1"), k + 1, "0").cast("long") for k in (left, n - left)]
    pair = permuted(digits.substr(F.lit(1), left), digits.substr(left + 1, n), *sizes, key, kind)
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["a"].cast("string"), left, "0"), F.lpad(p["b"].cast("string"), n - left, "0")))[0]


def _in_format(value: Column, digits: Column, kept: Column) -> Column:
    """``value`` with its digits after the first ``kept`` ones replaced in order by ``digits``."""
    def place(i: Column) -> Column:
        seen = F.length(_digits(value.substr(F.lit(1), i)))
        own = value.substr(i, F.lit(1))
        return F.when(own.rlike(r"\d") & (seen > kept), digits.substr(seen - kept, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), place), "")


def luhn_sum(digits: Column, double_last: bool) -> Column:
    """The Luhn sum of a digit string, doubling every second digit from the right."""
    def add(total: Column, i: Column) -> Column:
        d = digits.substr(F.length(digits) - i, F.lit(1)).cast("int")
        twice = (i % 2 == (0 if double_last else 1))
        return total + F.when(twice, F.floor(d * 2 / 10).cast("int") + d * 2 % 10).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = F.transform(F.array(digits.substr(F.lit(1), F.length(digits) - 1)), lambda d: _permuted_digits(d, key, "card"))
    new = F.transform(body, lambda d: F.concat(d, F.pmod(-luhn_sum(d, True), F.lit(10)).cast("string")))
    changed = F.transform(new, lambda d: _in_format(value, d, F.lit(0)))[0]
    return F.when(luhn_sum(digits, False) % 10 == 0, changed).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The calling code after a plus sign stays, and so does a leading 1.

    Only the digits after it count, so a number gets the same pseudonym however it is written.
    """
    called = F.length(F.regexp_extract(F.regexp_replace(value, r"[^+\d]", ""), CALLING_CODE, 1))
    code = F.when(value.rlike(r"^1[.-]"), 1).otherwise(called)
    number = _digits(value).substr(code + 1, F.length(value))
    return F.transform(F.array(_permuted_digits(number, key, "phone")), lambda d: _in_format(value, d, code))[0]


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    half = F.lit(65536).cast("long")
    pair = permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], half, half, key, "address")
    octets = lambda x: F.concat_ws(".", F.floor(x / 256).cast("string"), (x % 256).cast("string"))
    changed = F.transform(F.array(pair), lambda p: F.concat_ws(".", octets(p["a"]), octets(p["b"])))[0]
    return F.when(F.array_max(parts) <= 255, changed).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Dates of the years 1800 to 2199; day before month unless only the reverse is a date."""
    iso = value.rlike(r"^\d{4}-")
    day_first = F.try_to_date(F.regexp_replace(value, r"^(\d\d).(\d\d).(\d{4})$", "$3-$2-$1"), "yyyy-MM-dd")
    month_first = F.try_to_date(F.regexp_replace(value, r"^(\d\d).(\d\d).(\d{4})$", "$3-$1-$2"), "yyyy-MM-dd")
    days = F.datediff(F.coalesce(day_first, month_first), F.lit(_CYCLE_START).cast("date"))
    a, b = (F.lit(n).cast("long") for n in _CYCLE_DAYS)
    pair = permuted(F.floor(days / _CYCLE_DAYS[1]), days % _CYCLE_DAYS[1], a, b, key, "date")

    def write(p: Column) -> Column:
        new = F.date_add(F.lit(_CYCLE_START).cast("date"), (p["a"] * _CYCLE_DAYS[1] + p["b"]).cast("int"))
        form = F.when(iso, F.date_format(new, "yyyyMMdd")).when(day_first.isNotNull(), F.date_format(new, "ddMMyyyy"))
        return _in_format(value, form.otherwise(F.date_format(new, "MMddyyyy")), F.lit(0))

    inside = days.between(0, _CYCLE_DAYS[0] * _CYCLE_DAYS[1] - 1)
    return F.when(inside, F.transform(F.array(pair), write)[0]).otherwise(value)


def _email(value: Column, key: str) -> Column:
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit("email"), F.lower(value)).cast("binary"), 256)
    return F.concat(F.lit("user-"), F.substring(digest, 1, 16), F.lit("@mail.example"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; values that fail validation stay."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(whole(r"\d{1,3}(?:\.\d{1,3}){3}"), _address(value, key))
        .when(whole(r"\d{4}-\d\d-\d\d|\d\d[./-]\d\d[./-]\d{4}"), _date(value, key))
        .when(whole(r"\d[\d -]{11,}\d") & (F.length(_digits(value)) >= 13), _card(value, key))
        .otherwise(_phone(value, key))
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text``; ``key`` is the secret that fixes the permutations.

    NULL and empty texts stay as they are, and so do all other columns.
    """
    text = F.col("text").cast("string")
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    new = F.concat(F.transform(found, lambda v: pseudonym(v, key)), F.array(F.lit("")))
    rebuilt = F.array_join(F.flatten(F.zip_with(F.split(text, ANY, -1), new, lambda a, b: F.array(a, b))), "")
    return docs.withColumn("text", F.when(text.rlike(ANY), rebuilt).otherwise(text))


def pseudonymous_documents(spark: SparkSession, base_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    return pseudonymize(documents(spark, base_dir), key)
