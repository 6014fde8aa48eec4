"""Replace personal numbers and dates by pseudonyms of the same format.

Payment card numbers, phone numbers, IP addresses, social security numbers and dates are
found by pattern and validated. Each is then permuted within its own format by a keyed
Feistel network: equal values get equal pseudonyms in every document, different values
get different ones, and whoever holds the key could undo it. E-mail addresses have no
numeric format; their name part becomes a keyed digest of the same kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import free_name

ROUNDS = 8

# Patterns of one candidate each, tried in this order at every position.
EMAIL = r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9.-]{1,253}\.[A-Za-z]{2,24}"
IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
SSN = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|(?<![\d.])\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\d){7,12}(?!\d)"
# Cards as they are printed, the longest with up to three digits more after four groups of four.
CARD = (r"(?<![\d.])(?:\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?:[ -]\d{4}){3}"
        rf"(?:[ -](?!{DATE}|{SSN}|{PHONE})\d{{1,3}})?)(?![\d.]?\d)")
# Cards in other groups; such a run of digits ends where another value begins.
LOOSE_CARD = rf"(?<![\d.])\d(?:(?:[ -](?!{DATE}|{SSN}|{PHONE}|{CARD}))?\d){{12,18}}(?![\d.]?\d)"
ANY = "|".join(f"(?:{p})" for p in (EMAIL, IP, DATE, SSN, PHONE, CARD, LOOSE_CARD))

# Days from 1900-01-01 to 2099-12-31; the two factors are the halves of the dates' network.
DATE_LEFT, DATE_RIGHT = 17, 4297


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _draw(key: str, kind: str, step: int, value: Column, modulus: Column) -> Column:
    """A keyed pseudo-random number below ``modulus``."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), F.lit(str(step)), value.cast("string"),
                                modulus.cast("string")), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"), modulus)


def _feistel(state: Column, key: str, kind: str) -> Column:
    """Permute the pair (l, r) with l below m and r below n, by adding keyed draws to each in turn."""
    def step(s: Column, i: int) -> Column:
        left = F.pmod(s["l"] + _draw(key, kind, i, s["r"], s["m"]), s["m"]) if i % 2 == 0 else s["l"]
        right = s["r"] if i % 2 == 0 else F.pmod(s["r"] + _draw(key, kind, i, s["l"], s["n"]), s["n"])
        return F.struct(left.alias("l"), right.alias("r"), s["m"].alias("m"), s["n"].alias("n"))

    def run(state: Column, i: int) -> Column:
        return state if i == ROUNDS else run(_bind(state, lambda s: step(s, i)), i + 1)

    return run(state, 0)


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Permute a text of 2 to 36 digits among the texts of its length."""
    left = F.floor(F.length(digits) / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("bigint")
    state = F.struct(F.substring(digits, F.lit(1), left).cast("bigint").alias("l"),
                     F.substring(digits, left + 1, F.lit(40)).cast("bigint").alias("r"),
                     power(left).alias("m"), power(F.length(digits) - left).alias("n"))
    done = _feistel(state, key, kind)
    return F.element_at(F.transform(F.array(done), lambda s: F.concat(
        F.lpad(s["l"].cast("string"), left, "0"),
        F.lpad(s["r"].cast("string"), F.length(digits) - left, "0"))), 1)


def _check_sum(digits: Column, skip_last: bool) -> Column:
    """The card numbers' weighted digit sum, for texts with or (``skip_last``) without their last digit."""
    order = F.split(F.reverse(digits), "").cast("array<int>")
    odd = 0 if skip_last else 1
    return F.aggregate(F.transform(order, lambda d, i: F.when(i % 2 != odd, d).otherwise(
        F.when(d > 4, d * 2 - 9).otherwise(d * 2))), F.lit(0), lambda a, d: a + d)


def _card_in(match: Column) -> Column:
    """The longest valid card number that ``match`` starts with, or null; what follows may be a security code."""
    heads = F.array(match, *[F.regexp_replace(match, rf"(?:[ -]\d+){{{n}}}$", "") for n in range(1, 7)])
    return F.get(F.filter(heads, lambda h: _bind(F.regexp_replace(h, "[^0-9]", ""), lambda d: (
        F.length(d) >= 13) & (_check_sum(d, False) % 10 == 0))), 0)


def _into_format(match: Column, digits: Column) -> Column:
    """``match`` with its digits replaced in turn by ``digits``; separators stay."""
    parts = F.transform(F.split(match, ""), lambda c: F.struct(c.alias("c"), c.rlike("^[0-9]$").cast("int").alias("d")))
    folded = F.aggregate(parts, F.struct(F.lit("").alias("t"), F.lit(0).alias("n")), lambda a, p: F.struct(
        F.concat(a["t"], F.when(p["d"] == 1, F.substring(digits, a["n"] + 1, F.lit(1))).otherwise(p["c"])).alias("t"),
        (a["n"] + p["d"]).alias("n")))
    return folded["t"]


def pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of one match; what fails validation is returned as it is."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    card = _bind(_card_in(match), lambda c: F.when(c.isNull(), match).otherwise(F.concat(
        _bind(F.regexp_replace(c, "[^0-9]", ""), lambda d: _bind(
            permute_digits(F.substring(d, F.lit(1), F.length(d) - 1), key, "card"), lambda body: _into_format(
                c, F.concat(body, F.pmod(-_check_sum(body, True), F.lit(10)).cast("string"))))),
        F.substring(match, F.length(c) + 1, F.length(match)))))
    phone = _bind(digits, lambda d: _bind(
        permute_digits(F.substring(d, F.length(d) - 6, F.lit(7)), key, "phone"),
        lambda tail: _into_format(match, F.concat(F.substring(d, F.lit(1), F.length(d) - 7), tail))))
    ssn = _bind(permute_digits(digits, key, "ssn"), lambda d: _into_format(match, d))
    octets = F.split(match, r"\.").cast("array<bigint>")
    ip = _bind(_bind(octets, lambda o: _feistel(F.struct(
        (o[0] * 256 + o[1]).alias("l"), (o[2] * 256 + o[3]).alias("r"), F.lit(65536).cast("bigint").alias("m"),
        F.lit(65536).cast("bigint").alias("n")), key, "ip")), lambda s: F.concat_ws(
            ".", *[F.floor(v).cast("string") for h in ("l", "r") for v in (s[h] / 256, s[h] % 256)]))
    day = F.datediff(F.try_to_timestamp(match, F.lit("yyyy-MM-dd")).cast("date"), F.lit("1900-01-01").cast("date"))
    date = _bind(_bind(day.cast("bigint"), lambda n: _feistel(F.struct(
        F.floor(n / DATE_RIGHT).alias("l"), (n % DATE_RIGHT).alias("r"), F.lit(DATE_LEFT).cast("bigint").alias("m"),
        F.lit(DATE_RIGHT).cast("bigint").alias("n")), key, "date")), lambda s: F.date_format(F.date_add(
            F.lit("1900-01-01").cast("date"), (s["l"] * DATE_RIGHT + s["r"]).cast("int")), "yyyy-MM-dd"))
    email = F.concat(F.lit("user-"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(match)), 256), 1, 12),
                     F.lit("@example.invalid"))
    whole = lambda p: match.rlike(f"^(?:{p})$")
    return F.when(match.contains("@"), email).when(whole(IP), ip).when(whole(DATE), F.coalesce(date, match)) \
        .when(whole(SSN), ssn).when(whole(r"\d(?:[ -]?\d){12,18}"), card).otherwise(phone)


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal values in ``text`` replaced, plus ``replaced_values``.

    All rows and other columns stay as they are; null texts stay null. Card numbers with
    a wrong check digit and impossible dates are left alone. ``replaced_values`` counts
    replacements and takes the place of a column of that name in the input.
    """
    found, between, fresh = (free_name(documents, f"pii_{x}") for x in ("found", "between", "fresh"))
    columns = [c for c in documents.columns if c.lower() != "replaced_values"]
    has_any = F.col("text").rlike(r"[0-9@]")
    parts = documents.select(*columns, F.when(has_any, F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias(found)) \
        .withColumn(between, F.when(F.size(found) > 0, F.split("text", ANY))) \
        .withColumn(fresh, F.when(F.size(found) > 0, F.transform(found, lambda m: pseudonym(m, key))))
    text = F.array_join(F.transform(between, lambda p, i: F.concat(p, F.coalesce(F.get(fresh, i), F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip(F.col(found).alias("a"), F.col(fresh).alias("b")), lambda z: z["a"] != z["b"]))
    return parts.select(*[F.coalesce(text, F.col("text")).alias(c) if c == "text" else F.col(c) for c in columns],
                        F.when(F.size(found) > 0, changed).otherwise(0).alias("replaced_values"))
