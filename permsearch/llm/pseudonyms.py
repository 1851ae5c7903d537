"""Keyed pseudonyms for personal data that keep its format, as column expressions.

Card numbers, phone numbers, IPv4 addresses and dates are run through a Feistel
network over exactly the values that their format allows.  Different values get
different pseudonyms, and a value gets the same one in every document.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SETTING = "spark.permsearch.pseudonymKey"
ROUNDS = 8
DAYS = 36_525  # a date stays within its span of so many days, counted from 1900-01-01

# What each kind looks like. No digit, letter or joining mark may touch a number.
KINDS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9À-ɏ][\w.+À-ɏ-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "secret": r"(?<![A-Za-z0-9])(?=[a-fA-F]*[0-9])[0-9a-fA-F]{32,64}(?![A-Za-z0-9])",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\w|\.\d)",
    "date": r"(?<![\w/.-])(?:19|20)\d\d([-/.])(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])(?![\w/-]|\.\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\w)|(?<![\w+(])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\w)|(?<![\w+-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "number": r"(?<![\w+.-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?!\w|[.-]\d)",
}


def secret_key(spark: SparkSession) -> str:
    """The key in the setting ``KEY_SETTING``; where it is unset, a random one that holds as long as the session."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def keyed(key: str, *values: Column) -> Column:
    """A number below 2^52 that only the key's holder can derive."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *[v.cast("string") for v in values], F.lit(key)), 256), 1, 13), 16, 10).cast("long")


def permuted(value: Column, left: Column, right: Column, key: str, use: Column | str) -> Column:
    """``value``, one of ``left`` x ``right`` numbers from 0 on, permuted among them.

    The halves take turns in being shifted by a keyed hash of the other half,
    which can be undone and never leaves the range.
    """
    use = F.lit(use) if isinstance(use, str) else use

    def turn(state: Column, k: Column) -> Column:
        a = F.pmod(state["a"] + keyed(key, use, k, state["b"]), left).cast("long")
        b = F.pmod(state["b"] + keyed(key, use, k + F.lit(100), a), right).cast("long")
        return F.struct(a.alias("a"), b.alias("b"))

    start = F.struct(F.floor(value / right).cast("long").alias("a"), F.pmod(value, right).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turn, lambda s: s["a"] * right + s["b"])


def permuted_digits(digits: Column, key: str, use: str) -> Column:
    """A string of up to 18 digits permuted among those of its length."""
    n = F.length(digits)
    half = F.pow(F.lit(10), F.floor(n / 2)).cast("long")
    return F.lpad(permuted(digits.cast("long"), F.pow(F.lit(10), n - F.floor(n / 2)).cast("long"), half, key,
                           F.concat(F.lit(use), n.cast("string"))).cast("string"), n, "0")


def check_digit(digits: Column) -> Column:
    """The digit that makes ``digits`` and itself pass the Luhn test."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, k: F.when(k % 2 == 1, d.cast("int"))
                         .when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2))
    return ((10 - F.aggregate(places, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10) % 10).cast("string")


def refilled(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced, in order, by ``digits``."""
    state = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    filled = F.aggregate(F.split(pattern, ""), state, lambda s, c: F.when(
        c.rlike(r"^\d$"), F.struct(F.concat(s["text"], F.substr(digits, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))))
    return filled["text"]


def pseudonym(kind: str, found: Column, key: str) -> Column:
    """What stands for one match of a kind; values that aren't valid stay as they are."""
    digits = F.regexp_replace(found, r"\D", "")
    if kind == "email":  # a new local part; the domain tells of no person
        return F.concat(F.lit("u"), F.substring(F.sha2(F.concat(F.lit(key), F.lower(found)), 256), 1, 12), F.lit("@"), F.substring_index(found, "@", -1))
    if kind == "secret":
        return F.substr(F.concat(F.sha2(F.concat(F.lit(key), found), 256)), F.lit(1), F.length(found))
    if kind == "ip":
        value = F.aggregate(F.split(found, r"\."), F.lit(0).cast("long"), lambda a, b: a * 256 + b.cast("long"))
        mixed = permuted(value, F.lit(65_536), F.lit(65_536), key, "ip")
        return F.concat_ws(".", *[F.pmod(F.shiftright(mixed, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)])
    if kind == "date":
        day = F.datediff(F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date"), F.lit("1900-01-01").cast("date"))
        span = F.floor(day / DAYS)
        new = F.date_add(F.lit("1900-01-01").cast("date"), (span * DAYS + permuted(F.pmod(day, F.lit(DAYS)), F.lit(75), F.lit(487), key, "date")).cast("int"))
        return F.when(day.isNull(), digits).otherwise(F.date_format(new, "yyyyMMdd"))
    if kind == "phone":  # the first digits, a country code or the like, stay
        kept = F.when(found.startswith("+"), F.length(F.regexp_extract(found, r"^\+(\d{1,3})", 1))).otherwise(F.lit(0))
        return F.concat(F.substr(digits, F.lit(1), kept), permuted_digits(F.substr(digits, kept + 1), key, "phone"))
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    new = permuted_digits(body, key, "number")
    valid = check_digit(body) == F.right(digits, F.lit(1))
    # A number that passes the test gets one that passes it too, any other one that fails it alike.
    shift = F.pmod(F.right(digits, F.lit(1)).cast("int") - check_digit(body).cast("int"), F.lit(10))
    return F.concat(new, F.when(valid, check_digit(new)).otherwise(F.pmod(check_digit(new).cast("int") + shift, F.lit(10)).cast("string")))


def replaced(text: Column, kind: str, key: str) -> tuple[Column, Column]:
    """``text`` with every match of a kind replaced, and the number of matches."""
    pattern = F.lit(KINDS[kind])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    new = F.transform(found, lambda m: refilled(m, pseudonym(kind, m, key)) if kind in ("date", "phone", "number") else pseudonym(kind, m, key))
    gaps = F.split(text, KINDS[kind], -1)
    return F.array_join(F.zip_with(gaps, new, lambda gap, name: F.concat(gap, F.coalesce(name, F.lit("")))), ""), F.size(found)


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` by keyed pseudonyms and add ``n_replaced``, the number of values.

    E-mail addresses and long hexadecimal secrets, which have no small set of
    values, get keyed digests in their format.  Dates that don't exist stay.  A
    null text stays null with 0 replacements.  All other columns stay; one
    named ``n_replaced`` is replaced.
    """
    columns = [c for c in documents.columns if c.lower() not in ("text", "n_replaced")]
    state = F.struct(F.col("text").alias("text"), F.lit(0).alias("n"))

    def step(rows: DataFrame, kind: str) -> DataFrame:
        text = F.col("_state.text")
        new, n = replaced(text, kind, key)
        # Most texts hold nothing of a kind: one search settles that.
        return rows.withColumn("_state", F.when(text.rlike(KINDS[kind]), F.struct(new.alias("text"), (F.col("_state.n") + n).alias("n")))
                               .otherwise(F.col("_state")))

    rows = reduce(step, KINDS, documents.select(F.struct("*").alias("_row"), state.alias("_state")))
    new = {"text": F.col("_state.text"), "n_replaced": F.col("_state.n")}
    order = [c for c in documents.columns if c.lower() != "n_replaced"]
    return rows.select(*[new["text"].alias(c) if c not in columns else F.col("_row")[c].alias(c) for c in order],
                       new["n_replaced"].alias("n_replaced"))


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data, by the session's key."""
    return pseudonymize(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), secret_key(spark))
