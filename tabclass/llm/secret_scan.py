"""Find credentials in text: known forms, and strings that look random.

Known forms are assignments to names such as ``password`` or ``api_key``, access-key ids
and long hexadecimal strings.  Beyond them, every long run of key-like characters is a
candidate: a window slides over it, the counts of its characters are kept up to date one
character in and one out, and the window's Shannon entropy follows from them.  Random
keys exceed the threshold of their character class; words, numbers, identifiers and
placeholders on the allow list do not count.  Everything is a column expression.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "entropy"]

#: Characters in the entropy window, and the bits a character from which a window of hexadecimal
#: digits, of capitals with digits, or of any key characters, counts as random.  Of random keys of
#: 20 characters from A-Z and 2-7 or 0-9, 99 % have more than 3.34 bits.
WINDOW, HEX_BITS, CAPITAL_BITS, KEY_BITS = 20, 3.0, 3.3, 3.8

#: Random parts that are no secrets: numbers, and lower-case words with separators.
ALLOWED = r"^[0-9_=+/-]+$|^[/_=+-]*[a-z]+([/_=+-]+[a-z]*)*$"
#: Text that is no part of a secret, while what stands beside it may be: UUIDs, runs of the alphabet, placeholders.
HARMLESS = (r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
            r"|(?i:abcdefghij(?:klmnopqrstuvwxyz)?|0123456789|example|placeholder|your_|xxxx+)")

SPAN = "struct<start:int,rank:int,end:int>"
_FIRST_CODE, _CODES = ord("+"), ord("z") - ord("+") + 1


def _matches(text: Column, pattern: str, rank: int, valid=None) -> Column:
    """Spans of a pattern's matches, from the pieces between them; ``valid`` tells which stay."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pieces = F.arrays_zip(F.transform(between, F.length).alias("gap"), found.alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(acc, piece):
        begin = acc["at"] + piece["gap"]
        end = begin + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        keep = piece["hit"].isNotNull() if valid is None else piece["hit"].isNotNull() & valid(piece["hit"])
        return F.struct(end.alias("at"),
                        F.when(keep, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"])
                        .cast(f"array<{SPAN}>").alias("spans"))

    spans = F.aggregate(pieces, start, step, lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def _weight(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))


def random_part(candidate: Column) -> Column:
    """First and last + 1 character of the candidate's random windows; null without any.

    With counts n of the characters in a window of w, the entropy is log2(w) - sum(n log2 n) / w;
    one character in and one out change at most two of its terms.
    """
    codes = F.transform(F.split(candidate, ""), lambda c: F.ascii(c) - F.lit(_FIRST_CODE))
    left = F.concat(F.array_repeat(F.lit(-1), WINDOW), codes)
    steps = F.slice(F.arrays_zip(codes.alias("new"), left.alias("old")), F.lit(1), F.length(candidate))
    most = lambda bits: F.lit((math.log2(WINDOW) - bits) * WINDOW)
    among = lambda code, *spans: reduce(or_, (code.between(ord(a) - _FIRST_CODE, ord(z) - _FIRST_CODE) for a, z in spans)).cast("int")
    digit = lambda code: among(code, "09")
    letter = lambda code: among(code, "af", "AF")
    capital = lambda code: among(code, "AZ")
    start = F.struct(F.array_repeat(F.lit(0), _CODES).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(0).alias("at"), F.lit(None).cast("int").alias("first"),
                     F.lit(None).cast("int").alias("last"), *(F.lit(0).alias(c) for c in ("digits", "letters", "capitals")))

    def step(acc, x):
        new, old = x["new"], x["old"]
        n_new = F.get(acc["counts"], new)
        n_old = F.when(old >= 0, F.get(acc["counts"], old)).otherwise(F.lit(0))
        total = F.when(new == old, acc["sum"]).otherwise(
            acc["sum"] + _weight(n_new + 1) - _weight(n_new) + _weight(n_old - 1) - _weight(n_old))
        at = acc["at"] + 1
        digits, letters, capitals = (acc[c] + is_a(new) - is_a(old) for c, is_a in (
            ("digits", digit), ("letters", letter), ("capitals", capital)))
        limit = F.when((letters > 0) & (digits + letters == WINDOW), most(HEX_BITS)).when(
            (digits > 0) & (digits + capitals == WINDOW), most(CAPITAL_BITS)).otherwise(most(KEY_BITS))
        hit = (at >= WINDOW) & (total <= limit)
        counts = F.transform(acc["counts"], lambda n, i: n + (i == new).cast("int") - (i == old).cast("int"))
        return F.struct(counts.alias("counts"), total.alias("sum"), at.alias("at"),
                        F.when(hit & acc["first"].isNull(), at - WINDOW).otherwise(acc["first"]).alias("first"),
                        F.when(hit, at).otherwise(acc["last"]).alias("last"),
                        digits.alias("digits"), letters.alias("letters"), capitals.alias("capitals"))

    return F.aggregate(steps, start, step, lambda acc: F.when(
        acc["first"].isNotNull(), F.struct(acc["first"].alias("first"), acc["last"].alias("last"))))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the sorted spans, so that positions stay."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc, span):
        begin, end = F.greatest(acc["at"], span["start"]), F.greatest(acc["at"], span["end"])
        return F.struct(end.alias("at"), F.concat(acc["parts"], F.array(
            F.substring(text, acc["at"] + 1, begin - acc["at"]), F.repeat(F.lit(" "), end - begin))).alias("parts"))

    return F.aggregate(spans, start, step, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with a column ``spans``: array of (start, rank, end), by start and rank.

    Positions are characters from 0, end exclusive; ``rank`` is the place in ``KINDS``.
    Matches of one known form do not overlap; entropy spans are looked for in the text
    between known forms and harmless strings.  Null and empty texts have no spans.  Other columns stay; one that
    is named ``spans`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    value = lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 1)) >= 8
    known = F.concat(_matches(text, ASSIGN, 0, value), _matches(text, ACCESS, 1), _matches(text, HEX, 2))
    found = docs.withColumn("_known", known).withColumn(
        "_cuts", F.sort_array(F.concat("_known", _matches(text, HARMLESS, 3)))).withColumn(
        "_rest", F.when(F.size("_cuts") > 0, _blanked(text, F.col("_cuts"))).otherwise(text)).withColumn(
        "_runs", _matches(F.col("_rest"), CANDIDATE, 3))
    cut = lambda span: F.substring(F.col("_rest"), span["start"] + 1, span["end"] - span["start"])

    def narrowed(run):
        part = random_part(cut(run))
        return F.transform(F.array(part), lambda p: F.struct(
            (run["start"] + p["first"]).alias("start"), run["rank"].alias("rank"),
            (run["start"] + p["last"]).alias("end")))[0]

    likely = F.filter(F.transform("_runs", narrowed), lambda s: s["start"].isNotNull() & ~cut(s).rlike(ALLOWED))
    return found.withColumn("spans", F.sort_array(F.concat("_known", likely))).drop("_known", "_cuts", "_rest", "_runs")


def redact(docs: DataFrame, text_col: str = "text", label: str = "[secret]") -> DataFrame:
    """The documents with every found secret replaced by ``label``; clean texts stay as they are."""
    text = F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc, span):
        # A span that begins inside the last one only extends what is left out.
        part = F.when(span["start"] >= acc["at"], F.array(
            F.substring(text, acc["at"] + 1, span["start"] - acc["at"]), F.lit(label))
        ).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"),
                        F.concat(acc["parts"], part).alias("parts"))

    clean = F.aggregate("spans", start, step, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
    return scan(docs, text_col).withColumn(
        text_col, F.when(F.size("spans") > 0, clean).otherwise(text)).drop("spans")


def describe_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
