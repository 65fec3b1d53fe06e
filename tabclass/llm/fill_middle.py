"""Turn texts into fill-in-the-middle examples, and back.

A text is cut into units, each a word with the white space before it, and two cuts between
units split it into prefix, middle and suffix.  An example shows prefix and suffix first and
the middle last, so a model that reads from left to right learns to fill gaps.  Cuts and
forms come from a hash of the document's id, so any run gives the same examples.

The cutting works on whole Arrow batches: units become one flat column that knows the text of
each unit and its number there, every part of the texts is a filter on those numbers, and the
units that pass are joined again by text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A word with the white space before it, or white space that ends a text.
UNIT = rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
#: A byte that no UTF-8 text holds.
CUT = b"\xff"
#: Bytes of text that are cut at a time.
SLICE_BYTES = 4 << 20

PARTS = "n long, prefix string, middle string, suffix string"


def split_units(texts: pa.Array) -> pa.ListArray:
    """The units of each text as bytes, and an empty one after the last."""
    marked = pc.replace_substring_regex(texts.cast(pa.binary()), pattern=UNIT, replacement=rb"\0" + CUT)
    return pc.split_pattern(marked, CUT)


def remainder(number: pa.Array, divisor: pa.Array) -> pa.Array:
    return pc.subtract(number, pc.multiply(pc.divide(number, divisor), divisor))


def cut_texts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.StructArray:
    """Number of units of each text, and its parts before, between and after two cuts.

    The cuts stand after ``one % (n + 1)`` and ``other % (n + 1)`` of the n units.
    """
    units = split_units(texts)
    places = pc.list_value_length(units).cast(pa.int64())
    one, other = remainder(one, places), remainder(other, places)
    n = pc.subtract(places, 1)
    ends = [pc.multiply(n, 0), pc.min_element_wise(one, other), pc.max_element_wise(one, other), n]

    flat, text = pc.list_flatten(units), pc.list_parent_indices(units)
    before = pc.subtract(pc.cumulative_sum(places), places)
    number = pc.subtract(pa.array(range(len(flat)), pa.int64()), before.take(text))

    def part(start: pa.Array, end: pa.Array) -> pa.Array:
        inside = pc.and_(pc.greater_equal(number, start.take(text)), pc.less(number, end.take(text)))
        offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(pc.subtract(end, start))])
        return pc.binary_join(pa.ListArray.from_arrays(offsets.cast(pa.int32()), flat.filter(inside)), b"").cast(pa.string())

    return pa.StructArray.from_arrays([n, *map(part, ends, ends[1:])], names=["n", "prefix", "middle", "suffix"])


def slices(texts: pa.Array) -> Iterator[slice]:
    """Stretches of rows with about ``SLICE_BYTES`` of text each; a longer text is one of its own."""
    sizes = pc.binary_length(texts).to_pylist()
    start = held = 0
    for row, size in enumerate(sizes):
        if row > start and held + size > SLICE_BYTES:
            yield slice(start, row)
            start, held = row, 0
        held += size
    yield slice(start, len(sizes))


def parts(text: Column, one: Column, other: Column) -> Column:
    """Column form of :func:`cut_texts`."""
    @F.arrow_udf(PARTS)
    def cut(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        return pa.concat_arrays([cut_texts(texts[s], one[s], other[s]) for s in slices(texts)])
    return cut(text, one, other)


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 for each document: the first groups of eight hex digits of a hash."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def make_examples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                  plain_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """One example for each document.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) for
    ``suffix_first_percent`` of the cut texts, or ``plain``: the text as it is, for
    ``plain_percent`` of the documents, for empty texts, and for those that hold one of the
    marks, which could not be told from an example's own.

    Columns: ``doc`` (the id), ``n`` (units of the text), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``example``.  A null text counts as empty, rows that
    repeat an id get the same draws, and no documents give no examples.
    """
    one, other, plain, order = draws(F.col("doc"), seed)
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    texts = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    cut = texts.select("doc", "text", parts(F.col("text"), one, other).alias("cut")).withColumn(
        "form", F.when((F.col("text") == "") | marked | (plain % 100 >= 100 - plain_percent), "plain")
        .when(order % 100 < suffix_first_percent, "spm").otherwise("psm"))
    prefix, middle, suffix = (F.concat(F.lit(mark), F.col(f"cut.{name}")) for mark, name in
                              ((PREFIX, "prefix"), (MIDDLE, "middle"), (SUFFIX, "suffix")))
    chars = lambda part: F.when(F.col("form") != "plain", F.length(f"cut.{part}").cast("long"))
    return cut.select(
        "doc", "cut.n", "form", chars("prefix").alias("prefix_chars"), chars("middle").alias("middle_chars"),
        F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.concat(prefix, suffix, middle)).alias("example"))


def restore_text(example: Column, form: Column) -> Column:
    """The text that an example was made from."""
    pieces = F.split(example, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    in_order = lambda *places: F.concat(*[F.get(pieces, F.lit(i)) for i in places])
    return F.when(form == "plain", example).when(form == "spm", in_order(2, 3, 1)).otherwise(in_order(1, 3, 2))
