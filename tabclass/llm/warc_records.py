"""Derived WARC records: what a crawled page says about itself, and its plain text.

Every response record gives two records that refer back to it: ``metadata`` with the
page's title, language, links and the source's own headers and digest, and ``conversion``
with the text.  Both carry the digests of source and block, so any text can be traced to
the bytes it came from.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)")
_TITLE = re.compile(r"(?is)<title\b[^<>]*>(.*?)</title\s*>")
_LANGUAGE = re.compile(r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([\w-]+)""")
_LINK = re.compile(r"""(?i)<a\b[^<>]*?\bhref\s*=\s*(?:"([^"<>]*)"|'([^'<>]*)'|([^\s"'<>]+))""")
_BREAK = re.compile(r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|blockquote|pre|hr)\b[^<>]*>")
_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*>")

PAGE = "title string, language string, links array<string>, text string"


def read_page(source: str | None) -> tuple[str, str | None, list[str], str]:
    """Title, language, links in order and the visible text, one line for each block."""
    source = source or ""
    one_line = lambda text: " ".join(html.unescape(text).split())
    title, language = _TITLE.search(source), _LANGUAGE.search(source)
    shown = _HIDDEN.sub(" ", source)
    links = [one_line(next(filter(None, m), "")) for m in _LINK.findall(shown)]
    lines = (one_line(line) for line in _TAG.sub("", _BREAK.sub("\n", shown)).split("\n"))
    return one_line(title[1]) if title else "", language and language[1], [x for x in links if x], "\n".join(filter(None, lines))


def _record_id(*parts: Column) -> Column:
    """An identifier in the form of a UUID that the same source always gets."""
    digest = F.md5(F.concat_ws("\n", *parts))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def derive(responses: DataFrame, created: Column, id_col: str = "record_id", uri_col: str = "uri",
           body_col: str = "body", date_col: str | None = None, headers_col: str | None = None,
           digest_col: str | None = None) -> DataFrame:
    """Two records, ``metadata`` and ``conversion``, for each response.

    ``id_col`` may hold any value: one that is no WARC record identifier is turned into one.
    A missing payload digest is computed (SHA-256), source headers are a map of strings.
    ``created`` is the time at which the records are made.  Columns: ``source_id``,
    ``record_id``, ``refers_to``, ``warc_type``, ``target_uri``, ``payload_digest``, ``headers``
    (array of "name: value") and ``block``.  A null or empty body gives an empty text; a
    null URI gives a record without target; repeated rows give repeated records.
    """
    optional = lambda name, kind: F.col(name).cast(kind) if name else F.lit(None).cast(kind)
    own, uri = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (id_col, uri_col))
    digest = F.concat(F.lit("sha256:"), F.sha2(F.coalesce(F.col(body_col), F.lit("")), 256))
    source = responses.select(
        F.col(id_col).alias("source_id"), F.col(uri_col).cast("string").alias("target_uri"),
        F.when(own.startswith("<urn:"), own).otherwise(_record_id(F.lit("response"), own, uri)).alias("refers_to"),
        F.coalesce(optional(digest_col, "string"), digest).alias("payload_digest"),
        optional(date_col, "string").alias("source_date"),
        optional(headers_col, "map<string,string>").alias("source_headers"),
        _page_column(F.col(body_col)).alias("page"))

    fields = F.concat(
        F.array(_line("title", F.col("page.title")), _line("language", F.col("page.language"))),
        F.transform("page.links", lambda link: _line("outlink", link)),
        F.coalesce(F.transform(F.map_entries("source_headers"), lambda h: _line(
            F.concat(F.lit("source-header-"), F.lower(h["key"])), h["value"])), F.array().cast("array<string>")))
    metadata = F.struct(F.lit("metadata").alias("warc_type"), F.lit("application/warc-fields").alias("kind"),
                        F.array_join(fields, "\r\n").alias("block"))
    conversion = F.struct(F.lit("conversion").alias("warc_type"), F.lit("text/plain; charset=utf-8").alias("kind"),
                          F.col("page.text").alias("block"))
    records = source.withColumn("record", F.explode(F.array(metadata, conversion))).select(
        "source_id", _record_id(F.col("record.warc_type"), F.col("refers_to")).alias("record_id"), "refers_to",
        "record.*", "target_uri", "payload_digest", "source_date")
    headers = F.array_compact(F.array(
        _line("WARC-Type", F.col("warc_type")), _line("WARC-Record-ID", F.col("record_id")),
        _line("WARC-Date", F.date_format(created, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Refers-To", F.col("refers_to")), _line("WARC-Refers-To-Date", F.col("source_date")),
        _line("WARC-Target-URI", F.col("target_uri")), _line("WARC-Payload-Digest", F.col("payload_digest")),
        _line("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2("block", 256))),
        _line("Content-Type", F.col("kind")), _line("Content-Length", F.octet_length("block"))))
    return records.select("source_id", "record_id", "refers_to", "warc_type", "target_uri", "payload_digest",
                          headers.alias("headers"), "block")


def _line(name: Column | str, value: Column) -> Column:
    """``name: value`` on one line; null without a value."""
    name = F.lit(name) if isinstance(name, str) else name
    return F.concat(name, F.lit(": "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "))


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files, one for each partition, to a new folder."""
    head = F.concat(F.lit("WARC/1.1\r\n"), F.array_join("headers", "\r\n"), F.lit("\r\n\r\n"))
    records.select(F.concat(head, "block")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _page_column(body: Column) -> Column:
    @F.pandas_udf(PAGE)
    def page(bodies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([read_page(b) for b in bodies], columns=["title", "language", "links", "text"])
    return page(body)
