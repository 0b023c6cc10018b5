"""Derived records of a web archive: metadata and plain text of captured responses.

Each response record yields a ``metadata`` record, with what its page says about itself,
and a ``conversion`` record, with its plain text. Both name the response they refer to
and keep its address, date and payload digest. The metadata record holds all HTTP headers
of the response as they came, and the conversion record names that record.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What is not closed ends with the page, as browsers read it. Every pattern then moves on behind
# what it has read, so the time grows with the length of the page only.
_HIDDEN = re.compile(r"<!--(?:.*?-->|.*)|<(script|style|head|title|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|"
                     r"main|aside|pre|blockquote|form|hr|dd|dt|dl)\b[^>]*(?:>|\Z)", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*(?:>|\Z)")
_TITLE = re.compile(r"<title\b[^>]*(?:>(.*?)(?:</title\s*>|\Z)|\Z)", re.S | re.I)
_HTML = re.compile(r"<html\b[^>]*", re.I)
_LANG = re.compile(r"(?<![\w-])lang\s*=\s*[\"']?([\w-]+)", re.I)
_ANCHOR = re.compile(r"<a\b[^>]*(?:>|\Z)", re.I)
_HREF = re.compile(r"(?<![\w-])href\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_BLANKS = re.compile(r"[ \t\r\f\v\xa0]+")

PAGE_TYPE = T.StructType([T.StructField("title", T.StringType()), T.StructField("lang", T.StringType()),
                          T.StructField("links", T.ArrayType(T.StringType())), T.StructField("plain", T.StringType())])


def page_text(page: str) -> str:
    """The readable text of an HTML page, one line per block."""
    text = _BREAKS.sub("\n", _HIDDEN.sub(" ", page))
    text = html.unescape(_TAG.sub("", text))
    lines = (_BLANKS.sub(" ", line).strip() for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def _page(page: str | None) -> tuple[str, str, list[str], str]:
    page = page or ""
    title, root = _TITLE.search(page), _HTML.search(page)
    lang = _LANG.search(root[0]) if root else None
    hrefs = (_HREF.search(tag) for tag in _ANCHOR.findall(page))
    links = [html.unescape(m[1] or m[2] or m[3] or "") for m in hrefs if m]
    return (" ".join(html.unescape(title[1] or "").split()) if title else "", lang[1] if lang else "",
            list(dict.fromkeys(links)), page_text(page))


@F.pandas_udf(PAGE_TYPE)
def read_page(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Title, language, links and plain text of HTML pages."""
    for pages in batches:
        yield pd.DataFrame([_page(p) for p in pages], columns=["title", "lang", "links", "plain"])


def record_id(*parts: Column) -> Column:
    """A name-based identifier, ``<urn:uuid:...>``: the same parts give the same one."""
    h = F.sha2(F.concat_ws("\n", *parts), 256)
    cut = lambda a, n: F.substring(h, a, n)
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws(
        "-", cut(1, 8), cut(9, 4), F.concat(F.lit("8"), cut(14, 3)), F.concat(F.lit("8"), cut(18, 3)),
        cut(21, 12)), F.lit(">"))


def payload_digest(payload: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(payload, 256))


def derived_records(responses: DataFrame) -> DataFrame:
    """Two records per row of ``responses`` (``record_id``, ``target_uri``, ``date``,
    ``http``: the whole HTTP response as text, and
    perhaps its ``payload_digest``, else it is computed): first ``metadata``, then ``conversion``.

    Columns that the result does not name itself are kept. ``headers`` is the record's
    header block and ``content`` its text; together they are the record as it is stored
    (``stored_records``). Missing headers, a response without a body and a null response
    give empty fields, and a null ``record_id`` gives a record that refers to nothing.
    One narrow pass without a shuffle.
    """
    made = ["type", "refers_to", "payload_digest", "headers", "content"]
    own = ["record_id", "target_uri", "date", "http"]
    kept = [c for c in responses.columns if c.lower() not in own + made]
    stated = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None).cast("string")
    http = F.coalesce(F.col("http"), F.lit(""))
    cut = F.instr(http, "\r\n\r\n")
    head = F.when(cut > 0, F.substring(http, F.lit(1), cut - 1)).otherwise(http)
    body = F.when(cut > 0, F.substring(http, cut + 4, F.length(http))).otherwise("")
    # All but the status line.
    lines = F.filter(F.split(F.col("head"), "\r\n"), lambda x, i: (i > 0) | x.rlike(r"^[^\s:]+:"))
    parsed = (responses.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("kept") if kept else F.lit(None).alias("kept"),
                               *own[:3], stated.alias("stated"), head.alias("head"), body.alias("body"))
              .withColumn("digest", F.coalesce("stated", payload_digest(F.col("body"))))
              .withColumn("source", F.array_join(lines, "\r\n")).withColumn("page", read_page("body")))
    page = lambda name: F.col(f"page.{name}")
    about = F.concat_ws("\r\n", F.concat(F.lit("title: "), page("title")), F.concat(F.lit("language: "), page("lang")),
                        F.nullif(F.col("source"), F.lit("")),
                        F.transform(page("links"), lambda x: F.concat(F.lit("outlink: "), F.regexp_replace(x, r"\s+", " "))))
    record = lambda kind, mime, text: F.struct(F.lit(kind).alias("type"), F.lit(mime).alias("mime"), text.alias("content"))
    each = parsed.select("kept", F.col("record_id").alias("refers_to"), "target_uri", "date", "digest", "source", F.explode(F.array(
        record("metadata", "application/warc-fields", about), record("conversion", "text/plain; charset=UTF-8", page("plain")))).alias("r"))
    new_id = lambda kind: record_id(F.coalesce("refers_to", "digest"), kind)
    with_headers = F.when((F.col("r.type") == "conversion") & (F.col("source") != ""), new_id(F.lit("metadata")))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)  # null, so left out, without a value
    headers = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), field("WARC-Type", F.col("r.type")), field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Refers-To", F.col("refers_to")), field("WARC-Target-URI", F.col("target_uri")),
        field("WARC-Date", F.col("date")), field("WARC-Source-Payload-Digest", F.col("digest")),
        field("WARC-Source-Headers-In", with_headers),
        field("WARC-Block-Digest", payload_digest(F.col("r.content"))), field("Content-Type", F.col("r.mime")),
        field("Content-Length", F.octet_length("r.content").cast("string")))
    return each.withColumn("record_id", new_id(F.col("r.type"))).select(
        *([F.col(f"kept.`{c}`") for c in kept]), "record_id", "r.type", "refers_to", "target_uri", "date",
        F.col("digest").alias("payload_digest"), headers.alias("headers"), "r.content")


def stored_records(records: DataFrame) -> DataFrame:
    """Each record as the text that an archive file holds, without the blank lines behind it."""
    return records.select(F.concat("headers", F.lit("\r\n\r\n"), "content").alias("value"))


def write_archive(records: DataFrame, path: str) -> None:
    """Write records as archive files, one per partition, into the new folder ``path``."""
    stored_records(records).write.option("lineSep", "\r\n\r\n").text(path)
