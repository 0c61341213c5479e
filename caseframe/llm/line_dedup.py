"""Drop the lines that a large part of a site's pages share: menus, footers, notices."""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseframe.llm.tables import stored

#: What is never shown, and the tags that begin or end a line.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
BREAKS = re.compile(r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form"
                    r"|h[1-6]|head|header|hr|html|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>", re.I)
TAGS = re.compile(r"<[/!?a-zA-Z][^>]*>")


def html_lines(page: str) -> list[str]:
    """The lines of text a page shows, with single blanks; empty lines are left out."""
    seen = HIDDEN.sub(" ", page)
    end = seen.rfind(">") + 1  # no tag begins after this; looking for its end would take very long on a broken page
    shown = TAGS.sub("", BREAKS.sub("\0", seen[:end])) + seen[end:]
    return [line for part in shown.split("\0") if (line := " ".join(unescape(part).split()))]


def lines_column(html: Column) -> Column:
    @F.arrow_udf("array<string>")
    def lines(pages: pa.Array) -> pa.Array:
        return pa.array([html_lines(p or "") for p in pages.to_pylist()], pa.list_(pa.string()))

    return lines(html)


def drop_site_lines(pages: DataFrame, max_ratio: float = 0.2) -> DataFrame:
    """Remove lines that pages of a host share, if more than ``max_ratio`` of its pages contain them.

    A line that only one page contains stays, however few pages the host has.
    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Every page
    counts, also copies: an error page that much of a site's addresses show is boilerplate.
    Returns one row for each input row: ``page_id``, ``host``, ``n_lines``, ``n_dropped``
    and ``text``, the lines that stay.  A null page has no lines and empty text.  Pages whose url
    is null or names no host share the host ''.  Repeated rows and null ids are kept row by row.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    read = stored(pages.select("page_id", host.alias("host"), lines_column(F.col("html")).alias("lines"))
                  .withColumn("keys", F.transform("lines", lambda x: F.xxhash64(x)))).withColumn("row", F.monotonically_increasing_id())

    totals = read.groupBy("host").agg(F.count("*").alias("host_pages"))
    frequent = (read.select("host", F.explode(F.array_distinct("keys")).alias("key"))
                .groupBy("host", "key").agg(F.count("*").alias("line_pages"))
                .where(F.col("line_pages") > 1).join(totals, "host")
                .where(F.col("line_pages") / F.col("host_pages") > max_ratio).select("host", "key"))
    dropped = (read.select("row", "host", F.explode(F.array_distinct("keys")).alias("key"))
               .join(frequent, ["host", "key"], "left_semi")
               .groupBy("row").agg(F.collect_list("key").alias("dropped")))
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains("dropped", F.xxhash64(x))))
    return (read.join(dropped, "row", "left").withColumn("kept", kept)
            .select("page_id", "host", F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
                    F.array_join("kept", "\n").alias("text")))
