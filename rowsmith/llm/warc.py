"""A content-addressed web archive: payloads once by digest, record headers apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.common import column, join_lookup, saved
from rowsmith.session import hadoop_path, new_work_path
from rowsmith.sources.tables import read_table

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as WARC headers write it."""
    digest = F.sha1(payload)
    # five hex digits are four base32 digits
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_header(page_id: Column, url: Column, n_bytes: Column, digest: Column, refers_to: Column,
                  is_revisit: Column, date: str) -> Column:
    """The record's exact header lines, then the head of its HTTP message."""
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(key + ": "), value, F.lit("\r\n"))
    # line ends in a url would start a new header field
    safe = F.replace(F.replace(F.coalesce(url, F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    length = F.when(is_revisit, F.lit(0)).otherwise(n_bytes) + len(HTTP_HEAD)
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(page_id)), line("WARC-Date", F.lit(date)), line("WARC-Target-URI", safe),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        F.when(is_revisit, F.concat(line("WARC-Refers-To", name(refers_to)), line("WARC-Profile", F.lit(REVISIT_PROFILE))))
        .otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", length.cast("string")), F.lit("\r\n" + HTTP_HEAD))


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                  min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a WARC record per row of ``pages`` to the new folder ``path``.

    ``path/payloads`` holds each distinct payload once under its SHA-256 digest, ``path/headers``
    each record's exact header. Among records with equal payloads of at least ``min_bytes``
    bytes, the one with the greatest id is the response and the others revisit it; shorter
    payloads are always responses. A null text is an empty payload, a null url an empty field.
    Rows that repeat the response's id are responses too. Other columns are ignored.
    """
    rows = (pages.select(column(pages, page_id).alias("page_id"), column(pages, url).alias("url"),
                         F.coalesce(column(pages, html), F.lit("")).cast("binary").alias("payload"))
            .withColumn("content", F.unhex(F.sha2("payload", 256))))
    # what the headers need of the payloads is narrow, so only the payloads' own job moves them
    facts = saved(rows.select("page_id", "url", "content", F.octet_length("payload").alias("n_bytes"),
                              base32_sha1(F.col("payload")).alias("digest")), "warc-facts")
    responses = facts.groupBy("content").agg(F.max("page_id").alias("response"))
    linked = join_lookup(facts, responses, "content", F.col("page_id"), "inner")
    is_revisit = (F.col("n_bytes") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("response"))
    header = record_header(*map(F.col, ("page_id", "url", "n_bytes", "digest", "response")), is_revisit, date)
    linked.select("content", header.alias("header")).write.option("compression", "zstd").parquet(f"{path}/headers")
    (rows.select("content", "payload").dropDuplicates(["content"])
     .write.option("compression", "zstd").parquet(f"{path}/payloads"))


def stored_payloads(spark: SparkSession, path: str) -> DataFrame:
    """``content`` and ``payload``; reading fails where bytes no longer match their digest."""
    stored = spark.read.parquet(f"{path}/payloads")
    intact = F.unhex(F.sha2("payload", 256)) == F.col("content")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.hex("content"))).cast("binary")
    return stored.withColumn("payload", F.when(intact, F.col("payload")).otherwise(damaged))


def header_field(name: str, pattern: str = r"([^\r]*)") -> Column:
    return F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every original record: ``header``, ``payload`` and the whole ``record`` as bytes.

    A revisit gets the payload it refers to in ``payload``; its ``record`` has none, as written.
    Reading fails where a payload does not have the digest, or a body the length, that its
    header states.
    """
    heads = spark.read.parquet(f"{path}/headers")
    joined = join_lookup(heads, stored_payloads(spark, path), "content", F.col("header"), "inner")
    body = F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    fits = ((header_field("WARC-Payload-Digest") == F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))))
            & (header_field("Content-Length") == (F.octet_length(body) + len(HTTP_HEAD)).cast("string")))
    wrong = F.raise_error(F.concat(F.lit("header and payload differ: "), "header")).cast("binary")
    return joined.select("header", F.when(fits, F.col("payload")).otherwise(wrong).alias("payload"),
                         F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n")).alias("record"))


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, rebuild every record, and tell its type, payload and reference."""
    path = new_work_path(spark, "warc")
    write_archive(read_table(spark, data_dir, "pages"), path)
    fs, folder = hadoop_path(spark, path)
    fs.deleteOnExit(folder)
    page = lambda name: F.nullif(header_field(name, r"<urn:page:(-?\d*)>"), F.lit("")).cast("long")
    return read_records(spark, path).select(
        page("WARC-Record-ID").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.substring(header_field("WARC-Payload-Digest"), 6, 32).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))
