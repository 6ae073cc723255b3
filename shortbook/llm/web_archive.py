"""A content-addressed archive of web pages that rebuilds WARC records exactly.

``payloads`` holds every distinct payload once, by its SHA-256 digest.
``headers`` holds the exact header of every record with the digest of its
payload. A record is its header, its payload if it is a response, and two line
ends; a revisit record names the response with the same payload instead of
repeating it. Reading checks every payload against its digests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortbook.config import new_work_dir

DATE = "2027-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers give it: every 5 hexadecimal digits make 4 of base 32."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


@dataclass
class WebArchive:
    spark: SparkSession
    folder: str

    @property
    def payloads(self) -> DataFrame:
        """digest, payload and the smallest page_id that has it."""
        return self.spark.read.parquet(f"{self.folder}/payloads")

    @property
    def headers(self) -> DataFrame:
        """digest and header, one row per record."""
        return self.spark.read.parquet(f"{self.folder}/headers")

    def write(self, pages: DataFrame, min_bytes: int = 0, date: str = DATE) -> None:
        """Archive pages of (page_id, url, html), one record per row.

        Of equal payloads of at least ``min_bytes`` bytes, that with the
        smallest page_id is the response and the others are revisits. A null
        html is an empty payload; a null url is left out of the header.
        Repeated rows of a response are responses too, with one stored payload.
        """
        payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
        rows = pages.select("page_id", "url", F.sha2(payload, 256).alias("digest"), payload.alias("payload"))
        rows.groupBy("digest").agg(F.min("page_id").alias("first_page"), F.any_value("payload").alias("payload")).write.parquet(f"{self.folder}/payloads")

        # Only the digests of the pages meet the small facts of the payloads.
        known = self.payloads.select("digest", "first_page", F.octet_length("payload").alias("size"), sha1_base32(F.col("payload")).alias("sha1"))
        rows = rows.drop("payload").join(known, "digest")
        revisit = (F.col("size") >= min_bytes) & (F.col("page_id") != F.col("first_page"))
        # Line ends would break a header, so control characters are percent-encoded.
        url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
        line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
        header = F.concat(
            F.lit("WARC/1.1\r\n"),
            line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">"))),
            line("WARC-Date", F.lit(date)),
            F.coalesce(line("WARC-Target-URI", url), F.lit("")),
            line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
            F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first_page"), F.lit(">"))), line("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
            line("Content-Type", F.lit("text/html")),
            line("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
            F.lit("\r\n"),
        )
        rows.select("digest", header.cast("binary").alias("header")).write.parquet(f"{self.folder}/headers")

    def _parsed(self) -> DataFrame:
        text = F.col("header").cast("string")
        field = lambda pattern: F.nullif(F.regexp_extract(text, rf"\r\n{pattern}\r\n", 1), F.lit(""))
        return self.headers.select(
            "digest", "header", field("WARC-Record-ID: <urn:page:(-?[0-9]+)>").cast("long").alias("page_id"), field("WARC-Type: ([a-z]+)").alias("record_type"),
            field("WARC-Payload-Digest: sha1:([A-Z2-7]+)").alias("payload_digest"), field("WARC-Refers-To: <urn:page:(-?[0-9]+)>").cast("long").alias("refers_to"))

    def records(self) -> DataFrame:
        """page_id and the exact bytes of every WARC record."""
        end = F.lit("\r\n\r\n").cast("binary")
        body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit("").cast("binary"))
        return self._parsed().join(self.payloads.drop("first_page"), "digest").select("page_id", F.concat("header", body, end).alias("record"))

    def pages(self) -> DataFrame:
        """What every record says: page_id, payload_bytes, payload_digest, record_type and refers_to.

        Each stored payload is read once and must match both of its digests.
        """
        stored = self.payloads.select("digest", F.octet_length("payload").cast("long").alias("payload_bytes"), (F.sha2("payload", 256) == F.col("digest")).alias("sound"), sha1_base32(F.col("payload")).alias("sha1"))
        damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("string")
        digest = F.when(F.col("sound") & (F.col("sha1") == F.col("payload_digest")), F.col("payload_digest")).otherwise(damaged)
        return self._parsed().drop("header").join(stored, "digest").select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages of ``folder`` and return what the archive's records say."""
    archive = WebArchive(spark, new_work_dir(spark, "web-archive"))
    archive.write(spark.read.parquet(f"{folder}/pages.parquet"))
    return archive.pages()
