"""A content-addressed archive of web pages.

Payloads are stored once each, under their SHA-256.  The exact WARC header of
every record is stored apart, with the digest of its payload.  Joining the two
gives back the records as they would stand in a WARC file.  Of records with
equal payloads, the one with the largest id is the ``response``; the others
are ``revisit`` records that refer to it and carry no payload of their own.

Defined cases: a null body is an empty payload, and empty payloads are equal
like all others; a null id is smaller than any other; of rows that repeat id
and payload one is the response; line breaks in an address are written as
%0D and %0A, so that it stays one header field.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphpeel.llm.repeats import RepeatFilter
from graphpeel.llm.tables import keep, new_folder
from graphpeel.sources.tables import load_table

NEW_LINE = "\r\n"
#: Date of the records when the pages name none.
CAPTURED_AT = "1970-01-01T00:00:00Z"


@dataclass(frozen=True)
class Archive:
    """Folders of one archive: ``payloads`` (``sha256``, ``payload``) and ``headers`` (``id``, ``header``, ``sha256``)."""

    payloads: str
    headers: str


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC headers write it."""
    digest = F.sha1(payload)
    # Five hexadecimal digits are four of base 32.
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def _header(row: dict[str, Column]) -> Column:
    """Header lines of a record, without the blank line after them."""
    revisit = ~row["response"]
    address = F.replace(F.replace(F.coalesce(row["url"], F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(row["id"])),
        F.concat(F.lit("WARC-Date: "), F.lit(CAPTURED_AT)),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), row["sha1"]),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(row["first"]))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(row["size"]).cast("string")),
    ]
    return F.concat_ws(NEW_LINE, *fields)


def write_archive(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", body: str = "html"
) -> Archive:
    """Archive every row of ``pages`` in new folders under ``folder``."""
    archive = Archive(f"{folder}/payloads", f"{folder}/headers")
    payload = F.coalesce(F.col(body), F.lit("")).cast("binary")
    records = keep(
        pages.select(F.col(key).alias("id"), F.col(url).alias("url"), payload.alias("payload")).select(
            "id",
            "url",
            F.octet_length("payload").alias("size"),
            base32_sha1(F.col("payload")).alias("sha1"),
            F.unhex(F.sha2("payload", 256)).alias("sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "records",
    )
    repeated = RepeatFilter(records, "sha256", records.count())
    marked = repeated.mark(records, "sha256", "suspect")
    latest = keep(
        marked.where("suspect").groupBy("sha256").agg(F.max(F.struct("id", "row")).alias("latest")), "latest-records"
    )
    named = (
        marked.where("suspect")
        .join(latest, "sha256")
        .withColumn("response", F.col("latest.row") == F.col("row"))
        .withColumn("first", F.col("latest.id"))
        .drop("latest")
        .unionByName(marked.where("NOT suspect").withColumn("response", F.lit(True)).withColumn("first", F.col("id")))
    )
    columns = {name: F.col(name) for name in named.columns}
    named.select("id", _header(columns).alias("header"), "sha256").write.parquet(archive.headers)

    bodies = repeated.mark(
        pages.select(payload.alias("payload")).withColumn("sha256", F.unhex(F.sha2("payload", 256))), "sha256", "suspect"
    )
    once = bodies.where("suspect").dropDuplicates(["sha256"])
    bodies.where("NOT suspect").unionByName(once).select("sha256", "payload").write.parquet(archive.payloads)
    return archive


def field(header: Column, name: str) -> Column:
    """Value of a header field; null if the header has none of that name."""
    found = F.regexp_extract(header, rf"(?:^|\r\n){name}: ([^\r]*)", 1)
    return F.when(F.contains(header, F.lit(f"{NEW_LINE}{name}: ")), found)


def read_payloads(spark: SparkSession, archive: Archive) -> DataFrame:
    """The stored payloads; one that no longer has its digest fails the job."""
    stored = spark.read.schema("sha256 binary, payload binary").parquet(archive.payloads)
    intact = F.unhex(F.sha2("payload", 256)) == F.col("sha256")
    return stored.withColumn(
        "payload", F.when(intact, F.col("payload")).otherwise(F.raise_error(F.lit("a payload does not match its digest")))
    )


def read_headers(spark: SparkSession, archive: Archive, key_type: str = "bigint") -> DataFrame:
    return spark.read.schema(f"id {key_type}, header string, sha256 binary").parquet(archive.headers)


def read_records(spark: SparkSession, archive: Archive, key_type: str = "bigint") -> DataFrame:
    """Original records: ``id``, ``header`` and the full ``payload``, also of revisits."""
    return read_headers(spark, archive, key_type).join(read_payloads(spark, archive), "sha256").select("id", "header", "payload")


def export_warc(spark: SparkSession, archive: Archive, folder: str) -> None:
    """Write the archive as gzipped WARC files: records end in two line breaks."""
    payload = F.when(field(F.col("header"), "WARC-Type") == "response", F.col("payload").cast("string")).otherwise("")
    records = read_records(spark, archive).select(F.concat("header", F.lit(2 * NEW_LINE), payload).alias("value"))
    records.write.option("lineSep", 2 * NEW_LINE).option("compression", "gzip").text(folder)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages``, then tell from the stored archive what each record is."""
    pages = load_table(spark, folder, "pages")
    archive = write_archive(pages, new_folder(pages, "archive"))
    payloads = read_payloads(spark, archive).select(
        "sha256", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    header = F.col("header")
    return (
        read_headers(spark, archive)
        .join(payloads, "sha256")
        .select(
            F.col("id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            field(header, "WARC-Type").alias("record_type"),
            F.regexp_extract(field(header, "WARC-Refers-To"), r"<urn:page:(-?\d+)>", 1).cast("long").alias("refers_to"),
        )
    )
