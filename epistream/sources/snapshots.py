"""Summary documents: flattening them into feed rows and encoding the feed.

A summary document is ``{"Global": {...}, "Countries": [{...}, ...]}``. Each
body is first cut into the text of its world counts and of each country
element, whatever its size; those small texts are then read as VARIANTs. Only
JSON integers count as counts: a count written as a string, a fraction or null
gives NULL. Bodies that are not exactly one object with a Countries array (a
not-ready message, cut-off text) give no rows and can be set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistream import schemas as S
from epistream.functions.parsing import iso_timestamp
from epistream.functions.text import snapshot_time
from epistream.sources.versions import write_version

# Snapshot field of each feed column.
GLOBAL_FIELDS = {
    "global_new_confirmed": "NewConfirmed",
    "global_new_deaths": "NewDeaths",
    "global_new_recovered": "NewRecovered",
    "global_total_confirmed": "TotalConfirmed",
    "global_total_deaths": "TotalDeaths",
    "global_total_recovered": "TotalRecovered",
}
COUNTRY_FIELDS = {
    "country_code": "CountryCode",
    "country_name": "Country",
    "country_new_deaths": "NewDeaths",
    "country_new_recovered": "NewRecovered",
    "country_new_confirmed": "NewConfirmed",
    "country_total_deaths": "TotalDeaths",
    "country_total_confirmed": "TotalConfirmed",
    "country_total_recovered": "TotalRecovered",
    "country_slug": "Slug",
}


def json_integer(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer that fits 64 bits, else NULL."""
    node = F.try_variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(node) == "BIGINT", F.try_variant_get(node, "$", "bigint"))


def json_text(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "string")


# The parts of a document, left as JSON text, and the mark put behind it.
_PARTS = "array<struct<Global: string, Countries: array<string>, mark: bigint>>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def document_parts(body: Column) -> Column:
    """World counts and country elements of a body as JSON texts (``Global``, ``Countries``).

    NULL unless the body is exactly one JSON object. A reader would pass over
    text behind the object, so the body is read as the first item of an array
    that ends with the body's hash: only then is the hash the second item.
    """
    mark = F.xxhash64(body)
    items = F.from_json(
        F.concat(F.lit("["), body, F.lit(',{"mark":'), mark.cast("string"), F.lit("}]")), _PARTS, _STRICT)
    return F.when(F.get(items, 1)["mark"] == mark, F.get(items, 0))


def with_snapshot_reason(docs: DataFrame, body: str = "body") -> DataFrame:
    """The documents with ``reason``, why one gives no feed rows (NULL where it gives some).

    The first that holds: not_json (not exactly one JSON object), not_ready (a
    message instead of countries), no_countries (no array of countries),
    no_elements (the array is empty or holds only nulls).
    """
    keys = F.json_object_keys(F.col(body))
    countries = F.col("_parts.Countries")
    reason = (
        F.when(F.col("_parts").isNull(), "not_json")
        .when(countries.isNull() & F.array_contains(keys, "message") & ~F.array_contains(keys, "Countries"),
              "not_ready")
        .when(countries.isNull(), "no_countries")
        .when(F.forall(countries, lambda e: e.isNull()), "no_elements")
    )
    # The one-row generator keeps filters on the reason from parsing the body again.
    parts = docs.select("*", F.explode(F.array(document_parts(F.col(body)))).alias("_parts"))
    return parts.select(*docs.columns, F.explode(F.array(reason)).alias("reason"))


def split_snapshots(docs: DataFrame, root: str) -> tuple[str, str]:
    """Write documents that give feed rows unchanged, and the others with their reason.

    They go to new versions of ``<root>/clean`` and ``<root>/quarantine``,
    whose folders are returned. Each document is in one of them, once.
    """
    judged = with_snapshot_reason(docs)
    clean = write_version(judged.where("reason is null").drop("reason"), f"{root}/clean")
    return clean, write_version(judged.where("reason is not null"), f"{root}/quarantine")


def flatten_snapshot(docs: DataFrame, body: str = "body") -> DataFrame:
    """One feed-shaped row per element of each document's Countries array.

    ``entry_pos`` is the element's 0-based position; null elements give no
    row; an element repeated within a document gives two rows. Works on
    batch and streaming input.
    """
    parts = docs.select("doc_id", "fetched_at", F.explode(F.array(document_parts(F.col(body)))).alias("_parts"))
    texts = parts.select(
        "doc_id", "fetched_at", F.col("_parts.Global").alias("_world"),
        F.posexplode("_parts.Countries").alias("entry_pos", "_text"),
    ).where(F.col("_text").isNotNull())
    exploded = texts.select(
        "doc_id", "fetched_at", "entry_pos",
        F.try_parse_json("_world").alias("_doc"), F.try_parse_json("_text").alias("_e"))
    doc, element = F.col("_doc"), F.col("_e")
    columns = []
    for name, kind in S.FEED_FIELDS:
        if name in GLOBAL_FIELDS:
            columns.append(json_integer(doc, f"$.{GLOBAL_FIELDS[name]}").alias(name))
        elif kind == S.COUNT:
            columns.append(json_integer(element, f"$.{COUNTRY_FIELDS[name]}").alias(name))
        elif kind == S.TEXT:
            columns.append(json_text(element, f"$.{COUNTRY_FIELDS[name]}").alias(name))
        else:
            columns.append(iso_timestamp(json_text(element, "$.Date")).alias(name))
    return exploded.select("doc_id", F.col("entry_pos").cast("int"), "fetched_at", *columns)


def publish_snapshots(documents: DataFrame, root: str) -> str:
    """Write each summary document as its own file in a new version of a snapshot folder.

    ``documents`` holds (report_time, document). Each report time lands in
    its own ``snapshot_at=<yyyyMMddTHHmmssZ>`` folder as a text file holding
    that document alone, readable with ``read_snapshot_files``. Each document
    is one row, so each folder gets exactly one file. Returns the version
    folder.
    """
    stamped = documents.select(
        F.date_format("report_time", "yyyyMMdd'T'HHmmss'Z'").alias("snapshot_at"),
        F.col("document").alias("value"),
    )
    return write_version(stamped, root, fmt="text", partition_by=["snapshot_at"])


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Multi-line JSON documents stored one per file, as (doc_id, fetched_at, body).

    ``doc_id`` is a hash of the file path (stable across reruns) and
    ``fetched_at`` the file's modification time.
    """
    files = spark.read.format("text").option("wholetext", "true").load(path)
    files = files.select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )
    return files.select(F.xxhash64("_path").alias("doc_id"), "fetched_at", "body")


def _token(name: str, kind: str) -> Column:
    col = F.col(name)
    if kind == S.COUNT:
        return F.coalesce(col.cast("string"), F.lit(""))
    if kind == S.TIME:
        return F.coalesce(snapshot_time(col), F.lit(""))
    return F.coalesce(col, F.lit(""))


def encode_feed(rows: DataFrame) -> Column:
    """The comma-joined 16-field feed message of a feed-shaped row.

    Counts in decimal, NULL as an empty token, text verbatim (no quoting, no
    trimming), time as 'yyyy-MM-ddTHH:mm:ssZ'. Every field is coalesced so
    that a NULL never shifts the later fields.
    """
    return F.concat_ws(",", *[_token(n, k) for n, k in S.FEED_FIELDS])


def snapshot_feed_messages(docs: DataFrame) -> DataFrame:
    """Summary documents turned into feed messages keyed by (doc_id, entry_pos)."""
    flat = flatten_snapshot(docs)
    return flat.select("doc_id", "entry_pos", encode_feed(flat).alias("value"))


def publish_feed_messages(messages: DataFrame, root: str) -> str:
    """Write feed messages, as bytes beside their keys, as a new version of a feed folder."""
    return write_version(messages.withColumn("value", F.encode(F.col("value"), "UTF-8")), root)


def publish_feed_messages_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish feed messages to the feed topic (needs the Kafka connector)."""
    (
        messages.select(F.encode(F.col("value"), "UTF-8").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
