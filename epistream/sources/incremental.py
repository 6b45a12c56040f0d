"""Landing the result topics batch by batch, reading only what is new.

Every batch republishes its results, revised. The stored tables keep the newest message of
each row, by year. A batch touches the years that its rows lie in; whether a row is new,
revised or the same as before shows when the years are compared.

All five tables share one layout, so that a batch is decoded, merged and compared in one go
each. A slice belongs to one table and year, and a table is read with its own columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistream import schemas as S
from epistream.functions.codec import TOPIC_KEYS, TOPIC_TABLE, decode_field, sole_json_object
from epistream.operators.aggregates import latest_per_key
from epistream.sources.slices import SLICE, SliceStore
from epistream.sources.versions import write_version

REPORT = ("table_name string, batch_id long, messages_read long, "
          "rows_added long, rows_removed long, table_rows long")

#: Tables whose rows are revised, with the columns that tell rows apart.
REVISED = {"weekly_metrics": ["country_code", "country_name", "window_start"],
           "continent_metrics": ["continent", "window_start"]}
#: A batch of this table replaces the one before. The other tables gather distinct rows.
REPLACED = "top_countries_metrics"

_COLUMNS = {table: schema.fieldNames() for table, (schema, _, _) in S.RESULT_TABLES.items()}
_FIELDS = {f.name: f for schema, _, _ in S.RESULT_TABLES.values() for f in schema.fields}
_KEYS = {key.lower(): key for keys in TOPIC_KEYS.values() for key in keys}
#: ``identity`` is equal for rows that replace each other.
_STORED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in _FIELDS.values()) + ", identity string, msg_id long"


def stored_table(store: SliceStore, table: str) -> DataFrame:
    """A result table as of the last batch."""
    slices = [s for t, s in store.folders if t == "results" and s.startswith(f"{table}.")]
    return store.read("results", _STORED, slices).select(*_COLUMNS[table])


def _slice() -> Column:
    year = F.coalesce(F.date_format(F.coalesce("window_start", "extracted_timestamp"), "yyyy"), F.lit("none"))
    return F.concat_ws(".", "table_name", F.when(F.col("table_name") == REPLACED, "all").otherwise(year))


def _decoded(messages: DataFrame) -> DataFrame:
    """The readable messages of all topics in the shared layout, with table and slice."""
    table = F.create_map(*[F.lit(x) for pair in TOPIC_TABLE.items() for x in pair])[F.col("topic")]
    parsed = messages.select("msg_id", table.alias("table_name"), F.explode(F.array(sole_json_object(F.col("value")))).alias("_json"))
    rows = parsed.where("_json is not null").select("msg_id", "table_name", *[
        F.when(F.col("table_name").isin(*[t for t, columns in _COLUMNS.items() if name in columns]),
               decode_field(F.col("_json"), _KEYS[name], field.dataType)).alias(name) for name, field in _FIELDS.items()])
    identity = F.to_json(F.struct(*_FIELDS))
    for name, keys in REVISED.items():
        identity = F.when(F.col("table_name") == name, F.to_json(F.struct(*keys))).otherwise(identity)
    return rows.withColumns({"identity": identity, SLICE: _slice()})


def _difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """How many rows of each table came and went, all columns compared."""
    sides = before.withColumn("side", F.lit(-1)).unionByName(after.withColumn("side", F.lit(1)))
    change = sides.groupBy("table_name", *_FIELDS).agg(F.sum("side").alias("change"))
    return change.groupBy("table_name").agg(
        F.count_if(F.col("change") > 0).alias("added"), F.count_if(F.col("change") < 0).alias("removed"))


def land_batch(store: SliceStore, messages: DataFrame, batch_id: int) -> None:
    """Merge one batch's messages into the five tables and commit them together, with a report.

    The report, in the table ``landings``, has a row for each table whose topic has a message.
    """
    spark = store.spark
    decoded = _decoded(messages)
    fresh = spark.read.schema(decoded.schema).parquet(write_version(decoded, f"{store.root}/decoded"))
    slices = {r[SLICE] for r in fresh.select(SLICE).distinct().collect()}  # years of five tables

    def stored(names: set[str]) -> DataFrame:
        """Slices with the table that they belong to."""
        rows = store.read("results", _STORED + ", table_name string", names)
        return rows.select("table_name", *_FIELDS, "identity", "msg_id")

    changes = {}
    if slices:
        before = stored(slices)
        together = before.where(F.col("table_name") != REPLACED).unionByName(fresh.drop(SLICE))
        merged = latest_per_key(together, ["table_name", "identity"], ["msg_id"])
        store.write("results", merged.withColumn(SLICE, _slice()))
        changes = {r.table_name: r for r in _difference(
            before.drop("identity", "msg_id"), stored(slices).drop("identity", "msg_id")).collect()}
    sizes = {r.table_name: r.table_rows for r in store.read("landings", REPORT).groupBy("table_name")
             .agg(F.max_by("table_rows", "batch_id").alias("table_rows")).collect()}
    report = []
    for topic, count in messages.groupBy("topic").count().collect():
        table = TOPIC_TABLE[topic]
        _, added, removed = changes.get(table, (table, 0, 0))
        report.append((table, batch_id, count, added, removed, sizes.get(table, 0) + added - removed))
    store.write("landings", spark.createDataFrame(report, REPORT).withColumn(SLICE, F.lit(str(batch_id))))
    store.commit(batch_id)


def land_new_batches(spark: SparkSession, result_log: DataFrame, root: str) -> SliceStore:
    """Land every batch of the five topics that is not landed yet, in order.

    A batch is complete once landed: running again only reads later ones.
    """
    store = SliceStore(spark, root)
    ours = result_log.where(F.col("topic").isin(*S.RESULT_TOPICS))
    new = ours if store.last is None else ours.where(F.col("batch_id") > store.last)
    for batch_id in sorted(r.batch_id for r in new.select("batch_id").distinct().collect()):
        land_batch(store, ours.where(F.col("batch_id") == batch_id), batch_id)
    return store
