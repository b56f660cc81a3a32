"""Record payloads: decode framed Avro values, export readable rows, compare and migrate schemas,
and turn a table into a keyed log.

Avro bodies are decoded in Arrow batches inside ``mapInArrow``, field by field for all records of a
schema, with the registry's schemas shipped to the tasks; everything around it (framing, sampling,
joins, JSON of headers) stays in Spark expressions.
"""

from __future__ import annotations

from decimal import Context, Decimal

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from offsetvault.functions.avro import readers
from offsetvault.functions.avro_columns import decode_batch, field, json_texts, plans
from offsetvault.functions.binary import be32
from offsetvault.functions.murmur2 import key_partition
from offsetvault.functions.records import day_number, schema_id
from offsetvault.operators import bins
from offsetvault.session import ship_package

READING_FIELDS = [
    ("deviceId", T.StringType()), ("site", T.StringType()), ("readingTime", T.LongType()), ("seq", T.LongType()),
    ("powerKw", T.DoubleType()), ("voltageV", T.DoubleType()), ("tempC", T.DoubleType()),
    ("status", T.StringType()), ("firmware", T.StringType()), ("frame_len", T.IntegerType()),
    ("zone", T.StringType()),
]


def registry_schemas(registry: DataFrame, which: str = "source") -> dict[int, tuple[str, str | None]]:
    """Schema text and type by ID of one registry. Registries hold a bounded set of schemas,
    so they are read to the driver once and shipped with the decoding function."""
    rows = (registry.filter(F.col("registry") == which).select("id", "schema", "schema_type")
            .dropDuplicates(["id"]).collect())
    return {int(r["id"]): (r["schema"], r["schema_type"]) for r in rows}


def _decoder(schemas: dict[int, tuple[str, str | None]], mode: str, out_schema: pa.Schema):
    fields = {"decoded": None} if mode == "json" else {n: "frame" if n == "frame_len" else n for n, _ in READING_FIELDS}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = readers(schemas)
        steps = plans(table)
        for batch in batches:
            order, parts = [np.zeros(0, np.int64)], {name: [pa.nulls(0, out_schema.field(name).type)] for name in [*fields, "error"]}
            for rows, decoded, errors in decode_batch(batch.column("value"), batch.column("schema_id"), table, steps):
                order.append(rows)
                parts["error"].append(errors)
                for name, source in fields.items():
                    parts[name].append(field(decoded, errors, source, out_schema.field(name).type) if source else json_texts(decoded, errors))
            back = pa.array(np.argsort(np.concatenate(order)))
            out = {name: batch.column(name) for name in batch.schema.names if name != "value"}
            out |= {name: pa.concat_arrays(own).take(back) for name, own in parts.items()}
            yield pa.RecordBatch.from_pydict(out, schema=out_schema)

    return run


def _decode(df: DataFrame, schemas: dict, mode: str) -> DataFrame:
    base = df.withColumn("schema_id", schema_id(F.col("value")))
    keep = [f for f in base.schema.fields if f.name != "value"]
    extra = ([T.StructField("decoded", T.StringType())] if mode == "json"
             else [T.StructField(n, t) for n, t in READING_FIELDS])
    schema = T.StructType(keep + extra + [T.StructField("error", T.StringType())])
    ship_package(df.sparkSession)
    return base.mapInArrow(_decoder(schemas, mode, to_arrow_schema(schema)), schema)


def decode_json(df: DataFrame, schemas: dict) -> DataFrame:
    """Adds ``schema_id``, ``decoded`` (JSON object text of the body) and ``error``; drops ``value``."""
    return _decode(df, schemas, "json")


def decode_readings(df: DataFrame, schemas: dict) -> DataFrame:
    """Adds ``schema_id``, the reading fields and ``error``; ``readingTime`` becomes a timestamp."""
    d = _decode(df, schemas, "readings")
    return d.withColumn("readingTime", F.timestamp_millis("readingTime"))


def headers_json(headers) -> F.Column:
    """JSON array of {key, value} with values in base64; null values stay null."""
    return F.to_json(F.transform(headers, lambda h: F.struct(h["key"].alias("key"), F.base64(h["value"]).alias("value"))),
                     {"ignoreNullFields": "false"})


def readable_export(log: DataFrame, schemas: dict) -> DataFrame:
    """One readable row per record: UTF-8 key, framed schema ID, decoded value, headers in base64."""
    d = log.select("topic", "partition", "offset", "ts_ms", "key", "value", "headers").dropDuplicates(
        ["topic", "partition", "offset"])
    d = d.select("topic", "partition", "offset", "ts_ms",
                 F.expr("make_valid_utf8(cast(key as string))").alias("key_text"),
                 headers_json(F.col("headers")).alias("headers_json"), "value")
    out = decode_json(d, schemas)
    return out.select("topic", "partition", "offset", "ts_ms", "key_text", "schema_id", "decoded", "error", "headers_json")


def decode_values(log: DataFrame, schemas: dict, topic_prefix: str) -> DataFrame:
    """Typed reading fields of every record of the matching topics, failures as an error column."""
    d = (log.filter(F.col("topic").startswith(topic_prefix)).select("topic", "partition", "offset", "value")
         .dropDuplicates(["topic", "partition", "offset"]))
    return decode_readings(d, schemas)


def device_days(readings: DataFrame) -> DataFrame:
    """One row per device and UTC day of the reading's own time, from ``decode_values`` rows that decoded.

    A device's readings count together across topics, partitions and schema versions; each task sums up its own before the
    shuffle, so a device that sends a large share of all records costs no more than others.
    """
    latest = F.struct("readingTime", "topic", "partition", "offset")
    return (readings.filter(F.col("error").isNull())
            .groupBy("deviceId", F.date_from_unix_date(day_number(F.unix_millis("readingTime"))).alias("day"))
            .agg(F.count("*").alias("readings"), F.avg("powerKw").alias("mean_power_kw"), F.max("tempC").alias("max_temp_c"),
                 F.max_by(F.struct("status", "firmware"), latest).alias("last"))
            .select("deviceId", "day", "readings", "mean_power_kw", "max_temp_c", F.col("last.status").alias("last_status"),
                    F.col("last.firmware").alias("last_firmware")))


def decode_sample_check(restored: DataFrame, schemas: dict, n: int = 500,
                        width: int = bins.DEFAULT_WIDTH) -> DataFrame:
    """A spread sample per restored partition: every ``max(1, count div n)``-th row in offset
    order, at most ``n``, must decode and carry an event time equal to its timestamp. Offsets are
    chosen first, so only the sample's values are read out of the scan."""
    r = restored.select("topic", "partition", "offset").withColumn(
        "_bin", bins.offset_bin(F.col("offset"), width))
    r = bins.dense_numbering(r, "offset", "_i", keys=("topic", "partition")).drop("_bin")
    counts = restored.groupBy("topic", "partition").agg(F.count("*").alias("_n"))
    step = F.greatest(F.lit(1), F.floor(F.col("_n") / F.lit(n)))
    sampled = (r.join(F.broadcast(counts), ["topic", "partition"])
               .filter((F.pmod(F.col("_i"), step) == 0) & (F.floor(F.col("_i") / step) < F.lit(n))))
    chosen = F.broadcast(sampled.select("topic", "partition", "offset"))  # at most ``n`` for each partition
    values = restored.select("topic", "partition", "offset", "ts_ms", "value").join(chosen, ["topic", "partition", "offset"], "left_semi")
    d = decode_readings(values, schemas)
    rows = d.select("topic", "partition", "offset", F.col("error").isNull().alias("decoded"),
                    F.coalesce(F.unix_millis("readingTime") == F.col("ts_ms"), F.lit(False)).alias("time_ok"))
    empty = (counts.join(rows.select("topic", "partition").distinct(), ["topic", "partition"], "left_anti")
             .select("topic", "partition", F.lit(None).cast("long").alias("offset"), F.lit(False).alias("decoded"),
                     F.lit(False).alias("time_ok")))
    return rows.unionByName(empty)


def _number(digits: str) -> str:
    """A mark and the shortest form of a number, alike for 100, 1E2 and 100.0."""
    value = Decimal(digits)
    return "\0" + (str(value.normalize(Context(prec=len(digits)))) if value else "0")


def _members(pairs: list[tuple]) -> dict:
    if len(found := dict(pairs)) < len(pairs):
        raise ValueError("a name stands twice in one object")
    return found


def comparable_schema(text: str | None) -> str | None:
    """JSON text with sorted names, without white space, and with equal numbers alike; other text stays as it is."""
    try:
        return text and json.dumps(json.loads(text, parse_int=_number, parse_float=_number, object_pairs_hook=_members), sort_keys=True)
    except ValueError:
        return text


@F.pandas_udf(T.StringType())
def canonical_schema(schema: pd.Series) -> pd.Series:
    return schema.map(comparable_schema)


def typed_schema(schema, schema_type) -> F.Column:
    """Canonical text after the schema's type (null = AVRO)."""
    return F.concat(F.coalesce(schema_type, F.lit("AVRO")), F.lit("|"), canonical_schema(schema))


def used_schema_ids(log: DataFrame) -> DataFrame:
    return log.select(schema_id(F.col("value")).alias("id")).filter(F.col("id").isNotNull()).distinct()


def compare_schemas(used: DataFrame, registry: DataFrame) -> DataFrame:
    """Per used ID: present in source and target registries, with equal canonical schemas."""
    ship_package(registry.sparkSession)

    def side(name: str, flag: str) -> DataFrame:
        return (registry.filter(F.col("registry") == name).dropDuplicates(["id"])
                .select("id", canonical_schema(F.col("schema")).alias(f"{flag}_c"),
                        F.lit(True).alias(flag)))

    j = used.join(side("source", "in_source"), "id", "left").join(side("target", "in_target"), "id", "left")
    rows = j.select("id", F.coalesce("in_source", F.lit(False)).alias("in_source"),
                    F.coalesce("in_target", F.lit(False)).alias("in_target"),
                    F.coalesce(F.col("in_source_c") == F.col("in_target_c"), F.lit(False)).alias("equal"))
    none = (used.agg(F.count("*").alias("n")).filter(F.col("n") == 0)
            .select(F.lit(None).cast("long").alias("id"), F.lit(False).alias("in_source"),
                    F.lit(False).alias("in_target"), F.lit(False).alias("equal")))
    return rows.unionByName(none)


def schema_export(used: DataFrame, registry: DataFrame) -> DataFrame:
    """Source schemas the data uses, with subjects sorted by subject then version."""
    src = registry.filter(F.col("registry") == "source").dropDuplicates(["id"])
    return (src.join(used, "id", "left_semi")
            .select("id", "schema", F.coalesce("schema_type", F.lit("AVRO")).alias("schema_type"), "references",
                    F.array_sort("subjects").alias("subjects")))


def schema_migration(used: DataFrame, registry: DataFrame) -> DataFrame:
    """Per used ID: skip (target identical), conflict (target differs), unknown (not in the
    source), or import rows per source subject and version in (subject, version) order."""
    ship_package(registry.sparkSession)
    src = registry.filter(F.col("registry") == "source").dropDuplicates(["id"]).select(
        "id", "subjects", typed_schema(F.col("schema"), F.col("schema_type")).alias("_sc"))
    tgt = registry.filter(F.col("registry") == "target").dropDuplicates(["id"]).select(
        "id", typed_schema(F.col("schema"), F.col("schema_type")).alias("_tc"))
    j = used.join(src, "id", "left").join(tgt, "id", "left")
    action = (F.when(F.col("_sc").isNull(), "unknown").when(F.col("_tc").isNull(), "import")
              .when(F.col("_sc") == F.col("_tc"), "skip").otherwise("conflict"))
    j = j.withColumn("action", action)
    imports = (j.filter(F.col("action") == "import").select("id", "action", F.explode("subjects").alias("s"))
               .select("id", "action", F.col("s.subject").alias("subject"), F.col("s.version").alias("version")))
    # Import rows number the registry's own entries (bounded by the registry), so one ordered
    # window over all of them is fine.
    order = Window.orderBy("subject", "version", "id")
    imports = imports.withColumn("import_order", F.row_number().over(order))
    rest = j.filter(F.col("action") != "import").select(
        "id", "action", F.lit(None).cast("string").alias("subject"), F.lit(None).cast("int").alias("version"),
        F.lit(None).cast("int").alias("import_order"))
    return imports.unionByName(rest)


def table_to_log(events: DataFrame, partitions: int, first_id: int, second_id: int, share_first: float = 0.7,
                 bucket_ms: int = 60_000) -> DataFrame:
    """Keyed log of a table of events: murmur2 partition of the key, dense offsets per partition
    in (time, id) order, values framed with a schema ID (``first_id`` for the first share of
    each partition, ``second_id`` after).

    Offsets are numbered within a partition's ``bucket_ms`` and shifted by the counts of earlier
    ones, so no task has to hold a whole partition, even one a hot key fills. Events without a time
    come last.
    """
    ts_ms = F.floor(F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)") / 1000).cast("long")
    key = F.encode(F.format_string("dev-%05d", F.col("user_id")), "UTF-8")
    e = (events.select("event_id", "props", ts_ms.alias("ts_ms"), key.alias("key"))
         .withColumn("partition", key_partition(F.col("key"), F.lit(partitions)))
         .withColumn("_bin", F.coalesce(F.floor(F.col("ts_ms") / F.lit(bucket_ms)).cast("long"), F.lit(2**63 - 1))))
    w = Window.partitionBy("partition", "_bin").orderBy("ts_ms", "event_id")
    inner = e.withColumn("_r", F.row_number().over(w) - 1)
    summ = e.groupBy("partition", "_bin").agg(F.count("*").alias("_c"))
    ws = Window.partitionBy("partition").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    carry = summ.withColumn("_carry", F.coalesce(F.sum("_c").over(ws), F.lit(0))).select("partition", "_bin", "_carry")
    numbered = inner.join(carry, ["partition", "_bin"]).withColumn("offset", (F.col("_r") + F.col("_carry")).cast("long"))
    counts = e.groupBy("partition").agg(F.count("*").alias("_n"))
    cut = F.floor(F.col("_n") * F.lit(Decimal(str(share_first))))
    sid = F.when(F.col("offset") < cut, F.lit(first_id)).otherwise(F.lit(second_id))
    value = F.concat(F.unhex(F.lit("00")), be32(sid), F.encode("props", "UTF-8"))
    return (numbered.join(F.broadcast(counts), "partition")
            .select("event_id", "partition", "offset", "ts_ms", F.hex("key").alias("key_hex"), F.hex(value).alias("value_hex")))
