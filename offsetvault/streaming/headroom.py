"""Watch a stream of readings for records that retention is about to delete before they are archived.

Readings may come late, twice and in any order, so an alert can only be judged with all readings up to its time. Each batch
is kept, and each partition is judged again from the first day that got a new reading: the state at the end of the day
before is known, so earlier readings stay untouched. Usually that is the current day.

Under ``folder``, each table has one part for each batch, which a repeated batch writes again:

- ``readings``: per partition and instant, how far the archive reaches and what retention deletes next
- ``days``: the state at the end of each day that was judged
- ``alerts``: from which time on a partition was judged again, and its alerts from then on
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offsetvault.functions.paths import path_exists
from offsetvault.functions.records import DAY_MS
from offsetvault.operators import bins
from offsetvault.operators.readings import TP

READING = ["archived_to", "deletes_below"]
STATE = "topic string, partition int, batch_id long, day long, ts_ms long, archived_to long, deletes_below long, exposed long, first_below long"
ALERT = "topic string, partition int, batch_id long, since_ms long, opened_ms long, closed_ms long, max_exposed long, is_new boolean"


def instants(readings: DataFrame) -> DataFrame:
    """One row for each partition and instant; of several readings of one kind the highest counts."""
    return readings.groupBy(*TP, "ts_ms").agg(*[F.max(c).cast("long").alias(c) for c in READING])


def judged(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Each instant with exposed (offsets that retention deletes before they are archived), at_risk and the number of its alert.

    state: at most one earlier row for each partition, to go on from.
    """
    first = (rows.groupBy(*TP).agg(F.min_by("deletes_below", F.when(F.col("deletes_below").isNotNull(), F.col("ts_ms"))).alias("_own"))
             .join(state.select(*TP, "first_below"), TP, "left").select(*TP, F.coalesce("first_below", "_own").alias("first_below")))
    line = rows.unionByName(state.select(*TP, "ts_ms", *READING, F.col("exposed").alias("_before")), allowMissingColumns=True)
    line = line.withColumn("_bin", F.floor(F.col("ts_ms") / DAY_MS)).repartition(*TP, "_bin")
    known = bins.with_last_known(line, READING, "ts_ms").join(F.broadcast(first), TP)
    now = F.coalesce(F.col("deletes_below") - F.coalesce("archived_to", "first_below"), F.lit(0))
    known = known.withColumn("at_risk", now > 0).withColumn("exposed", F.when(now > 0, F.greatest(now, "_before")).otherwise(0)).drop("_before")
    known = bins.with_previous_offset(known, "ts_ms", "at_risk", "_was")
    known = known.withColumn("_opens", (F.col("at_risk") & ~F.coalesce("_was", F.lit(False))).cast("int"))
    return bins.with_running_sum_before(known, "_opens", "_earlier", "ts_ms").withColumn("alert", F.col("_earlier") + F.col("_opens")).drop("_was", "_opens", "_earlier")


def alert_rows(known: DataFrame) -> DataFrame:
    """(topic, partition, opened_ms, closed_ms, max_exposed) of judged instants."""
    return (known.filter("alert > 0").groupBy(*TP, "alert")
            .agg(F.min(F.when(F.col("at_risk"), F.col("ts_ms"))).alias("opened_ms"), F.min(F.when(~F.col("at_risk"), F.col("ts_ms"))).alias("closed_ms"),
                 F.max("exposed").alias("max_exposed")).drop("alert"))


def day_states(known: DataFrame) -> DataFrame:
    """The state at the end of each day. While an alert is open, its time is when the alert opened, so that it goes on as one."""
    last = ["ts_ms", *READING, "at_risk", "first_below"]
    per = known.groupBy(*TP, "_bin", "alert").agg(F.max_by(F.struct(*last), "ts_ms").alias("s"), F.max("exposed").alias("_top"),
                                                F.min(F.when(F.col("at_risk"), F.col("ts_ms"))).alias("_opened"))
    so_far = Window.partitionBy(*TP, "alert").orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    per = per.withColumns({"_top": F.max("_top").over(so_far), "_opened": F.min("_opened").over(so_far)})
    per = per.groupBy(*TP, "_bin").agg(F.max_by(F.struct("s", "_top", "_opened"), "alert").alias("d")).select(*TP, F.col("_bin").alias("day"), "d.*")
    risk = F.col("s.at_risk")
    return per.select(*TP, "day", F.when(risk, F.col("_opened")).otherwise(F.col("s.ts_ms")).alias("ts_ms"), "s.archived_to", "s.deletes_below",
                      F.when(risk, F.col("_top")).alias("exposed"), "s.first_below")


def _table(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """A table's batches up to and without ``before``; empty if there is none yet."""
    df = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return df if before is None else df.filter(F.col("batch_id") < before)


def _standing(rows: DataFrame, alerts: DataFrame, until: str) -> DataFrame:
    """``rows`` that no later batch has judged again: those of which ``until`` lies before all later batches' since_ms."""
    later = Window.partitionBy(*TP).orderBy(F.desc("batch_id")).rowsBetween(Window.unboundedPreceding, -1)
    again = alerts.groupBy(*TP, "batch_id").agg(F.min("since_ms").alias("_since")).withColumn("_again", F.min("_since").over(later)).drop("_since")
    return rows.join(again, [*TP, "batch_id"]).filter(F.col("_again").isNull() | F.coalesce(F.col(until) < F.col("_again"), F.lit(False))).drop("_again")


def current_alerts(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """All alerts as the readings so far have them: topic, partition, opened_at, closed_at (null while open), max_exposed."""
    alerts = _table(spark, f"{folder}/alerts", ALERT, before)
    return (_standing(alerts.filter("opened_ms IS NOT NULL"), alerts, "closed_ms")
            .select(*TP, F.timestamp_millis("opened_ms").alias("opened_at"), F.timestamp_millis("closed_ms").alias("closed_at"), "max_exposed"))


def sent_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert once, as it was when the batch that opened it raised it: what is sent to people."""
    return _table(spark, f"{folder}/alerts", ALERT).filter("is_new").select("batch_id", *TP, F.timestamp_millis("opened_ms").alias("opened_at"))


def judge_batch(folder: str):
    """The ``foreachBatch`` function that takes in one batch of readings (topic, partition, ts_ms, archived_to, deletes_below)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def keep(df: DataFrame, name: str) -> None:
            (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{folder}/{name}"))

        keep(instants(batch), "readings")
        readings = spark.read.parquet(f"{folder}/readings").filter(F.col("batch_id") <= batch_id)
        since = (readings.filter(F.col("batch_id") == batch_id).groupBy(*TP)
                 .agg((F.floor(F.min("ts_ms") / DAY_MS) * DAY_MS).alias("since_ms")))  # one row for each topic partition
        start = since.agg(F.min("since_ms")).first()[0]
        if start is None:
            return
        rows = instants(readings.filter(F.col("ts_ms") >= start).join(F.broadcast(since), TP).filter(F.col("ts_ms") >= F.col("since_ms")))
        alerts = _table(spark, f"{folder}/alerts", ALERT, batch_id)
        days = _standing(_table(spark, f"{folder}/days", STATE, batch_id).withColumn("_end", (F.col("day") + 1) * DAY_MS - 1), alerts, "_end")
        state = (days.join(F.broadcast(since), TP).filter(F.col("_end") < F.col("since_ms")).groupBy(*TP)
                 .agg(F.max_by(F.struct("ts_ms", *READING, "exposed", "first_below"), "day").alias("s")).select(*TP, "s.*"))
        known = judged(rows, state)
        keep(day_states(known).join(F.broadcast(since), TP).filter((F.col("day") + 1) * DAY_MS > F.col("since_ms")).drop("since_ms"), "days")
        seen = (current_alerts(spark, folder, batch_id).select(*TP, F.unix_millis("opened_at").alias("opened_ms"), F.lit(True).alias("_seen")))
        found = alert_rows(known).join(seen, [*TP, "opened_ms"], "left").withColumn("is_new", F.col("_seen").isNull()).drop("_seen")
        keep(since.join(found, TP, "left").select(*TP, "since_ms", "opened_ms", "closed_ms", "max_exposed", F.coalesce("is_new", F.lit(False)).alias("is_new")), "alerts")

    return run


def watch_headroom(readings: DataFrame, folder: str, checkpoint: str) -> None:
    """Take in what the stream of readings has now and stop. Started again, it goes on where it was."""
    query = readings.writeStream.foreachBatch(judge_batch(folder)).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
