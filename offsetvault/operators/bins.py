"""Offset bins: the unit of parallelism for offset-ordered work.

A log partition can hold a large share of all records (one hot key is enough), so a window
``partitionBy(topic, partition)`` would put it in one task. Records are instead grouped by
``(topic, partition, offset div width)``: offsets are dense, so every bin holds at most
``width`` records whatever the key skew. Order-dependent scans run inside bins and take a
carry from a prefix scan over the small per-bin summary. Range joins against segment tables
join on slots as wide as each segment's own span asks for, so a record only meets the segments
that can hold it, whatever mix of short and long segments there is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 16
LEVEL_BITS = 6


def offset_bin(offset: Column, width: int) -> Column:
    return F.floor(offset / F.lit(width)).cast("long")


def binned(log: DataFrame, width: int, columns: list[str], dedup: bool = True) -> DataFrame:
    """Narrow log rows hash-partitioned by offset bin; copies of a record dropped in the same
    exchange, so windows and joins on the bin reuse this partitioning."""
    cols = list(dict.fromkeys(["topic", "partition", "offset"] + columns))
    df = log.select(*cols).withColumn("_bin", offset_bin(F.col("offset"), width))
    df = df.repartition("topic", "partition", "_bin")
    if dedup:
        df = df.dropDuplicates(["topic", "partition", "_bin", "offset"])
    return df


def explode_spans(segments: DataFrame, start: str, end: str) -> DataFrame:
    """One row per segment and slot it overlaps; segments with end < start overlap none.

    Slots have widths of 64**level. A segment's level follows from its own span, so it overlaps at most
    65 slots, and few other segments of its partition share a slot with it.
    """
    bits = F.length(F.bin(F.col(end) - F.col(start) + 1)) - 1
    return (segments.filter(F.col(end) >= F.col(start))
            .withColumn("_level", F.floor(bits / LEVEL_BITS).cast("int"))
            .withColumn("_slot", F.explode(F.expr(
                f"sequence(shiftright(`{start}`, _level * {LEVEL_BITS}), shiftright(`{end}`, _level * {LEVEL_BITS}))"))))


def members(records: DataFrame, segments: DataFrame, start: str, end: str, keep_bin: bool = False) -> DataFrame:
    """Records joined to every segment whose inclusive ``[start, end]`` holds their offset.

    The join is an equi-join on (topic, partition, level, slot) plus the range condition; a record looks
    into one slot of each level that segments have (11 at most). Where the planner broadcasts the segments,
    records stay partitioned by ``_bin`` (see ``binned``), and with ``keep_bin`` later steps can use that.
    """
    seg = explode_spans(segments, start, end)
    levels = sorted(r[0] for r in seg.select("_level").distinct().collect())
    r = (records.withColumn("_level", F.explode(F.array(*[F.lit(n) for n in levels or [0]])))
         .withColumn("_slot", F.expr(f"shiftright(offset, _level * {LEVEL_BITS})")).alias("r"))
    s = seg.alias("s")
    same = [F.col(f"r.{c}") == F.col(f"s.{c}") for c in ("topic", "partition", "_level", "_slot")]
    joined = r.join(s, [*same, F.col("r.offset").between(F.col(f"s.{start}"), F.col(f"s.{end}"))])
    seg_cols = [c for c in segments.columns if c not in ("topic", "partition")]
    rec_cols = [c for c in records.columns if keep_bin or c != "_bin"]
    return joined.select(*[F.col(f"r.{c}") for c in rec_cols], *[F.col(f"s.{c}") for c in seg_cols])


def in_spans(rows: DataFrame, spans: DataFrame, keys: list[str], column: str, start: str, end: str) -> DataFrame:
    """Rows joined to every span of their keys whose inclusive ``[start, end]`` holds their ``column``.

    As in ``members``, a row meets only the spans that share a slot with it, however many spans its keys have.
    """
    slots = explode_spans(spans, start, end)
    levels = sorted(r[0] for r in slots.select("_level").distinct().collect())
    placed = (rows.withColumn("_level", F.explode(F.array(*[F.lit(n) for n in levels or [0]])))
              .withColumn("_slot", F.expr(f"shiftright(`{column}`, _level * {LEVEL_BITS})")))
    return placed.join(slots, [*keys, "_level", "_slot"]).filter(F.col(column).between(F.col(start), F.col(end))).drop("_level", "_slot")


def with_last_start(log: DataFrame, starts: DataFrame, start: str, columns: list[str],
                    width: int = DEFAULT_WIDTH) -> DataFrame:
    """De-duplicated log rows with the largest ``start`` of their partition at or below their offset, or null."""
    keys = ["topic", "partition"]
    marks = starts.select(*keys, F.col(start).alias("offset"), F.col(start).cast("long").alias("_start")).distinct()
    rows = (log.select(*keys, "offset", *columns).unionByName(marks, allowMissingColumns=True)
            .withColumn("_bin", offset_bin(F.col("offset"), width)).repartition(*keys, "_bin")
            .dropDuplicates([*keys, "_bin", "offset", "_start"]))
    w = (Window.partitionBy(*keys, "_bin").orderBy("offset", F.col("_start").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Later bins take the last start of the bins before them; only bins with a start or a record need one.
    before = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    carry = (_summary(rows, [F.max("_start").alias("_top")], keys)
             .select(*keys, "_bin", F.max("_top").over(before).alias("_carry")))
    return (rows.withColumn("_own", F.max("_start").over(w)).filter(F.col("_start").isNull())
            .join(carry, [*keys, "_bin"], "left")
            .select(*keys, "offset", *columns, F.coalesce("_own", "_carry").alias(start)))


def in_hull(log: DataFrame, ranges: DataFrame, keys: list[str], column: str, lo: str, hi: str) -> DataFrame:
    """Log rows whose ``column`` lies between the lowest ``lo`` and highest ``hi`` of their keys' ranges.

    The topics and the outermost bounds of all ranges reach the scan as literals, however many ranges there are.
    """
    hull = ranges.groupBy(*keys).agg(F.min(lo).alias("_lo"), F.max(hi).alias("_hi"))
    outer = hull.agg(F.collect_set("topic"), F.min("_lo"), F.max("_hi")).first()
    scoped = log.filter(F.col("topic").isin(outer[0]) & F.col(column).between(outer[1], outer[2]))
    return scoped.join(hull, keys).filter(F.col(column).between(F.col("_lo"), F.col("_hi"))).select(*log.columns)


def _summary(df: DataFrame, aggs: list[Column], keys: list[str]) -> DataFrame:
    return df.groupBy(*keys, "_bin").agg(*aggs)


def with_previous_offset(df: DataFrame, order: str = "offset", value: str = "offset",
                         out: str = "prev", keys: tuple[str, ...] = ("topic", "partition")) -> DataFrame:
    """``out`` = ``value`` of the previous row of the partition in ``order`` order, null for the
    first. Rows carry ``_bin`` by ``order``."""
    kb = [*keys, "_bin"]
    w = Window.partitionBy(*kb).orderBy(order)
    inner = df.withColumn("_lag", F.lag(value).over(w))
    summ = _summary(df, [F.max_by(value, order).alias("_last")], list(keys))
    ws = Window.partitionBy(*keys).orderBy("_bin")
    carry = summ.withColumn("_carry", F.lag("_last").over(ws)).select(*kb, "_carry")
    return (inner.join(carry, kb, "left")
            .withColumn(out, F.coalesce(F.col("_lag"), F.col("_carry")))
            .drop("_lag", "_carry"))


def with_last_known(df: DataFrame, values: list[str], order: str = "offset", keys: tuple[str, ...] = ("topic", "partition")) -> DataFrame:
    """Fills nulls in ``values`` with the last value before them in the partition. Rows carry ``_bin`` by ``order``."""
    kb = [*keys, "_bin"]
    w = Window.partitionBy(*kb).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    summ = _summary(df, [F.max_by(v, F.when(F.col(v).isNotNull(), F.col(order))).alias(f"_end_{v}") for v in values], list(keys))
    carry = summ.select(*kb, *[F.last(f"_end_{v}", ignorenulls=True).over(before).alias(f"_carry_{v}") for v in values])
    inner = df.withColumns({v: F.last(v, ignorenulls=True).over(w) for v in values})
    return (inner.join(carry, kb, "left").withColumns({v: F.coalesce(v, f"_carry_{v}") for v in values})
            .drop(*[f"_carry_{v}" for v in values]))


def with_running_sum_before(df: DataFrame, value: str, out: str, order: str = "offset",
                            keys: tuple[str, ...] = ("topic", "partition")) -> DataFrame:
    """``out`` = sum of ``value`` over all earlier rows of the partition (0 for the first)."""
    kb = [*keys, "_bin"]
    w = Window.partitionBy(*kb).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = df.withColumn("_rs", F.coalesce(F.sum(value).over(w), F.lit(0)))
    summ = _summary(df, [F.sum(value).alias("_bsum")], list(keys))
    ws = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    carry = summ.withColumn("_carry", F.coalesce(F.sum("_bsum").over(ws), F.lit(0))).select(*kb, "_carry")
    return (inner.join(carry, kb, "left")
            .withColumn(out, (F.col("_rs") + F.coalesce(F.col("_carry"), F.lit(0))).cast("long"))
            .drop("_rs", "_carry"))


def dense_numbering(df: DataFrame, order: str, out: str, keys: tuple[str, ...]) -> DataFrame:
    """``out`` = 0-based position of each row within ``keys`` in ``order`` order (ties broken
    arbitrarily but consistently). Rows carry ``_bin`` by ``order``."""
    df = df.withColumn("_one", F.lit(1))
    return with_running_sum_before(df, "_one", out, order=order, keys=keys).drop("_one")


def forward_asof(rows: DataFrame, probes: DataFrame, keys: list[str], src: str, target: str,
                 probe: str, width: int) -> DataFrame:
    """For each probe value: the smallest ``target`` among ``rows`` of the same keys whose
    ``src`` >= the probe, or null.

    Exact without pairing every probe with every row: bins wholly above the probe contribute
    through a suffix minimum over the per-bin summary, and only the probe's own bin is joined
    row by row.
    """
    r = rows.withColumn("_bin", offset_bin(F.col(src), width))
    p = probes.withColumn("_bin", offset_bin(F.col(probe), width))
    summ = r.groupBy(*keys, "_bin").agg(F.min(target).alias("_bmin")).withColumn("_kind", F.lit(1))
    probe_bins = (p.select(*keys, "_bin").distinct()
                  .withColumn("_bmin", F.lit(None).cast(summ.schema["_bmin"].dataType)).withColumn("_kind", F.lit(0)))
    # Ordered by bin descending with a probe's own bin row first, the rows before a probe row
    # are exactly the bins above it.
    above = (Window.partitionBy(*keys).orderBy(F.col("_bin").desc(), F.col("_kind").asc())
             .rowsBetween(Window.unboundedPreceding, -1))
    nearest = (summ.unionByName(probe_bins).withColumn("_higher", F.min("_bmin").over(above))
               .filter(F.col("_kind") == 0).select(*keys, "_bin", "_higher"))
    own = (p.select(*keys, "_bin", probe).distinct().alias("p")
           .join(r.alias("r"), [F.col(f"p.{k}") == F.col(f"r.{k}") for k in keys]
                 + [F.col("p._bin") == F.col("r._bin"), F.col(f"r.{src}") >= F.col(f"p.{probe}")], "inner")
           .groupBy(*[F.col(f"p.{k}").alias(k) for k in keys], F.col("p._bin").alias("_bin"),
                    F.col(f"p.{probe}").alias(probe))
           .agg(F.min(f"r.{target}").alias("_own")))
    return (p.join(nearest, [*keys, "_bin"], "left").join(own, [*keys, "_bin", probe], "left")
            .withColumn("asof_target", F.least("_own", "_higher"))
            .drop("_bin", "_own", "_higher"))


def with_order_carries(df: DataFrame, ts: str = "ts_ms", order: str = "offset",
                       keys: tuple[str, ...] = ("topic", "partition")) -> DataFrame:
    """Adds ``prev`` (the previous row's ``order`` value) and ``running_max`` (max ``ts`` of all
    earlier rows) in one pass: one window inside bins, one per-bin summary, one carry join.
    Rows carry ``_bin`` by ``order``."""
    kb = [*keys, "_bin"]
    w = Window.partitionBy(*kb).orderBy(order)
    inner = (df.withColumn("_lag", F.lag(order).over(w))
             .withColumn("_rm", F.max(ts).over(w.rowsBetween(Window.unboundedPreceding, -1))))
    summ = _summary(df, [F.max(order).alias("_last"), F.max(ts).alias("_bmax")], list(keys))
    ws = Window.partitionBy(*keys).orderBy("_bin")
    carry = summ.select(*kb, F.lag("_last").over(ws).alias("_cprev"),
                        F.max("_bmax").over(ws.rowsBetween(Window.unboundedPreceding, -1)).alias("_cmax"))
    return (inner.join(carry, kb, "left")
            .withColumn("prev", F.coalesce(F.col("_lag"), F.col("_cprev")))
            .withColumn("running_max", F.greatest(F.col("_rm"), F.col("_cmax")))
            .drop("_lag", "_rm", "_cprev", "_cmax"))
