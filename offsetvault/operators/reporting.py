"""Run journals: gate results, verdicts, timings, resource peaks and storage request counts.

Journal lines are parsed with Spark's regular expressions and JSON functions. Each run's
lines are ordered by line number; only per-run windows are needed, and a run's log is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offsetvault.operators.archive import manifest_rows

ANSI = r"\x1b\[[0-9;]*m"
#: What follows a gate's name; the first such place counts, since the detail may quote other gates.
RESULT = r": (PASS|FAIL)(?=$| - )"
HEADER = r"^== (.*) ==$"
NEGATIVE_PHASE = "95-negative-tests"


def journal_lines(journal: DataFrame, stream: str) -> DataFrame:
    return (journal.filter(F.col("stream") == stream).dropDuplicates(["run_id", "stream", "line_no"])
            .select("run_id", "line_no", "line"))


def gate_lines(journal: DataFrame) -> DataFrame:
    """Cleaned gate-stream lines with the phase each belongs to (the last header before it)."""
    clean = F.regexp_replace(F.regexp_replace(F.col("line"), ANSI, ""), r"\s+$", "")
    lines = journal_lines(journal, "gates").withColumn("text", clean)
    header = F.when(F.col("text").rlike(HEADER), F.regexp_extract("text", HEADER, 1))
    w = Window.partitionBy("run_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return lines.withColumn("phase", F.last(header, ignorenulls=True).over(w))


def gate_history(journal: DataFrame) -> DataFrame:
    """Latest result per run, phase and gate name."""
    parts = F.split("text", RESULT, 2)
    g = gate_lines(journal).filter(F.col("text").startswith("GATE ") & F.col("text").rlike(RESULT)).select(
        "run_id", "line_no", "phase", F.substring(parts[0], 6, 1 << 30).alias("gate"),
        (F.regexp_extract("text", RESULT, 1) == "PASS").alias("passed"), F.substring(parts[1], 4, 1 << 30).alias("detail"))
    g = g.filter("gate != ''")
    latest = g.groupBy("run_id", "phase", "gate").agg(F.max_by(F.struct("passed", "detail"), "line_no").alias("r"))
    return latest.select("run_id", "phase", "gate", F.col("r.passed").alias("passed"), F.col("r.detail").alias("detail"))


def run_report(journal: DataFrame, history: DataFrame) -> DataFrame:
    """Per run: distinct gates, failed gates (negative-test phase excluded), distinct findings, verdict."""
    counted = history.filter(F.col("phase").isNull() | (F.col("phase") != NEGATIVE_PHASE))
    g = counted.groupBy("run_id").agg(F.count("*").alias("gates"), F.count_if(~F.col("passed")).alias("failed"))
    f = (gate_lines(journal).filter(F.col("text").startswith("FINDING "))
         .groupBy("run_id").agg(F.countDistinct("text").alias("findings")))
    runs = journal.select("run_id").distinct()
    z = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("gates", "failed", "findings")]
    out = runs.join(g, "run_id", "left").join(f, "run_id", "left").select("run_id", *z)
    return out.withColumn("passed", (F.col("gates") > 0) & (F.col("failed") == 0))


TIMING = r"^([^\t]+)\t(-?[0-9]+)\t([^\t]+)$"


def phase_timings(journal: DataFrame) -> DataFrame:
    """Last duration and status per run and phase from tab-separated timing lines."""
    t = journal_lines(journal, "timings").filter(F.col("line").rlike(TIMING))
    t = t.select("run_id", "line_no", F.regexp_extract("line", TIMING, 1).alias("phase"),
                 F.regexp_extract("line", TIMING, 2).try_cast("long").alias("seconds"),
                 F.regexp_extract("line", TIMING, 3).alias("status")).filter("seconds is not null")
    latest = t.groupBy("run_id", "phase").agg(F.max_by(F.struct("seconds", "status"), "line_no").alias("r"))
    return latest.select("run_id", "phase", F.col("r.seconds").alias("seconds"), F.col("r.status").alias("status"))


SAMPLE = T.StructType([T.StructField("Name", T.StringType()), T.StructField("CPUPerc", T.StringType()),
                       T.StructField("MemUsage", T.StringType())])
MEM = r"^\s*([0-9]+(?:\.[0-9]+)?)\s*([A-Za-z]+)\s*$"
# Bytes per memory unit as container statistics print them: binary and decimal prefixes.
UNIT_BYTES = {"B": 1, "KiB": 1024, "MiB": 1024 ** 2, "GiB": 1024 ** 3, "TiB": 1024 ** 4,
              "kB": 1000, "KB": 1000, "MB": 1000 ** 2, "GB": 1000 ** 3, "TB": 1000 ** 4}


def resource_peaks(journal: DataFrame) -> DataFrame:
    """Peak CPU and memory per run and container from JSON sample lines; unreadable lines skipped.

    A line is read as the only item of an array, since text after an object on its own would be overlooked.
    """
    s = journal_lines(journal, "stats").withColumn("j", F.from_json("line", SAMPLE, {"mode": "PERMISSIVE"}))
    s = s.filter(F.col("j.Name").isNotNull() & F.col("line").rlike(r"^\s*\{") & F.try_parse_json(F.concat(F.lit("["), "line", F.lit("]"))).isNotNull())
    cpu = F.coalesce(F.regexp_replace(F.col("j.CPUPerc"), "%", "").try_cast("double"), F.lit(0.0))
    used = F.split(F.col("j.MemUsage"), " / ").getItem(0)
    unit_map = F.create_map(*[x for k, v in UNIT_BYTES.items() for x in (F.lit(k), F.lit(float(v)))])
    number = F.regexp_extract(used, MEM, 1).try_cast("double")
    unit = F.regexp_extract(used, MEM, 2)
    mem = F.when(F.col("j.MemUsage").isNotNull() & used.rlike(MEM), number * F.element_at(unit_map, unit))
    s = s.select("run_id", "line_no", F.col("j.Name").alias("name"), cpu.alias("cpu"), mem.alias("mem"),
                 F.col("j.MemUsage").alias("mem_text"))
    peaks = s.groupBy("run_id", "name").agg(
        F.max("cpu").alias("peak_cpu"),
        F.max_by(F.struct("mem", "mem_text"), F.struct(F.coalesce("mem", F.lit(-1.0)), "line_no")).alias("m"))
    return peaks.select("run_id", "name", "peak_cpu", F.col("m.mem").alias("peak_mem_bytes"),
                        F.col("m.mem_text").alias("peak_mem_text"))


REQUESTS = T.StructType([T.StructField("phase", T.StringType()), T.StructField("bucket", T.StringType()),
                         T.StructField("counters", T.MapType(T.StringType(), T.LongType()))])


def request_delta(journal: DataFrame) -> DataFrame:
    """Storage requests per run, bucket and API between the before and after readings."""
    r = journal_lines(journal, "requests").withColumn("j", F.from_json("line", REQUESTS))
    e = r.select("run_id", F.col("j.phase").alias("phase"), F.col("j.bucket").alias("bucket"),
                 F.explode("j.counters").alias("api", "n"))
    s = e.groupBy("run_id", "bucket", F.lower("api").alias("api")).agg(
        (F.coalesce(F.sum(F.when(F.col("phase") == "after", F.col("n"))), F.lit(0))
         - F.coalesce(F.sum(F.when(F.col("phase") == "before", F.col("n"))), F.lit(0))).alias("delta"))
    return s.filter(F.col("delta") != 0).select("run_id", "bucket", "api", F.col("delta").cast("long"))


#: Storage requests by billing class, and US dollars for 10,000 requests of each class.
REQUEST_CLASSES = {
    "write": ["putobject", "putobjectpart", "newmultipartupload", "completemultipartupload", "copyobject", "copyobjectpart",
              "putobjectretention", "putobjecttagging"],
    "list": ["listobjectsv1", "listobjectsv2", "listobjectversions", "listbuckets", "listmultipartuploads"],
    "read": ["getobject", "headobject", "getobjectattributes", "getobjectretention", "headbucket", "getbucketlocation"],
}
REQUEST_PRICES = {"write": 0.05, "list": 0.05, "read": 0.004}
#: US dollars for a gigabyte read out of the source cluster.
DATA_OUT_PRICE = 0.05


def archiving_charges(deltas: DataFrame, segments: DataFrame, prices: dict[str, float] = REQUEST_PRICES,
                      data_out: float = DATA_OUT_PRICE) -> DataFrame:
    """Charges of archiving for the first time: requests per run, bucket and class, and each archive's data read from the source.

    ``deltas`` is from ``request_delta``; requests of no class are free. Counters that fell are subtracted.
    """
    billed = [F.when(F.col("api").isin(apis), F.lit(name)) for name, apis in REQUEST_CLASSES.items()]
    price = F.coalesce(*[F.when(F.col("class") == name, F.lit(p)) for name, p in prices.items()])
    requests = (deltas.withColumn("class", F.coalesce(*billed)).filter(F.col("class").isNotNull())
                .groupBy("class", F.col("run_id").alias("source"), "bucket").agg(F.sum("delta").cast("double").alias("quantity"))
                .withColumn("cost", F.col("quantity") / 10_000 * price))
    read = (manifest_rows(segments).groupBy(F.col("backup_id").alias("source")).agg((F.sum("uncompressed_size") / 1e9).alias("quantity"))
            .select(F.lit("data_out").alias("class"), "source", F.lit(None).cast("string").alias("bucket"), "quantity",
                    (F.col("quantity") * data_out).alias("cost")))
    return requests.unionByName(read)
