"""Reporting jobs over run journals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offsetvault.operators import reporting as RP
from offsetvault.session import fresh_dir
from offsetvault.sources.tables import Tables


def gate_history(spark: SparkSession, folder: str) -> DataFrame:
    return RP.gate_history(Tables(spark, folder).run_journal)


def run_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Verdict per run; writes the latest result per gate and the last timing per phase."""
    j = Tables(spark, folder).run_journal
    out = out_dir or fresh_dir(spark, "report")
    RP.gate_history(j).write.mode("errorifexists").parquet(f"{out}/gates")
    RP.phase_timings(j).write.mode("errorifexists").parquet(f"{out}/timings")
    history = spark.read.parquet(f"{out}/gates")
    return RP.run_report(j, history)


def phase_timings(spark: SparkSession, folder: str) -> DataFrame:
    return RP.phase_timings(Tables(spark, folder).run_journal)


def resource_peaks(spark: SparkSession, folder: str) -> DataFrame:
    return RP.resource_peaks(Tables(spark, folder).run_journal)


def request_delta(spark: SparkSession, folder: str) -> DataFrame:
    return RP.request_delta(Tables(spark, folder).run_journal)


def archiving_charges(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return RP.archiving_charges(RP.request_delta(t.run_journal), t.archive_segments)


JOURNAL = 'SELECT DISTINCT * FROM run_journal'

GATE_RESULTS_SQL = f'''
WITH l AS (SELECT run_id, line_no, regexp_replace(regexp_replace(line, '\\x1b\\[[0-9;]*m', '', 'g'), '\\s+$', '') AS t FROM ({JOURNAL}) WHERE stream = 'gates'),
p AS (SELECT *, last(CASE WHEN regexp_matches(t, '^== (.*) ==$') THEN regexp_extract(t, '^== (.*) ==$', 1) END IGNORE NULLS)
  OVER (PARTITION BY run_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phase FROM l),
g AS (SELECT run_id, line_no, phase, regexp_extract(t, '^GATE (.+?): (PASS|FAIL)(?: - (.*))?$', 1) AS gate,
  regexp_extract(t, '^GATE (.+?): (PASS|FAIL)(?: - (.*))?$', 2) = 'PASS' AS passed,
  regexp_extract(t, '^GATE (.+?): (PASS|FAIL)(?: - (.*))?$', 3) AS detail
  FROM p WHERE regexp_matches(t, '^GATE (.+?): (PASS|FAIL)(?: - (.*))?$'))
SELECT run_id, phase, gate, arg_max(passed, line_no) AS passed, arg_max(detail, line_no) AS detail FROM g GROUP BY ALL'''

RUN_VERDICTS_SQL = f'''
WITH h AS ({GATE_RESULTS_SQL}),
g AS (SELECT run_id, count(*) AS gates, count(*) FILTER (WHERE NOT passed) AS failed FROM h
  WHERE phase IS NULL OR phase <> '95-negative-tests' GROUP BY ALL),
f AS (SELECT run_id, count(DISTINCT t) AS findings FROM (
  SELECT run_id, regexp_replace(regexp_replace(line, '\\x1b\\[[0-9;]*m', '', 'g'), '\\s+$', '') AS t FROM ({JOURNAL}) WHERE stream = 'gates')
  WHERE starts_with(t, 'FINDING ') GROUP BY ALL)
SELECT r.run_id, coalesce(gates, 0) AS gates, coalesce(failed, 0) AS failed, coalesce(findings, 0) AS findings,
  coalesce(gates, 0) > 0 AND coalesce(failed, 0) = 0 AS passed
FROM (SELECT DISTINCT run_id FROM run_journal) r LEFT JOIN g USING (run_id) LEFT JOIN f USING (run_id)'''

LAST_PHASE_TIMINGS_SQL = f'''
WITH t AS (SELECT run_id, line_no, regexp_extract(line, '^([^\\t]+)\\t(-?[0-9]+)\\t([^\\t]+)$', 1) AS phase,
  CAST(regexp_extract(line, '^([^\\t]+)\\t(-?[0-9]+)\\t([^\\t]+)$', 2) AS BIGINT) AS seconds,
  regexp_extract(line, '^([^\\t]+)\\t(-?[0-9]+)\\t([^\\t]+)$', 3) AS status
  FROM ({JOURNAL}) WHERE stream = 'timings' AND regexp_matches(line, '^([^\\t]+)\\t(-?[0-9]+)\\t([^\\t]+)$'))
SELECT run_id, phase, arg_max(seconds, line_no) AS seconds, arg_max(status, line_no) AS status FROM t GROUP BY ALL'''

REQUEST_DELTAS_SQL = f'''
WITH r AS (SELECT run_id, json_extract_string(line, '$.phase') AS phase, json_extract_string(line, '$.bucket') AS bucket,
  CAST(json_extract(line, '$.counters') AS MAP(VARCHAR, BIGINT)) AS c FROM ({JOURNAL}) WHERE stream = 'requests'),
e AS (SELECT run_id, phase, bucket, lower(unnest(map_keys(c))) AS api, unnest(map_values(c)) AS n FROM r),
s AS (SELECT run_id, bucket, api, coalesce(sum(n) FILTER (WHERE phase = 'after'), 0) - coalesce(sum(n) FILTER (WHERE phase = 'before'), 0) AS delta
  FROM e GROUP BY ALL)
SELECT run_id, bucket, api, delta::BIGINT AS delta FROM s WHERE delta <> 0'''

ARCHIVING_CHARGES_SQL = f'''
WITH classes(class, api, price) AS (
  SELECT 'write', unnest(['putobject', 'putobjectpart', 'newmultipartupload', 'completemultipartupload', 'copyobject', 'copyobjectpart',
    'putobjectretention', 'putobjecttagging']), 0.05::DOUBLE
  UNION ALL SELECT 'list', unnest(['listobjectsv1', 'listobjectsv2', 'listobjectversions', 'listbuckets', 'listmultipartuploads']), 0.05::DOUBLE
  UNION ALL SELECT 'read', unnest(['getobject', 'headobject', 'getobjectattributes', 'getobjectretention', 'headbucket', 'getbucketlocation']), 0.004::DOUBLE)
SELECT class, run_id AS source, bucket, sum(delta)::DOUBLE AS quantity, sum(delta)::DOUBLE / 10000 * any_value(price) AS cost
FROM ({REQUEST_DELTAS_SQL}) JOIN classes USING (api) GROUP BY ALL
UNION ALL SELECT 'data_out', backup_id, NULL, sum(uncompressed_size)::DOUBLE / 1e9, sum(uncompressed_size)::DOUBLE / 1e9 * 0.05
FROM (SELECT DISTINCT * FROM archive_segments) GROUP BY backup_id'''
