import os

import pytest

from offsetvault.plans import reporting as RP
from tests.conftest import assert_same

CASES = [
    (RP.gate_history, RP.GATE_RESULTS_SQL),
    (RP.run_report, RP.RUN_VERDICTS_SQL),
    (RP.phase_timings, RP.LAST_PHASE_TIMINGS_SQL),
    (RP.request_delta, RP.REQUEST_DELTAS_SQL),
    (RP.archiving_charges, RP.ARCHIVING_CHARGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reporting_jobs_match_oracle(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), folder, sql)


def test_resource_peaks_on_made_up_samples(spark):
    # Made-up container samples: units of both kinds, a '--' CPU reading, a truncated line,
    # and equal peaks where the later line must win.
    lines = [
        '{"Name": "a", "CPUPerc": "12.5%", "MemUsage": "1.5GiB / 62.5GiB"}',
        '{"Name": "a", "CPUPerc": "--", "MemUsage": "1536MiB / 62.5GiB"}',
        '{"Name": "a", "CPUPerc": "3%", "MemUsage": "800MB / 62.5GiB"}',
        '{"Name": "b", "CPUPerc": "1%", "MemUs',
        '{"Name": "b", "CPUPerc": "7.25%", "MemUsage": "2kB / 1GiB"}',
        'not json',
    ]
    rows = [("r", "stats", i, line) for i, line in enumerate(lines)]
    j = spark.createDataFrame(rows, "run_id string, stream string, line_no int, line string")
    from offsetvault.operators.reporting import resource_peaks

    got = {r["name"]: r for r in resource_peaks(j).collect()}
    assert got["a"]["peak_cpu"] == 12.5
    assert got["a"]["peak_mem_bytes"] == 1.5 * 1024 ** 3
    assert got["a"]["peak_mem_text"] == "1536MiB / 62.5GiB"
    assert got["b"]["peak_cpu"] == 7.25 and got["b"]["peak_mem_bytes"] == 2000.0


def test_journal_lines_that_are_easy_to_misread(spark):
    """Made-up lines: a detail that quotes a gate, a trailing tab, a number too long, text after JSON."""
    from offsetvault.operators import reporting

    lines = [("gates", "GATE a: FAIL - expected b: PASS"), ("gates", "GATE c: PASS\t"), ("gates", "GATE d: PASSED"), ("timings", "x\t99999999999999999999\tok"),
             ("timings", "y\t5\tok"), ("stats", '{"Name":"n","CPUPerc":"5%"} junk'), ("stats", '{"Name":"m","CPUPerc":"7%"}')]
    journal = spark.createDataFrame([("r", s, i, line) for i, (s, line) in enumerate(lines)], "run_id string, stream string, line_no int, line string")
    assert {(r.gate, r.passed, r.detail) for r in reporting.gate_history(journal).collect()} == {("a", False, "expected b: PASS"), ("c", True, "")}
    assert [(r.phase, r.seconds) for r in reporting.phase_timings(journal).collect()] == [("y", 5)]
    assert [(r.name, r.peak_cpu) for r in reporting.resource_peaks(journal).collect()] == [("m", 7.0)]
