"""Daily summaries of devices against plain Python over the decoded readings."""

import collections

import pytest

from offsetvault.plans import payloads
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_device_days(spark, folder):
    folder = f"{data_root()}/{folder}"
    held = collections.defaultdict(list)
    for r in payloads.decode_values(spark, folder).selectExpr("*", "unix_millis(readingTime) AS ms").collect():
        if r.error is None:
            held[r.deviceId, r.ms // 86_400_000].append(r)
    got = {(r.deviceId, r.n): r for r in payloads.device_days(spark, folder).selectExpr("*", "unix_date(day) AS n").collect()}
    assert got.keys() == held.keys() and max(map(len, held.values())) > 1
    for key, rows in held.items():
        last = max(rows, key=lambda r: (r.ms, r.topic, r.partition, r.offset))
        day = got[key]
        assert (day.readings, day.last_status, day.last_firmware) == (len(rows), last.status, last.firmware)
        assert day.max_temp_c == max((r.tempC for r in rows if r.tempC is not None), default=None)
        power = [r.powerKw for r in rows if r.powerKw is not None]
        assert day.mean_power_kw == pytest.approx(sum(power) / len(power))
