"""Small inputs built by the tests."""

import datetime as dt

from sluice.sources.tables import LEFT_TICKS, READINGS, RIGHT_TICKS

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def readings(spark, rows):
    """rows of (seq, id, ts, vc[, ingest_seconds[, source]])."""
    full = []
    for r in rows:
        seq, id_, ts, vc = r[:4]
        ingest = T0 + dt.timedelta(seconds=r[4] if len(r) > 4 else seq)
        source = r[5] if len(r) > 5 else "feed-01"
        full.append((seq, id_, ts, vc, ingest, source))
    return spark.createDataFrame(full, READINGS)


def ticks(spark, left, right):
    """left rows (seq, key, ts[, ingest]); right rows (seq, key, ts, val[, ingest])."""
    lrows = [(s, k, t, s, f"a{s}", T0 + dt.timedelta(seconds=r[3] if len(r) > 3 else s))
             for r in left for s, k, t in [r[:3]]]
    rrows = [(s, k, t, s, f"b{s}", v, T0 + dt.timedelta(seconds=r[4] if len(r) > 4 else s))
             for r in right for s, k, t, v in [r[:4]]]
    return spark.createDataFrame(lrows, LEFT_TICKS), spark.createDataFrame(rrows, RIGHT_TICKS)
