"""Arrival-order operators against a plain reading-by-reading simulation,
on random small inputs and many bucket counts."""

from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.operators import joins as J
from sluice.operators import lateness as L
from sluice.operators import sessions as S
from tests.rows import readings, ticks


def _simulate(rows, size=10, delay=3, grace=2, after=5):
    """Feed readings one at a time in seq order, as a stream processor would."""
    seen, order = set(), []
    for r in sorted(rows, key=lambda r: r[0]):
        if r[0] not in seen:
            seen.add(r[0])
            order.append(r)
    top = None
    audit, late, windows, revs = {}, set(), {}, []
    timers, fired = {}, {}
    for seq, sid, ts, vc in order:
        cutoff = None if top is None else top * 1000 - delay * 1000 - 1
        audit[seq] = (cutoff, cutoff is not None and ts * 1000 <= cutoff)
        mark = None if top is None else top - delay
        start = ts - ts % size
        end = start + size
        w = windows.setdefault((sid, start), {"rows": [], "fired": False})
        if mark is None or mark < end:
            w["rows"].append(seq)
        elif mark < end + grace:
            w["rows"].append(seq)
            if w["fired"]:
                revs.append((sid, start, sorted(w["rows"])))
            else:
                w["fired"] = True
                revs.append((sid, start, sorted(w["rows"])))
        else:
            late.add(seq)
        timers.setdefault((sid, ts + after), seq)
        top = ts if top is None else max(top, ts)
        for (wid, wstart), win in windows.items():
            if not win["fired"] and win["rows"] and top - delay >= wstart + size:
                win["fired"] = True
                revs.append((wid, wstart, sorted(win["rows"])))
        for key, setter in timers.items():
            if key not in fired and top * 1000 - delay * 1000 - 1 >= key[1] * 1000:
                fired[key] = seq
    for (wid, wstart), win in windows.items():
        if not win["fired"] and win["rows"]:
            revs.append((wid, wstart, sorted(win["rows"])))
    return audit, late, sorted(revs), fired


reading = st.tuples(st.integers(1, 40), st.sampled_from(["s1", "s2"]), st.integers(1, 60), st.integers(0, 9))


@settings(max_examples=10, deadline=None)
@given(st.lists(reading, min_size=1, max_size=30), st.integers(1, 9))
def test_watermark_operators_match_simulation(spark, rows, n_buckets):
    by_seq = {}
    for r in rows:
        by_seq.setdefault(r[0], r)
    rows = list(by_seq.values()) + [by_seq[r[0]] for r in rows[:3]]
    audit, late, revs, fired = _simulate(rows)
    df = readings(spark, rows)
    got = {r.seq: (r.cutoff_ms, r.is_late) for r in L.lateness_audit(df, 3, n_buckets).collect()}
    assert got == audit
    assert {r.seq for r in L.late_rows(df, 10, 3, 2, n_buckets).collect()} == late
    got_revs = sorted((r.id, int(r.window_start.timestamp()), list(r.seqs))
                      for r in L.window_revisions(df, 10, 3, 2, n_buckets).collect())
    assert got_revs == revs
    got_fired = {(r.id, int(r.deadline.timestamp())): r.fired_after_seq
                 for r in L.event_deadlines(df, 5, 3, n_buckets).collect()}
    assert got_fired == fired


arrival = st.tuples(st.integers(0, 30), st.integers(0, 3))


@settings(max_examples=10, deadline=None)
@given(st.lists(arrival, min_size=1, max_size=25), st.integers(1, 6))
def test_sessions_match_simulation(spark, points, n_buckets):
    rows = [(i + 1, "s1", 0, gap, t) for i, (t, gap) in enumerate(points)]
    spans = sorted((t, t + gap) for t, gap in points if gap > 0)
    expected, cur = [], None
    for s, e in spans:
        if cur and s <= cur[1]:
            cur = [cur[0], max(cur[1], e), cur[2] + 1]
        else:
            if cur:
                expected.append(tuple(cur))
            cur = [s, e, 1]
    if cur:
        expected.append(tuple(cur))
    got = sorted((r.session_start.second + 60 * r.session_start.minute, r.session_end.second + 60 * r.session_end.minute,
                  r.n) for r in S.dynamic_session_report(readings(spark, rows), n_buckets=n_buckets).collect())
    assert got == expected


side = st.tuples(st.sampled_from([0, 1]), st.sampled_from(["a", "b"]), st.integers(1, 30))


@settings(max_examples=10, deadline=None)
@given(st.lists(side, min_size=1, max_size=25), st.integers(1, 6))
def test_interval_join_with_late_matches_simulation(spark, arrivals, n_buckets):
    lmax = rmax = None
    on_time, late = {0: [], 1: []}, set()
    for i, (s, key, ts) in enumerate(arrivals):
        both = lmax is not None and rmax is not None
        if both and ts < min(lmax - 2, rmax - 3):
            late.add(("left_late" if s == 0 else "right_late", i))
        else:
            on_time[s].append((i, key, ts))
        if s == 0:
            lmax = ts if lmax is None else max(lmax, ts)
        else:
            rmax = ts if rmax is None else max(rmax, ts)
    pairs = {("pair", li, ri) for li, lk, lt in on_time[0] for ri, rk, rt in on_time[1]
             if lk == rk and lt - 2 <= rt <= lt + 2}
    left = [(i, k, t, i) for i, (s, k, t) in enumerate(arrivals) if s == 0]
    right = [(i, k, t, 0, i) for i, (s, k, t) in enumerate(arrivals) if s == 1]
    if not left or not right:
        return
    ldf, rdf = ticks(spark, left, right)
    got = set()
    for r in J.interval_join_with_late(J.with_joint_lateness(ldf, rdf, n_buckets=n_buckets)).collect():
        if r.kind == "pair":
            got.add(("pair", r.left_seq, r.right_seq))
        else:
            got.add((r.kind, r.left_seq if r.kind == "left_late" else r.right_seq))
    assert got == pairs | late
