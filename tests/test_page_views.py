from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rivulet.operators.sessions import sliding_window_counts, sliding_window_value_counts
from rivulet.plans import page_views as pv
from rivulet.plans.reference import reference_sql
from tests.compare import assert_matches_sql, assert_same_rows, rows_of


@pytest.mark.parametrize("name", ["page_view_count_by_key", "page_view_running_count"])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_reference_sql(spark, duck, request, name, which):
    base = request.getfixturevalue(which)
    assert_matches_sql(getattr(pv, name)(spark, base), duck(base), reference_sql(name))


def _kept(base, horizon, need_url):
    rows = pq.read_table(f"{base}/page_views.parquet").to_pylist()
    seen, recs = set(), []
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        recs.append(dict(r, ms=int(r["ts"].timestamp() * 1000 + 0.5)))
    st, kept = None, []
    for r in recs:
        st = r["ms"] if st is None else max(st, r["ms"])
        if r["key"] is None or (need_url and r["url"] is None):
            continue
        if r["ms"] + horizon >= st:
            kept.append(r)
    return kept, st


def brute_sessions(kept, gap):
    by_key = defaultdict(list)
    for r in kept:
        by_key[r["key"]].append(r)
    out = []
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r["ms"], r["seq"]))
        cur = [rs[0]]
        for r in rs[1:]:
            if r["ms"] - cur[-1]["ms"] <= gap:
                cur.append(r)
            else:
                out.append((k, cur))
                cur = [r]
        out.append((k, cur))
    return out


def brute_sliding(kept, d):
    by_key = defaultdict(list)
    for r in kept:
        by_key[r["key"]].append(r)
    out = []
    for k, rs in by_key.items():
        cands = set()
        for r in rs:
            cands.add((r["ms"] - d, r["ms"]))
            cands.add((r["ms"] + 1, r["ms"] + 1 + d))
        for s, e in cands:
            inside = [r for r in rs if s <= r["ms"] <= e]
            if inside:
                out.append((k, s, e, inside))
    return out


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_session_count(spark, request, which):
    base = request.getfixturevalue(which)
    kept, _ = _kept(base, 90_000, False)
    exp = [(k, s[0]["ms"], s[-1]["ms"], len(s)) for k, s in brute_sessions(kept, 60_000)]
    assert_same_rows(rows_of(pv.page_view_session_count(spark, base)), exp)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_session_url_counts_and_close(spark, request, which):
    base = request.getfixturevalue(which)
    kept, final = _kept(base, 120_000, True)
    exp, closed = [], []
    for k, s in brute_sessions(kept, 120_000):
        for url, n in Counter(r["url"] for r in s).items():
            row = (k, s[0]["ms"], s[-1]["ms"], url, n)
            exp.append(row)
            if s[-1]["ms"] + 120_000 < final:
                closed.append(row)
    assert_same_rows(rows_of(pv.page_view_session_url_counts(spark, base)), exp)
    assert_same_rows(rows_of(pv.page_view_sessions_on_close(spark, base)), closed)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_sliding_counts(spark, request, which):
    base = request.getfixturevalue(which)
    kept, _ = _kept(base, 31_000, False)
    exp = [(k, s, e, len(i)) for k, s, e, i in brute_sliding(kept, 30_000)]
    assert_same_rows(rows_of(pv.page_view_sliding_count(spark, base)), exp)
    kept, _ = _kept(base, 30_000, True)
    exp = [(k, s, e, url, n) for k, s, e, i in brute_sliding(kept, 30_000)
           for url, n in Counter(r["url"] for r in i).items()]
    assert_same_rows(rows_of(pv.page_view_sliding_url_counts(spark, base)), exp)


EXAMPLE_WINDOWS = {
    -30000: "A", -20000: "AB", -10000: "AAB", 1: "AB", 10000: "ABC",
    10001: "AC", 20001: "C", 30000: "CD", 40001: "D"}


def test_sliding_windows_example(spark):
    df = spark.createDataFrame([("u", 0, "A"), ("u", 10_000, "B"), ("u", 20_000, "A"),
                                ("u", 40_000, "C"), ("u", 60_000, "D")], "key string, ts_ms long, url string")
    counts = sliding_window_counts(df, ["key"], "ts_ms", 30_000)
    assert {r.window_start: r.view_count for r in counts.collect()} == {
        s: len(v) for s, v in EXAMPLE_WINDOWS.items()}
    per_url = sliding_window_value_counts(df, ["key"], "ts_ms", 30_000, "url")
    got = {}
    for r in per_url.collect():
        got[r.window_start] = got.get(r.window_start, "") + r.url * r.views
    assert {k: "".join(sorted(v)) for k, v in got.items()} == EXAMPLE_WINDOWS


def test_sliding_windows_with_ties_and_dense_key(spark):
    """Many records of one key, equal times and repeated values."""
    rows = [("hot", (i * 7) % 50 * 1000, "abc"[i % 3]) for i in range(300)]
    rows += [("hot", 25_000, "a")] * 5 + [("cold", 0, "z"), ("cold", 31_000, "z")]
    df = spark.createDataFrame(rows, "key string, ts_ms long, url string")
    size = 10_000
    windows = {(k, t - size, t) for k, t, _ in rows} | {(k, t + 1, t + 1 + size) for k, t, _ in rows}
    want_counts, want_urls = [], []
    for k, s, e in windows:
        inside = [u for kk, t, u in rows if kk == k and s <= t <= e]
        if inside:
            want_counts.append((k, s, e, len(inside)))
            want_urls += [(k, s, e, u, n) for u, n in Counter(inside).items()]
    assert_same_rows(rows_of(sliding_window_counts(df, ["key"], "ts_ms", size)), want_counts)
    assert_same_rows(rows_of(sliding_window_value_counts(df, ["key"], "ts_ms", size, "url")),
                     want_urls)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_unique_users_within_error(spark, duck, request, which):
    base = request.getfixturevalue(which)
    exact = dict(((u, d), n) for u, d, n in duck(base).execute(
        "SELECT url, CAST(ts AT TIME ZONE 'UTC' AS DATE), count(DISTINCT user_id) "
        "FROM page_views WHERE url IS NOT NULL GROUP BY 1, 2").fetchall())
    got = {(r.url, r.view_day): r.users_estimate
           for r in pv.page_view_unique_users_approx(spark, base).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n)
