"""Jobs without a reference SQL statement, checked against plain Python replays of their rules."""

import json
from collections import Counter, defaultdict

import duckdb
import pytest

from eventide.plans import io, joined, logins, running, windowed


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def rows(folder, table, cols, order="seq"):
    return duckdb.sql(f"SELECT {cols} FROM '{folder}/{table}.parquet' ORDER BY {order}").fetchall()


def java_hash(s):
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def java_split(s, sep):
    parts = s.split(sep)
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_login_fail_times(spark, folder):
    per_user = defaultdict(list)
    for r in rows(folder, "login_events", "user_id, seq, ts_ms, ip_address, event_type", "user_id, ts_ms, seq"):
        per_user[r[0]].append(r)
    exp = Counter()
    for u, evs in per_user.items():
        for i in range(2, len(evs)):
            trio = evs[i - 2:i + 1]
            if all(e[4] == "fail" for e in trio):
                exp[(u, tuple(e[2] for e in trio), tuple(e[3] for e in trio))] += 1
    got = Counter((r.user_id, tuple(r.ts_list), tuple(r.ip_list))
                  for r in logins.login_fail_detect_times(spark, folder).collect())
    assert got == exp


def reconcile_replay(app, gw, within=5000):
    """Direct replay of the reconciliation rules, one order at a time."""
    by_order = defaultdict(list)
    for seq, oid, ts in app:
        by_order[oid].append((ts, seq, 0, "app"))
    for seq, oid, ts in gw:
        by_order[oid].append((ts, seq, 1, "gateway"))
    out = Counter()
    for oid, evs in by_order.items():
        evs.sort()
        pending = {}
        for ts, seq, _, side in evs:
            for s in list(pending):
                if pending[s][0] < ts - within:
                    p = pending.pop(s)
                    out[(oid, s, p[1], p[0], f"{s}_only", None)] += 1
            other = "gateway" if side == "app" else "app"
            if other in pending:
                p = pending.pop(other)
                out[(oid, other, p[1], p[0], "matched", seq)] += 1
                out[(oid, side, seq, ts, "matched", p[1])] += 1
            else:
                if side in pending:
                    p = pending.pop(side)
                    out[(oid, side, p[1], p[0], "superseded", None)] += 1
                pending[side] = (ts, seq)
        for s, p in pending.items():
            out[(oid, s, p[1], p[0], f"{s}_only", None)] += 1
    return out


def test_payment_reconcile(spark, folder):
    app = rows(folder, "app_payments", "seq, order_id, ts_ms")
    gw = rows(folder, "gateway_payments", "seq, order_id, ts_ms")
    got = Counter((r.order_id, r.side, r.seq, r.ts_ms, r.status, r.partner_seq)
                  for r in joined.payment_reconcile(spark, folder).collect())
    assert got == reconcile_replay(app, gw)


def test_most_active_user(spark, folder):
    counts, leader, exp = Counter(), None, Counter()
    for seq, user in rows(folder, "click_events", "seq, user"):
        if user is None:
            continue
        counts[user] += 1
        if leader is None or not leader[1] > counts[user]:
            leader = (user, counts[user])
        exp[(seq,) + leader] += 1
    got = Counter((r.seq, r.leader_user, r.leader_cnt) for r in running.most_active_user(spark, folder).collect())
    assert got == exp


def test_top_two_changelog(spark, folder):
    counts, state, exp = Counter(), [], []
    for seq, user in rows(folder, "click_events", "seq, user"):
        if user is None:
            continue
        counts[user] += 1
        new = sorted([e for e in state if e[0] != user] + [(user, counts[user])], key=lambda e: (-e[1], e[0]))[:2]
        for r in range(2):
            old_e = state[r] if r < len(state) else None
            new_e = new[r] if r < len(new) else None
            if new_e is None or old_e == new_e:
                continue
            if old_e is None:
                exp.append(("+I", r + 1) + new_e)
            else:
                exp += [("-U", r + 1) + old_e, ("+U", r + 1) + new_e]
        state = new
    got = [(r.op, r.rank, r.user, r.cnt) for r in running.user_top_n_changelog(spark, folder).orderBy("change_no").collect()]
    assert got == exp


def test_distinct_estimate_bounds(spark, folder):
    exact = dict(duckdb.sql(
        f"SELECT ts_ms - ts_ms % 3600000 AS w, count(DISTINCT user) FROM '{folder}/click_events.parquet' "
        "WHERE user IS NOT NULL GROUP BY 1").fetchall())
    got = {r.window_start_ms: r.uv_estimate for r in windowed.window_uv_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for w, n in exact.items():
        if n < 100:
            assert got[w] == n
        else:
            assert abs(got[w] - n) <= 0.05 * n


def test_search_documents(spark, folder):
    got = Counter()
    for r in io.clicks_to_search_index(spark, folder).collect():
        doc = json.loads(r.doc)
        # compact: no white space outside strings
        assert r.doc == json.dumps(doc, separators=(",", ":"), ensure_ascii=False)
        assert len(doc) == 1
        got[(r.seq,) + next(iter(doc.items()))] += 1
    exp = Counter((s, u, url) for s, u, url in rows(folder, "click_events", "seq, user, url") if u is not None)
    assert got == exp


def test_buffered_sink_chunks(spark, folder):
    got = io.buffered_click_sink(spark, folder).collect()
    cols = ["seq", "user", "url", "ts_ms"]
    assert Counter(tuple(r[c] for c in cols) for r in got) == Counter(rows(folder, "click_events", ", ".join(cols)))
    sizes = Counter(r.chunk_id for r in got)
    assert all(1 <= n <= 10 for n in sizes.values())
    short = Counter(cid.split("-")[0] for cid, n in sizes.items() if n < 10)
    assert all(v <= 1 for v in short.values())
    by_chunk = defaultdict(list)
    for r in got:
        by_chunk[r.chunk_id].append(r.seq)
    writer_chunks = defaultdict(list)
    for cid in sorted(by_chunk):
        writer_chunks[cid.split("-")[0]].append(sorted(by_chunk[cid]))
    for chunks in writer_chunks.values():
        flat = [s for c in chunks for s in c]
        assert flat == sorted(flat)
