"""Laws that hold for any input: changelog replay, independence from file layout, random small cases.

The generated payments and clicks are made up for the tests.
"""

from collections import Counter, defaultdict

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tables_util import write_tables
from test_bruteforce import reconcile_replay
from eventide.operators.periodic import periodic_report
from eventide.plans import joined, running


def test_changelog_replays_to_final_table(spark, data_root):
    folder = f"{data_root}/odd"
    table = {}
    for r in running.user_top_n_changelog(spark, folder).orderBy("change_no").collect():
        if r.op == "-U":
            assert table[r.rank] == (r.user, r.cnt)
            del table[r.rank]
        else:
            assert r.rank not in table
            table[r.rank] = (r.user, r.cnt)
    counts = Counter(r.user for r in spark.read.parquet(f"{folder}/click_events.parquet").collect()
                     if r.user is not None)
    best = sorted(counts.items(), key=lambda e: (-e[1], e[0]))[:2]
    assert [table[1], table[2]] == best

    final = defaultdict(int)
    for r in running.user_click_count_changelog(spark, folder).collect():
        final[r.user] += r.cnt if r.op in ("+I", "+U") else -r.cnt
    assert dict(final) == dict(counts)


def test_results_ignore_file_layout(spark, data_root, tmp_path):
    src = f"{data_root}/odd/click_events.parquet"
    pdf = pd.read_parquet(src).sample(frac=1.0, random_state=7)
    layout = tmp_path / "click_events.parquet"
    layout.mkdir()
    for i, part in enumerate(range(0, len(pdf), len(pdf) // 5 + 1)):
        pdf.iloc[part:part + len(pdf) // 5 + 1].to_parquet(layout / f"part-{i}.parquet", index=False)
    for fn in (running.rolling_sum, running.most_active_user, running.periodic_user_pv,
               running.user_top_n_changelog):
        a = fn(spark, f"{data_root}/odd")
        b = fn(spark, str(tmp_path))
        assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect())), fn.__name__


payment = st.tuples(st.sampled_from(["o1", "o2", "o3"]), st.integers(0, 20_000))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payment, max_size=12), st.lists(payment, max_size=12), st.integers(0, 3))
def test_reconcile_random(spark, tmp_path_factory, app_raw, gw_raw, copies):
    app = [(i, o, "app", t) for i, (o, t) in enumerate(app_raw)]
    app += app[:copies]     # redelivered rows keep their seq
    gw = [(i, o, "third-party", "success", t) for i, (o, t) in enumerate(gw_raw)]
    folder = write_tables(spark, str(tmp_path_factory.mktemp("pay")), {"app_payments": app, "gateway_payments": gw})
    got = Counter((r.order_id, r.side, r.seq, r.ts_ms, r.status, r.partner_seq)
                  for r in joined.payment_reconcile(spark, folder).collect())
    exp = reconcile_replay([(s, o, t) for s, o, _, t in app], [(s, o, t) for s, o, _, _, t in gw])
    assert got == exp


def periodic_replay(rows, interval=10_000):
    by_user = defaultdict(list)
    for seq, user, ts in rows:
        by_user[user].append((ts, seq))
    out = Counter()
    for user, evs in by_user.items():
        evs.sort()
        ts = [t for t, _ in evs]
        i = 0
        while i < len(ts):
            due = ts[i] + interval
            j = i
            while j < len(ts) and ts[j] <= due:
                j += 1
            out[(user, due, j)] += 1
            i = j
    return out
