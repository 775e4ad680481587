"""Jobs over user journeys, on small tables worked out by hand.  All rows are made up for the tests."""

from tables_util import write_tables

from eventide.plans import customers, journeys

MINUTE = 60_000


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns or df.columns) for r in df.collect())


def clicks(items):
    """(seq, user, url, ts_ms) -> click_events rows."""
    return [(seq, user, url, ts, ts) for seq, user, url, ts in items]


def test_search_terms(spark, tmp_path):
    found = clicks([
        (1, "ann", "./search?q=Caf%C3%A9+noir&page=2", 0), (2, "ann", "./prod?id=7", MINUTE),
        (3, "bob", "./search?q=cafe%CC%81%20NOIR", 0), (4, "bob", "./home", 1), (5, "bob", "./prod?id=7", 2),
        (6, "cleo", "./search?q=100%", 0), (6, "cleo", "./search?q=100%", 0), (7, "cleo", "./prod?id=1", 5 * MINUTE + 1),
        (8, "cleo", "./search?q=", 9 * MINUTE), (9, "cleo", "./search?q=%ff", 9 * MINUTE), (10, None, "./search?q=x", 0)])
    folder = write_tables(spark, str(tmp_path), {"click_events": found})
    assert rows(journeys.search_term_report(spark, folder), "term", "searches", "users", "successes", "success_share") == [
        ("", 1, 1, 0, 0.0), ("%ff", 1, 1, 0, 0.0), ("100%", 1, 1, 0, 0.0), ("café noir", 2, 2, 1, 0.5)]


def test_page_flow_counts_redelivered_clicks_once(spark, tmp_path):
    found = clicks([(1, "ann", "./home", 0), (2, "ann", "./prod?id=1", 5 * MINUTE), (2, "ann", "./prod?id=1", 5 * MINUTE),
                    (3, "ann", "./home?x", 10 * MINUTE + 1), (4, "bob", "./home", 0), (5, "bob", "./home", 0), (6, "bob", None, 1)])
    folder = write_tables(spark, str(tmp_path), {"click_events": found})
    assert rows(journeys.page_flow(spark, folder)) == [("./home", "./home", 1, 0.5), ("./home", "./prod", 1, 0.5)]


def test_funnel_needs_the_steps_in_order(spark, tmp_path):
    found = clicks([(1, "ann", "./prod?id=1", 10), (2, "ann", "./cart", 10), (3, "ann", "./checkout", 20),
                    (4, "bob", "./cart", 5), (5, "bob", "./prod?id=1", 10), (6, "cleo", "./home", 1)])
    # the order that ann pays was created before the checkout
    orders = [(1, "ann", "o1", "create", 15), (2, "ann", "o2", "create", 30), (3, "ann", "o1", "pay", 40)]
    folder = write_tables(spark, str(tmp_path), {"click_events": found, "order_events": orders})
    assert rows(journeys.purchase_funnel(spark, folder)) == [(0, 2, 1, 1, 1, 0)]


def test_audit_writes_the_orders_that_disagree(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {
        "order_events": [(1, "ann", "o1", "create", 1), (2, "ann", "o1", "pay", 2), (3, "bob", "o2", "create", 3)],
        "app_payments": [(1, "o1", "app", 2), (1, "o1", "app", 2), (2, "o3", "web", 9)],
        "gateway_payments": [(1, "o1", "third-party", "success", 2), (2, "o2", "third-party", "fail", 4)]})
    mismatches = str(tmp_path / "mismatches")
    assert rows(customers.order_payment_audit(spark, folder, mismatches)) == [
        ("o1", 1, 2, 1, 1, True), ("o2", 3, None, 0, 0, True), ("o3", None, None, 1, 0, False)]
    assert rows(spark.read.parquet(mismatches), "order_id") == [("o3",)]


def test_order_belongs_to_the_last_login(spark, tmp_path):
    def fails(seqs):
        return [(seq, "ann", None, "fail", seq) for seq in seqs]

    logins = fails([1, 2]) + fails([2, 3]) + [(4, "ann", "10.0.0.1", "success", 4)] + fails([20, 21, 22]) + [(23, "ann", None, "logout", 23)]
    orders = [(1, "ann", "o1", "create", 4), (2, "ann", "o2", "create", 22), (3, "ann", "o2", "pay", 30), (4, "ann", "o3", "create", 24)]
    folder = write_tables(spark, str(tmp_path), {"login_events": logins, "order_events": orders})
    assert rows(customers.suspicious_login_orders(spark, folder)) == [
        ("o1", "ann", 4, 4, "10.0.0.1", 3, False), ("o2", "ann", 22, 4, "10.0.0.1", 3, True)]
