"""Lists as they held at the time of a fetch, against a plain walk through the changes."""

import itertools
import random

from tastemap.llm.url_lists import intervals, judged_captures

CHANGES = "list string, entry string, listed boolean, changed_at int"
CAPTURES = "page_id long, url string, fetched_at int, entry string"


def test_intervals(spark):
    rows = [("a", "X.org/", True, 1), ("a", "x.org", True, 3), ("a", "x.org", False, 5), ("a", "x.org", False, 6), ("a", "x.org", True, 9),
            ("b", "y.org", False, 2), ("b", "z.org", True, 4), ("b", "z.org", False, 4), ("b", None, True, 4), ("b", "w.org", None, 4)]
    found = intervals(spark.createDataFrame(rows, CHANGES)).collect()
    assert len(found) == 2 and {tuple(r) for r in found} == {("a", "x.org", 1, 5), ("a", "x.org", 9, None)}


def test_matches_plain_walk(spark):
    rng = random.Random(4)
    entries = ["x.org", "a.x.org", "x.org/p", "x.org/p/q", "org", "y.net/p"]
    changes = [(rng.choice("kl"), rng.choice(entries), rng.random() < 0.6, t) for t in range(60)]
    urls = {"https://x.org/p/q?x=1": ["org", "x.org", "x.org/p", "x.org/p/q"], "http://A.x.org:80/P/": ["org", "x.org", "a.x.org"],
            "http://u:p@y.net/pq#p": [], "ftp://y.net/p": ["y.net/p"], "no url": [], "": [], None: [], "http://notx.org": ["org"]}
    captures = [(k, url, t, "kept apart") for k, (url, t) in enumerate(itertools.product(urls, [0, 7, 20, 33, 59, 100, None]))]
    found = {r.page_id: r for r in judged_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(changes, CHANGES)).collect()}
    assert len(found) == len(captures)
    for k, url, time, _ in captures:
        state = {}
        for name, entry, listed, at in changes:
            if time is not None and at <= time:
                state[name, entry] = listed
        held = [(name, entry) for (name, entry), listed in state.items() if listed and entry in urls[url]]
        assert found[k].lists == sorted({name for name, _ in held}) and found[k].blocked == bool(held)
        assert found[k].entry == max((entry for _, entry in held), key=len, default=None)


def test_empty_tables(spark):
    captures, changes = spark.createDataFrame([(1, "http://x.org", 5, "")], CAPTURES), spark.createDataFrame([("a", "x.org", True, 1)], CHANGES)
    assert judged_captures(captures.limit(0), changes).count() == 0
    assert not judged_captures(captures, changes.limit(0)).first().blocked


def test_a_very_long_path(spark):
    captures = spark.createDataFrame([(1, "http://x.org/p/q" + "/r" * 50_000, 5, "")], CAPTURES)
    changes = spark.createDataFrame([("a", "x.org/p/q", True, 1), ("b", "x.org/q", True, 1)], CHANGES)
    found = judged_captures(captures, changes).first()
    assert (found.lists, found.entry) == (["a"], "x.org/p/q")
