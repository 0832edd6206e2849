"""What jobs about one listener make and write."""

from tastemap.plans import inputs
from tastemap.plans.inputs import Inputs


def test_one_listener_is_made_without_the_seeds_of_all_others(spark, sf001, monkeypatch):
    written, write = [], inputs.materialize
    monkeypatch.setattr(inputs, "materialize", lambda rows, name: written.append(name) or write(rows, name))
    inp = Inputs(spark, sf001, reuse=True)
    user_id = inp.busiest_listener()
    found = [inp.seeds_of(user_id), inp.seed_rows_of(user_id), inp.cluster_counts_of(user_id)]
    assert not {"seeds", "seed-rows", "cluster-counts"} & set(written)
    counts = inp.seeds.groupBy("user_id").count().collect()
    assert user_id == min(counts, key=lambda r: (-r["count"], r.user_id)).user_id
    for mine, everyone in zip(found, [inp.seeds, inp.seed_rows, inp.cluster_counts]):
        expected = everyone.where(everyone.user_id == user_id).collect()
        assert sorted(map(str, mine.collect())) == sorted(map(str, expected)) != []


def test_catalog_that_is_written_is_not_written_again(spark, sf001, monkeypatch):
    from tastemap.operators import pool
    monkeypatch.setattr(pool, "materialize", None)
    assert Inputs(spark, sf001, reuse=True).moments.count() > 0
