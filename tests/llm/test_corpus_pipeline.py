"""The stages of the corpus pipeline take effect and keep clean documents."""

import corpus_pipeline


def test_stages_narrow_the_corpus(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    sizes, columns = [docs.count()], docs.columns
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = {r.doc_id: r for r in docs.collect()}
        docs = corpus_pipeline.written(stage(spark, docs, sf01), f"test-{k}")
        if k == len(corpus_pipeline.STAGES) - 1:
            assert {r.doc_id for r in docs.collect()} == set(before)
            break
        assert docs.columns == columns, name
        sizes.append(docs.count())
        if name == "repeated passages":
            after = {r.doc_id: r.text for r in docs.collect()}
            assert sum(len(t) for t in after.values()) < sum(len(r.text) for r in before.values())
            assert sum(t == before[i].text for i, t in after.items()) > 0.5 * len(before)
        else:
            assert 0 < sizes[-1] < sizes[-2], (name, sizes)
        if name == "toxicity":
            gone = [labels[i] for i in set(before) - {r.doc_id for r in docs.collect()} if i in labels]
            assert sum(gone) >= 0.9 * len(gone)
    assert sizes[-1] > 0.5 * sizes[0]
