"""The whole pipeline over the smallest tables."""

import corpus_pipeline


def test_every_stage_takes_effect(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    given = spark.read.parquet(f"{root}/documents.parquet")
    out = corpus_pipeline.run(spark, root)
    rows = out.collect()
    assert set(given.columns) < set(out.columns)
    texts = {r.doc_id: r.text for r in given.collect()}
    assert all(texts[r.doc_id] == r.text for r in rows)
    counts = {}
    for r in rows:
        counts[r.doc_id] = counts.get(r.doc_id, 0) + 1
    assert 300 < len(counts) < len(texts) and max(counts.values()) <= 3
    items = [r.text for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    shards = [[r for r in rows if r.shard == s] for s in range(8)]
    whole = sum(r.size for r in rows)
    for source in {r.source for r in rows}:
        share = sum(r.size for r in rows if r.source == source) / whole
        if share > 0.1:
            assert all(abs(sum(r.size for r in shard if r.source == source) / sum(r.size for r in shard) - share) < 0.5 * share for shard in shards)
    assert not any(i in texts[d] for i in items for d in counts)
