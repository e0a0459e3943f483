"""The corpus pipeline from raw documents to packed sequences."""

import corpus_pipeline


def test_all_stages(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    given = {r.doc_id for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    kept = {r.doc_id for r in packed}
    assert kept < given and len(kept) > len(given) / 3
    sizes = {}
    for r in packed:
        sizes[r.sequence_id] = sizes.get(r.sequence_id, 0) + r.length
    assert max(sizes.values()) <= 2048 and len({(r.doc_id, r.piece) for r in packed}) == len(packed)
