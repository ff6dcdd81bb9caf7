"""Each stage of the pipeline keeps the table's form and acts on its finds."""

import corpus_pipeline


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts, frame = [docs.count()], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        frame = stage(spark, frame, sf0001)
        assert frame.schema.names == docs.schema.names
        frame = frame.checkpoint()
        counts.append(frame.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, frame, sf0001)
    seen = {doc for r in packed.select("doc_ids").collect() for doc in r.doc_ids}
    assert seen == {r.doc_id for r in frame.where("text <> ''").select("doc_id").collect()}
