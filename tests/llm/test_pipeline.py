import corpus_pipeline
from tests.llm.samples import documents, odd_documents, with_clashing_columns
from tradelens.sources.sinks import write_and_reload

PROSE = "the harbour master counts every ship that sails past the old lighthouse before the evening tide comes in"


def test_every_stage_takes_odd_rows_and_keeps_their_columns(spark, small_dir):
    mail = "write to harbour.master@port.example.org about berth nine at the northern quay before noon on monday please"
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").first()["text"]
    docs = with_clashing_columns(odd_documents(spark).union(
        documents(spark, [PROSE, PROSE, PROSE + " again", mail, f"before {item} after", "1234 5678"], 100)))
    columns = docs.columns
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = write_and_reload(spark, stage(spark, docs, small_dir), "test-stage")
        seen[name] = {row["doc_id"] for row in docs.collect()}
        if name != "packing":
            assert docs.columns == columns
        if name == "private data":
            texts = {row["doc_id"]: row["text"] for row in docs.collect()}
    assert {100, 101, 102, 103, 104} <= seen["language"] and 105 not in seen["language"]
    assert {101, 102}.isdisjoint(seen["near duplicates"]) and {100, 103, 104} <= seen["near duplicates"]
    assert seen["near duplicates"] - seen["benchmark items"] == {104}
    assert texts[100] == PROSE and "<email>" in texts[103] and "@" not in texts[103]
    assert seen["packing"] == seen["private data"] == seen["benchmark items"]


def test_stages_take_an_empty_table(spark, small_dir):
    docs = documents(spark, [PROSE]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = write_and_reload(spark, stage(spark, docs, small_dir), "test-stage")
        assert docs.count() == 0
