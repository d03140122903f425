import corpus_pipeline
from matchfold.sources.feeds import read_table


def test_stages_keep_columns_and_only_drop_documents(spark, small_root, tmp_path):
    docs = read_table(spark, small_root, "documents")
    docs = docs.unionByName(spark.createDataFrame([(-1, "12 34", None, None, 5)], docs.schema))  # no language, made up for the test
    columns, kept = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small_root).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns and docs.count() == len(left) and left < kept
        else:
            assert left == kept
        kept = left
    assert len(kept) > 700


def test_empty_table(spark, small_root):
    docs = read_table(spark, small_root, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_root).count() == 0
