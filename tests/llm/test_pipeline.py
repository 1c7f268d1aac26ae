import corpus_pipeline


def test_every_stage_takes_odd_rows(spark, scratch, odd_documents):
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    for documents in (odd_documents, odd_documents.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, documents, scratch)
            assert found.count() <= 3 * documents.count(), name
            if stage is not corpus_pipeline.encode:
                assert found.columns == documents.columns, name


def test_the_whole_run_keeps_clean_documents(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    encoded = corpus_pipeline.run(spark, tables)
    assert {"doc_id", "n_tokens", "token_ids"} <= set(encoded.columns)
    assert 0.3 * documents.count() < encoded.select("doc_id").distinct().count() < documents.count()


def test_copies_with_four_fifths_in_common_go(spark, scratch):
    words = [f"w{i}" for i in range(104)]  # 100 sequences of five words
    near, far = words[:-10] + [f"x{i}" for i in range(10)], words[:-13] + [f"y{i}" for i in range(13)]  # 90 and 87 of them stay
    documents = spark.createDataFrame(enumerate(map(" ".join, (words, near, far))), "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, documents, scratch).orderBy("doc_id").collect()] == [0, 2]
