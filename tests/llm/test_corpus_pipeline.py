"""Stages from documents to sequences over small made-up rows."""

import corpus_pipeline


def test_repeated_rows_and_rows_without_an_id(spark):
    texts = [" ".join(f"t{i}-{k}" for k in range(60)) for i in range(6)]
    rows = [(0, texts[0]), (0, texts[0]), (1, texts[1]), (2, texts[1]), (3, texts[2]), (3, texts[3]),
            (None, texts[0]), (None, texts[4]), (None, texts[4]), (None, texts[5])]
    table = spark.createDataFrame([(*row, "s") for row in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, table, "")
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=lambda r: r[1])
    assert found == [(0, texts[0]), (1, texts[1]), (3, texts[2]), (3, texts[3]), (None, texts[4]), (None, texts[5])]
    mixed = corpus_pipeline.mix_by_source(spark, kept, "")
    assert {(r.doc_id, r.text) for r in mixed.collect()} == set(found)


def test_all_documents_stay_without_labels(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good_documents(spark, documents, str(tmp_path)).count() == documents.count()


def test_further_columns_and_text_ids_come_through_unchanged(spark, tmp_path):
    texts = [" ".join(f"t{i}-{k}" for k in range(60)) for i in range(5)]
    rows = [(f"doc-{i}", t, "s", f"key {i}", [i], i / 7, f"{i} words", i) for i, t in enumerate(texts + texts[:2])]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string, key string, repeats array<int>, score double, "
                                       "n_words string, carried_1 int")
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(i, "good words here. " * 9 if i % 2 else "@@ 77 ## " * 9) for i in range(40)],
                          "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    given = {tuple(map(str, row)) for row in rows}
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        if stage is not corpus_pipeline.keep_good_documents:
            docs = kept
            found = [tuple(map(str, row)) for row in kept.collect()]
            assert set(found) <= given and {row[1] for row in found} == set(texts)
