"""The filtering stages of the corpus pipeline on small tables with odd rows."""

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component_id string"


def test_near_duplicates_leave_one_document_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(3, text), (5, text), (7, text + " more"), (8, "something else"), (9, None), (10, None), (11, ""), (12, "")]
    docs = spark.createDataFrame([(i, t, "en", "a", 0, "x") for i, t in rows], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 8, 9, 10, 11, 12]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_secrets_are_masked_and_all_documents_kept(spark):
    # The credential is made up for the test.
    rows = [(1, "token=abcdefghijklmnop end"), (2, "nothing here"), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, t, None, None, 99, None) for i, t in rows], DOCS)
    out = corpus_pipeline.mask_secrets(spark, docs, "").orderBy("doc_id")
    assert out.columns == docs.columns
    assert [(r.text, r.n_chars) for r in out.collect()] == [("[secret] end", 12), ("nothing here", 12), (None, None), ("", 0)]
    assert corpus_pipeline.mask_secrets(spark, docs.limit(0), "").count() == 0
