from corpus_pipeline import keep_one_of_each_group


def test_one_document_of_each_group_stays(spark):
    def words(name, count):
        return " ".join(f"{name}{i}" for i in range(count))
    # Made-up texts: a copy with 30 words appended, texts without an id, and different texts that share one.
    rows = [(7, words("a", 200) + " " + words("b", 30)), (3, words("a", 200)), (None, words("a", 200)), (None, words("c", 50)), (None, words("d", 50)),
            (5, words("e", 50)), (5, words("f", 50)), (5, words("f", 50))]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[3], rows[4], rows[5], rows[6]], key=str)
