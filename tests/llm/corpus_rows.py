"""Small made-up documents for the tests of the corpus operators."""

SCHEMA = "doc_id long, text string, row string, chunk int, words string, key string, fp string, id string"
PASSAGE = " ".join(f"passage{i}" for i in range(30))


def make_docs(spark, texts):
    """Documents with ids from 1 and further columns whose names operators also use."""
    return with_ids(spark, list(enumerate(texts, 1)))


def with_ids(spark, rows):
    return spark.createDataFrame([(i, t, "r", 0, "w", "k", "f", "i") for i, t in rows], SCHEMA)
