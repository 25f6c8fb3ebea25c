import pytest

# Invented rows: nulls, empty and long texts, repeated rows, and columns that operators also use inside.
TEXTS = [
    None, "", "   \n", "One two three four five six seven eight nine ten eleven twelve.",
    "One two three four five six seven eight nine ten eleven twelve.",
    "word " * 5000, "é" * 3000, "Ünï cödé 日本 🙂 don't  stop\t\tnow \n\n end ", "a b", "A B",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, text, "en" if i % 2 else None, "x", 0) for i, text in enumerate(TEXTS)]
    rows.append(rows[3])
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, ids string, word int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
