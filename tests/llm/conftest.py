"""Made-up documents with the oddities that every operator must take."""

import pytest

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, row string, "
           "content string, words string, size string, value string, key string, copy string")


def prose(start: int, n: int) -> str:
    return " ".join(f"w{(start * 7919 + i * 31) % 5003}" for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    texts = [
        (1, prose(1, 80)), (2, prose(1, 80)), (3, prose(1, 79) + " end"), (4, None), (5, ""),
        (6, " \n\t "), (7, "one two"), (8, prose(8, 30_000)), (9, "Éa ñ 日本 \u00a0x"),
        (10, "same same same " * 30), (10, "same same same " * 30), (None, prose(11, 60)),
        (None, None), (12, "a\n\nb\na\n c \na"),
        # An address and a key made up for these tests.
        (13, prose(13, 60) + " write to ann.b7@mail.example.com now, password=0aa1bb2cc3"),
        (14, "Released under the MIT License."), (15, "x" * 100_000),
    ]
    rows = [(i, t, "en", None if i == 7 else f"s{(i or 0) % 4}", None, *"rcwsvkc")
            for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
