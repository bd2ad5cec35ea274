from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, size string"
WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north ocean pearl quartz ridge stone tidal".split()


def passage(seed: int, words: int) -> str:
    """Made-up words in a fixed random order."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice("abcdefgh") for _ in range(words))


@pytest.fixture(scope="session")
def docs(spark, tmp_path_factory) -> DataFrame:
    """Made-up documents: copies, near copies, shared passages, nulls, blanks, repeated ids and a long text."""
    base, shared = passage(1, 120), passage(2, 40)
    texts = [base, base, base + " more", passage(3, 80) + " " + shared, passage(4, 60) + " " + shared + " " + shared,
             None, "", " \n\t ", "one two", "ONE two", passage(5, 4000), passage(6, 30) + " Ünï çödé " + passage(6, 30), "a" * 3000]
    rows = [(i, t, "en", ["a", "b", None][i % 3], None, "x", "y") for i, t in enumerate(texts)]
    rows += [(3, texts[3], "en", "a", 1, None, None), (None, base, None, None, None, None, None), (None, None, None, None, None, None, None)]
    path = str(tmp_path_factory.mktemp("docs") / "table")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def nothing(spark) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
