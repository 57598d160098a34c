"""Texts made up for the tests, from a fixed random stream of invented words."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghiklmnoprstuvwz") for _ in range(draw.randint(2, 8))) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None] | dict[int | None, str | None]) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], COLUMNS)


ODD_TEXTS = [None, None, "", "", " \n\t ", "one", "one two", "É à b\x1cc <|endoftext|> ½ ’tis", prose(1, 40), prose(1, 40), prose(2, 9000)]
