"""Small tables for the corpus tests. All texts, names and numbers are made up."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Odd rows that every operator must take: nulls, empty and blank texts, long
# words, white space of all kinds, characters beyond ASCII, repeated rows.
ODD_TEXTS = [None, "", " ", "\n\t ", "...", "a", "x" * 5000, "é" * 300 + " b\x1cc", "1 2\r\n3\x0b4",
             "<|endoftext|> a|b | c.", "́ combined", "日本語 テキスト", "Σας İ ß ſ", "a,b. C, d."]


def documents(spark: SparkSession, texts: list[str | None], first_id: int = 0) -> DataFrame:
    rows = [(first_id + number, text, "en", "made-up", len(text or "")) for number, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """ODD_TEXTS with a null id, a repeated row and nulls in the other columns."""
    more = [(None, "a row without an id", None, None, None), (0, None, "en", "made-up", 0),
            (5, "another row of id five", None, "made-up", None)]
    return documents(spark, ODD_TEXTS).union(spark.createDataFrame(more, SCHEMA))


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """More columns, named like some that operators add."""
    return docs.selectExpr("*", "'x' as score", "1 as shard", "2 as part", "3 as number", "4 as lang_pred",
                           "5 as start", "6 as length", "7 as _tie")
