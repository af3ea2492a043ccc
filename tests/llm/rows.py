"""Small made-up tables; every text, credential and chat line in these tests is invented."""

from pyspark.sql import DataFrame, SparkSession

LETTERS = "ab cde fghi jk lmnop qr stuv wx yz".split()


def words(n: int, seed: int) -> str:
    """n invented words, different for each seed."""
    state, out = seed * 7919 + 17, []
    for _ in range(n):
        state = (state * 1103515245 + 12345) % (1 << 31)
        out.append(LETTERS[state >> 8 & 7] + LETTERS[state >> 13 & 7] + LETTERS[state >> 19 & 7])
    return " ".join(out)


def documents(spark: SparkSession, texts: dict) -> DataFrame:
    """Documents with an extra column whose name the operators use themselves."""
    rows = [(key, text, "en", "web", len(text or ""), "x") for key, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")


ODD = {1: None, 2: "", 3: " \n\t ", 4: "word", 5: "é ü 𝄞 x\x00y", 6: "long " * 40_000}
