"""Small tables, made up for these tests."""

from pyspark.sql import functions as F

WORDS = ("harbour lantern copper meadow violin thunder orchard pebble silver compass winter garden "
         "marble falcon ribbon candle forest anchor saddle mirror").split()


def sentence(start: int, n: int) -> str:
    return " ".join(WORDS[(start * 7 + i * i + i) % len(WORDS)] + str((start + i) % 5) for i in range(n))


ODD_TEXTS = [None, "", " ", "\n\n", "a", "A b", "İstanbul ΣΑΣ ﬁ é", "x" * 30_000, "12 345 ... !!", "<s> <|endoftext|> ~ a~b",
             sentence(1, 400), sentence(1, 400), sentence(1, 399) + " other", sentence(2, 4000), "日本語 テスト"]


def documents(spark, texts, ids=None):
    """Documents with further columns whose names operators might use themselves."""
    ids = ids or list(range(len(texts)))
    rows = [(i, t, "en" if k % 2 else "de", f"site{k % 3}", len(t or "")) for k, (i, t) in enumerate(zip(ids, texts, strict=True))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    clashing = "id row key node group n n_tokens lines owner shard word label x c score good piece length part".split()
    return docs.withColumns({c: F.lit("other") for c in clashing})


def labels(spark, n):
    return spark.createDataFrame([(i, i % 2, (i // 2) % 2) for i in range(n)], "doc_id long, quality int, toxic int")
