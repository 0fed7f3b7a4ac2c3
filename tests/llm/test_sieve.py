from pyspark.sql.functions import col, lit

from tests.support import values
from touchline.llm.sieve import BitmapFilter


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).withColumns(
        {"block": lit("theirs"), "words": lit("theirs")}
    )
    bitmap = BitmapFilter(spark.range(0, 20_000, 20), count=1000)
    accepted, rejected = (
        values(filter_fn(df, col("id")), "id")
        for filter_fn in (bitmap.passing, bitmap.held_back)
    )
    assert set(accepted) >= set(zip(range(0, 20_000, 20))) and len(accepted) < 1500
    assert sorted(accepted + rejected) == list(zip(range(20_000)))


def test_empty_filter_rejects_all_rows(spark):
    assert (
        BitmapFilter(spark.range(0), count=0)
        .passing(spark.range(9), col("id"))
        .isEmpty()
    )
