"""Text that only looks like a number or an object, and positions without shuffle reuse."""

from pyspark.sql import functions as F

from kestrel.functions.numeric import parse_id_list, strict_bigint
from kestrel.operators.layout import with_position
from kestrel.operators.messages import click_json_fields


def test_numbers_with_a_line_break_are_no_numbers(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("12\r",), ("-3",)], "t string")
    assert [r[0] for r in df.select(strict_bigint("t")).collect()] == [12, None, None, -3]
    ids = spark.createDataFrame([("7,8\n",)], "t string").select(parse_id_list("t")).first()[0]
    assert ids == [7, None]


def test_positions_have_no_gaps_without_shuffle_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(400_000, numPartitions=4).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 20).alias("t"))
        got = with_position(df, [F.col("k")]).agg(F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()
        assert tuple(got) == (400_000, 0, 399_999)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_click_values_must_be_one_json_object(spark):
    # Made-up messages: single quotes, text behind the object, and a proper one.
    values = ["{'user_id':1}", '{"user_id":1} junk', '{"user_id":1,"action":"buy"}']
    rows = [("clicks", 0, i, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, value string")
    df = df.withColumn("timestamp", F.current_timestamp())
    assert [r.user_id for r in click_json_fields(df).orderBy("offset").collect()] == [None, None, 1]
