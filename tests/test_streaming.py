"""Streaming jobs end equal to their batch answers on the dirty sample tables."""

import os

from pyspark.sql import functions as F

from timeledger import catalog
from timeledger.functions.parsing import int_text
from timeledger.functions.timeutil import local_date_of_ms


def test_stream_daily_hours_equal_batch(spark, odd_root):
    base = odd_root
    got = catalog.stream_daily_user_hours(spark, base)
    current = catalog.current_time_entries(spark, base)
    kept = current.where(int_text("start").isNotNull() & int_text("duration").isNotNull() & F.col("user.id").isNotNull())
    want = kept.groupBy(
        F.col("user.id").alias("user_id"), local_date_of_ms(int_text("start"), "America/Sao_Paulo").alias("local_date")
    ).agg(F.sum(int_text("duration")).alias("total_ms"), F.count(F.lit(1)).alias("n_entries"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_stream_ingest_equals_batch_ingest(spark, odd_root):
    base = odd_root
    streamed = catalog.stream_ingest_entry_responses(spark, base)
    batch = catalog.ingest_entry_responses(spark, base)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
