import os

from pyspark.sql import functions as F

from boxwright import jobs
from boxwright.streaming.ingest import ingest


def test_stream_equals_batch_and_resumes(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    source = os.path.join(root, "label_files.parquet")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    first = ingest(spark, source, table, ckpt)
    batch = jobs.ingest_label_files_batch(spark, root)
    assert first.exceptAll(batch).count() == 0 and batch.exceptAll(first).count() == 0
    again = ingest(spark, source, table, ckpt)
    assert again.exceptAll(first).count() == 0 and again.count() == first.count()


def test_stream_reads_folder_tables_and_later_deliveries(spark, data_root, scratch):
    root, source = os.path.join(data_root, "odd"), os.path.join(scratch, "label_files.parquet")
    rows = spark.read.parquet(os.path.join(root, "label_files.parquet"))
    late = F.pmod(F.xxhash64("path", "modified_at"), F.lit(3)) == 0
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    rows.where(~late).repartition(4).write.parquet(source)
    ingest(spark, source, table, ckpt, max_files_per_trigger=1)
    rows.where(late).repartition(2).write.mode("append").parquet(source)
    streamed = ingest(spark, source, table, ckpt)
    batch = jobs.ingest_label_files_batch(spark, root)
    assert batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
