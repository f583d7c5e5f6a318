import os

from fundlens.streaming.ingest import ingest_monthly_stream


def test_available_now_ingest_takes_each_file_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    ckpt = os.path.join(scratch_dir, "ckpt")
    schema = "crsp_fundno long, crsp_portno long, caldt string, mret string, mtna string"
    # Made-up monthly rows arriving in two drops.
    spark.createDataFrame([(1, 9, "31/1/2000", "0.1", "10"), (1, 9, "31/1/2000", "0.1", "10")],
                          schema).write.parquet(os.path.join(landing, "a"))
    ingest_monthly_stream(spark, landing + "/*", out, ckpt).awaitTermination()
    spark.createDataFrame([(1, 9, "29/2/2000", "n/a", "11"), (2, 9, "30/2/2000", "0.2", "5")],
                          schema).write.parquet(os.path.join(landing, "b"))
    ingest_monthly_stream(spark, landing + "/*", out, ckpt).awaitTermination()
    rows = spark.read.parquet(os.path.join(out, "fund_returns")).collect()
    assert sorted((r.crsp_fundno, str(r.caldt), r.mret) for r in rows) == [
        (1, "2000-01-31", 0.1), (1, "2000-02-29", None)]
    bad = spark.read.parquet(os.path.join(out, "fund_returns_quarantine")).collect()
    assert [r.caldt for r in bad] == ["30/2/2000"]
