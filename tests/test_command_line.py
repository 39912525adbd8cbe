from marketpulse.__main__ import main
from marketpulse.plans import serving


def test_runs_a_job_and_writes_its_result(spark, small_tables, tmp_path):
    out = str(tmp_path / "top")
    main(["plans.serving:top_products", small_tables, "--out", out])
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in serving.top_products(spark, small_tables).collect())
