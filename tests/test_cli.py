from pyspark.sql import SparkSession

from rebill.__main__ import job_names, main


def test_cli_writes_a_job_result(spark, data_dir, scratch, capsys):
    assert "validate_invoices" in job_names() and "tables" not in job_names()
    main(["core_invoice_number_collisions", f"{data_dir}/sf0.001", "--out", f"{scratch}/out"])
    assert "written" in capsys.readouterr().out
    assert SparkSession.getActiveSession().read.parquet(f"{scratch}/out").count() > 0
