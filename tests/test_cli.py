"""The command line runs a named analysis and publishes exactly its rows."""

from tenantscope import jobs
from tenantscope.__main__ import available_jobs, main


def test_lists_every_query_job():
    names = available_jobs()
    assert {"churn_by_city", "executive_summary", "full_analysis_run", "market_summary"} <= set(names)


def test_run_publishes_the_job_result(spark, data_root, tmp_path, capsys):
    data_dir = f"{data_root}/sf0.001"
    out = str(tmp_path / "out")
    assert main(["churn_by_city", data_dir, out]) == 0
    assert capsys.readouterr().out.strip().endswith("/churn_by_city")
    back = spark.read.parquet(f"{out}/churn_by_city")
    expected = jobs.churn_by_city(spark, data_dir)
    assert back.schema == expected.schema
    assert sorted(back.collect()) == sorted(expected.collect())
    assert main(["churn_by_city", data_dir, out]) == 0   # a rerun replaces the result whole
    assert spark.read.parquet(f"{out}/churn_by_city").count() == expected.count()


def test_csv_output_has_a_header(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    out = str(tmp_path / "csv")
    assert main(["market_summary", data_dir, out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(f"{out}/market_summary")
    expected = jobs.market_summary(spark, data_dir)
    assert back.columns == expected.columns
    assert back.count() == expected.count()


def test_exclusions_from_the_command_line(spark, data_root, tmp_path):
    data, rates = f"{data_root}/sf0.001", []
    for exclude in ("P001,P002", "P017"):
        assert main(["activation_rate", data, str(tmp_path / exclude), "--option", f"exclude={exclude}"]) == 0
        rates.append(spark.read.parquet(f"{tmp_path}/{exclude}/activation_rate").first())
    assert rates == [jobs.activation_rate(spark, data, exclude=ids).first() for ids in (["P001", "P002"], ["P017"])]
