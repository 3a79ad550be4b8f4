from cartwright.__main__ import main
from cartwright.jobs import JOBS


def test_cli_writes_a_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "currency_mix")
    main(["currency_mix", f"{data_root}/sf0.001", out])
    written = spark.read.parquet(out)
    assert written.columns == ["cleaned_currency", "orders", "amount", "amount_in_usd", "share"]
    assert written.count() > 0


def test_every_job_takes_a_session_and_a_root():
    for name, job in JOBS.items():
        params = job.__code__.co_varnames[:job.__code__.co_argcount]
        assert params[:2] == ("spark", "root"), name
