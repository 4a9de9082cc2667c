import logging

import pytest

from queixario import cli
from queixario.jobs import JOBS
from queixario.session import RECOMMENDED_CONFIG, get_session
from tests.support import make_complaint

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(autouse=True)
def restore_log_level():
    yield
    logging.getLogger("queixario").setLevel(logging.NOTSET)


def test_help_describes_every_job():
    help_text = cli.build_parser().format_help()
    assert all(f"  {name}\n      " in help_text for name in JOBS)


def test_cluster_config_overrides_recommended_config(spark):
    key = "spark.sql.files.maxPartitionBytes"
    assert spark.conf.get(key) == RECOMMENDED_CONFIG[key]
    spark.conf.set(key, "1g")
    try:
        assert get_session().conf.get(key) == "1g"
    finally:
        spark.conf.set(key, RECOMMENDED_CONFIG[key])


def test_job_writes_to_specified_warehouse_and_catalog(
    spark, landing, tmp_path, capsys
):
    landing.add("bank_complaints", [make_complaint(1, "BANCO A", 5)])
    options = ["--warehouse", str(tmp_path / "warehouse"), "--catalog", "typed_in"]
    assert cli.main(["silver_bank_complaints", landing.path, *options]) == 0
    assert "BANCO A" in capsys.readouterr().out
    assert spark.table("typed_in_silver.silver_bank_complaints").count() == 1


@pytest.mark.parametrize("arguments", [["silver_ombudsman", ".", "--catalog", "x"]])
def test_rejects_inapplicable_options(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
