"""Later files correct earlier ones, whatever their names; and the checkpoint folder is never guessed.  All rows are invented."""

import os
import subprocess
import sys

from tenantscope import jobs
from tenantscope.operators.models import FEATURES, _resident_features
from tenantscope.sources.schemas import ENROLLMENTS_SCHEMA, LEASES_SCHEMA, PROPERTIES_SCHEMA
from tenantscope.sources.tables import load_portfolio
from tests.portfolio_builder import d, enr, lease, prop


def write(spark, folder, name, rows, schema, dates, arrived):
    """One Parquet file of rows, dated as if it had arrived then."""
    staged = f"{folder}/staged-{name.replace('/', '-')}"
    rows = [tuple(d(v) if i in dates else v for i, v in enumerate(row)) for row in rows]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    file = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.link(f"{staged}/{file}", f"{folder}/{name}")
    os.utime(f"{folder}/{name}", (arrived, arrived))


def small_tables(spark, folder, cancelled=None):
    write(spark, folder, "rental_properties.parquet/a.parquet", [prop("P001")], PROPERTIES_SCHEMA, {5}, 1e9)
    write(spark, folder, "resident_leases.parquet/z.parquet", [lease("R1", rent=100)], LEASES_SCHEMA, {2, 3, 4}, 1e9)
    write(spark, folder, "resident_leases.parquet/a.parquet", [lease("R1", rent=200)], LEASES_SCHEMA, {2, 3, 4}, 2e9)
    write(spark, folder, "benefit_enrollments.parquet/z.parquet", [enr("E1", "R1", fee=5)], ENROLLMENTS_SCHEMA, {3, 4, 5}, 1e9)
    write(spark, folder, "benefit_enrollments.parquet/a.parquet", [enr("E1", "R1", ac="2023-01-06", ca=cancelled, fee=9)], ENROLLMENTS_SCHEMA, {3, 4, 5}, 2e9)


def test_later_files_win(spark, tmp_path):
    small_tables(spark, str(tmp_path))
    assert [r.rent_amount for r in jobs.lease_cleanse(spark, str(tmp_path)).collect()] == [200]
    assert [r.monthly_fee for r in jobs.enrollment_cleanse(spark, str(tmp_path)).collect()] == [9]
    assert [r.rent_amount for r in jobs.lease_upsert_stream(spark, str(tmp_path)).collect()] == [200]


def test_later_cancellations_do_not_change_risk_features(spark, tmp_path):
    features = []
    for name, cancelled in (("kept", None), ("cancelled", "2023-06-01")):
        small_tables(spark, str(tmp_path / name), cancelled)
        features.append(_resident_features(load_portfolio(spark, str(tmp_path / name))).select(*FEATURES).collect())
    assert sorted(features[0]) == sorted(features[1])


def test_missing_checkpoint_folder_is_an_error(tmp_path):
    code = ("from tenantscope.session import build_session, checkpoint_root\n"
            "spark = build_session(master='local[1]')\n"
            "try:\n    checkpoint_root(spark)\nexcept ValueError as error:\n    print('refused:', error)\n"
            f"spark.sparkContext.setCheckpointDir('{tmp_path}/own')\nprint(checkpoint_root(spark))\n")
    # An empty configuration folder hides the machine's own Spark settings.
    done = subprocess.run([sys.executable, "-c", code], env=os.environ | {"SPARK_CONF_DIR": str(tmp_path)}, capture_output=True, text=True, timeout=120)
    assert "refused: no checkpoint folder" in done.stdout and f"{tmp_path}/own" in done.stdout, done.stderr[-2000:]
