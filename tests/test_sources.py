"""Sources and sinks keep types and NULLs across a round trip."""

import pytest
from tenantscope.sources.datasets import publish, read_dataset
from tenantscope.sources.tables import load_portfolio, read_csv_portfolio


def _same(a, b):
    return a.schema == b.schema and sorted(a.collect(), key=str) == sorted(b.collect(), key=str)


def test_csv_load_round_trip(spark, data_root, tmp_path):
    p = load_portfolio(spark, f"{data_root}/odd")
    for name, df in (("rental_properties", p.properties), ("resident_leases", p.leases),
                     ("benefit_enrollments", p.enrollments)):
        (df.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / f"{name}.csv")))
    c = read_csv_portfolio(spark, str(tmp_path))
    assert _same(c.leases, p.leases)
    assert _same(c.enrollments, p.enrollments)
    assert c.properties.count() == p.properties.count()


def test_large_csv_files_without_line_breaks_are_split(spark, tmp_path):
    # Invented leases.
    rows = "".join(f"R{i},P1,2024-01-01,2025-01-01,,1000\n" for i in range(200000))
    (tmp_path / "resident_leases.csv").write_text("resident_id,property_id,lease_start_date,lease_end_date,move_out_date,rent_amount\n" + rows)
    for name in ("rental_properties", "benefit_enrollments"):
        (tmp_path / f"{name}.csv").write_text("x\n")
    whole, split = (load_portfolio(spark, f"{kind}:{tmp_path}").leases for kind in ("csv", "csv-lines"))
    assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
    assert _same(whole, split)


def test_csv_load_rejects_bad_values(spark, tmp_path):
    # Invented lease file with a rent that is not a number.
    (tmp_path / "resident_leases.csv").write_text(
        "resident_id,property_id,lease_start_date,lease_end_date,move_out_date,rent_amount\n"
        "R1,P1,2024-01-01,2025-01-01,,lots\n")
    for name in ("rental_properties", "benefit_enrollments"):
        (tmp_path / f"{name}.csv").write_text("x\n")
    with pytest.raises(Exception):
        read_csv_portfolio(spark, str(tmp_path)).leases.collect()


def test_publish_replaces_whole_and_keeps_nulls(spark, data_root, tmp_path):
    p = load_portfolio(spark, f"{data_root}/odd")
    root = str(tmp_path / "out")
    publish(p.leases.limit(10), root, "leases")
    publish(p.leases, root, "leases")
    assert _same(read_dataset(spark, root, "leases"), p.leases)


def test_a_dataset_is_found_between_two_versions(spark, tmp_path):
    """A stop after the old version was moved away, and before the new one came, leaves the old one readable."""
    root = str(tmp_path)
    for n in (1, 2, 3):
        publish(spark.range(n), root, "numbers")
    (tmp_path / "numbers").rename(tmp_path / "arriving")
    assert read_dataset(spark, root, "numbers").count() == 2
