"""Loading CSV exports with broken rows. The files are made up for the test."""

from __future__ import annotations

from carepulse.sources.csv_files import load_tables, loaded_table, rejected_rows


def test_good_rows_load_and_bad_ones_are_told(spark, tmp_path):
    (tmp_path / "departments.csv").write_text(
        'Department ID,department_name,Floor\n1,"Heart, ""A""\nwing",2\n2,Eyes,second\n3,Ears\n4,Nose,1,2\n5,,3\nx,Skin,y\n')
    (tmp_path / "branches.csv").write_text("")
    out = str(tmp_path / "tables")
    report = {r["table_name"]: tuple(r)[1:] for r in load_tables(spark, str(tmp_path), out, ("departments", "branches", "doctors")).collect()}
    assert report["departments"] == ("partial", 2, 4) and report["doctors"] == ("missing", 0, 0)
    assert report["branches"][1:] == (0, 0)
    assert sorted(map(tuple, loaded_table(spark, out, "departments").collect())) == [(1, 'Heart, "A"\nwing', 2), (5, None, 3)]
    rejected = {r["record"].strip(): r["reason"] for r in rejected_rows(spark, out, "departments").collect()}
    assert sorted(rejected.values()) == ["department_id, floor", "field count", "field count", "floor"]
    assert all(r["file"].endswith("departments.csv") for r in rejected_rows(spark, out, "departments").collect())
