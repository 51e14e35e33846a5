"""Wide exports of several portfolios read in one scan."""

from __future__ import annotations

from datetime import datetime

from loadcast.jobs.ingest import load_export_folder


def test_files_columns_and_lines_in_any_order(spark, tmp_path):
    """Made-up exports: one plain file, one folder of part files, a column that is no meter."""
    (tmp_path / "historical_metering_data_IT.csv").write_text(
        "VALUEMWHMETERINGDATA_b_1,DATETIME,note,VALUEMWHMETERINGDATA_A\n2.5,2024-01-01 01:00:00,x,\n,2024-01-01 00:00:00,,1e-3\n")
    parts = tmp_path / "rollout_data_ES.csv"
    parts.mkdir()
    (parts / "part-0.csv").write_text("DATETIME,INITIALROLLOUTVALUE_c\n2024-01-01 00:00:00,7\n")
    got = {tuple(r) for r in load_export_folder(spark, str(tmp_path)).collect()}
    first, second = datetime(2024, 1, 1), datetime(2024, 1, 1, 1)
    assert got == {("IT", "b_1", second, 2.5, None), ("IT", "b_1", first, None, None), ("IT", "A", second, None, None),
                   ("IT", "A", first, 0.001, None), ("ES", "c", first, None, 7.0)}


def test_parts_of_an_export_may_lie_in_subfolders(spark, tmp_path):
    for part in range(2):
        folder = tmp_path / "historical_metering_data_IT.csv" / f"part={part}"
        folder.mkdir(parents=True)
        (folder / "lines.txt").write_text(f"DATETIME,VALUEMWHMETERINGDATA_a\n2024-01-01 0{part}:00:00,{part}\n")
    got = {(r.portfolio, r.ts.hour, r.y) for r in load_export_folder(spark, str(tmp_path)).collect()}
    assert got == {("IT", 0, 0.0), ("IT", 1, 1.0)}
