from tests.odd_tables import generate_edge_case_tables
from tests.support import message, collect_sorted_rows, write_data_dir
from wardstar.cli import main
from wardstar.sources.store import TableStore


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_audit_fails_only_if_a_script_is_blocked(spark, tmp_path):
    for environment, exit_code in (("dev", 0), ("prod", 1)):
        rows_by_table = {"sql_scripts": [(1, "SELECT 1", environment, "Kim")]}
        assert (
            run(
                "audit",
                write_data_dir(tmp_path / environment, rows_by_table),
                tmp_path / "out",
            )
            == exit_code
        )


def test_gate_fails_unless_every_file_is_released(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "check.sql").write_text("SELECT 1")
    command = ("gate", tmp_path / "in", tmp_path / "out", "--environment", "dev")
    assert (run(*command), run(*command, "--approver", "Kim")) == (1, 0)


def test_queries_and_streams_run_by_name(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "data", generate_edge_case_tables())
    assert run("query", data_dir, "dim_patient", "--output", tmp_path / "result") == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        generate_edge_case_tables()["patients"]
    )
    assert run("query", data_dir, "dim_patient", "--target", tmp_path / "unused") == 1

    assert run("stream", data_dir, tmp_path / "live", "--job", "feed-quality") == 0
    daily_counts = collect_sorted_rows(
        TableStore(spark, tmp_path / "live").latest()["feed_quality"], "row_count"
    )
    assert sum(row_count for (row_count,) in daily_counts) == len(
        generate_edge_case_tables()["encounter_feed"]
    )
