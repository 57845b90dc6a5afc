import pytest

from tests.support import collect_sorted_rows
from wardstar.sources import files
from wardstar.sources.text_files import read_text_files

VISIBLE_FILES = {
    "a.sql": "one\r\ntwo\r",
    "empty.md": "",
    "x/y z/é+%20.sql": "ü",
    "_p=1/b.md": "b",
}
IGNORED_FILES = (".a.sql", "_a.sql", "_x/a.sql", ".x/a.sql", "x/a.txt", "A.SQL")


@pytest.mark.parametrize("mounted", [True, False])
def test_mounted_and_unmounted_file_systems_return_same_content(
    spark, tmp_path, monkeypatch, mounted
):
    for name, text in (VISIBLE_FILES | dict.fromkeys(IGNORED_FILES, "ignored")).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    if not mounted:
        monkeypatch.setattr(files, "mounted_path", lambda *_: None)
    result_df = read_text_files(spark, str(tmp_path), ("sql", "md"))
    assert collect_sorted_rows(result_df) == sorted(
        (VISIBLE_FILES | {"a.sql": "one\ntwo\n"}).items()
    )


def test_small_files_are_not_listed_individually_in_query_plan(spark, tmp_path):
    for i in range(600):
        (tmp_path / f"{i}.sql").write_text(f"SELECT {i}")
    result_df = read_text_files(spark, str(tmp_path), ("sql",))
    assert len(result_df.inputFiles()) < 10
    assert collect_sorted_rows(result_df) == sorted(
        (f"{i}.sql", f"SELECT {i}") for i in range(600)
    )
