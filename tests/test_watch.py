"""Watching a real directory. Card numbers are public test numbers; names are made up."""

import pytest
from cardveil.sources.objects import first_lines

POLICY = (
    "table_name string, container string, cc_columns array<string>, free_text_columns array<string>, "
    "skip_check_columns array<string>, delimiter string"
)
CARD = "4111111111111111"


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()

    def arrive(name, text):
        """Upload under a partial name, then rename."""
        partial = folder / f"{name}.filepart"
        partial.write_text(text)
        partial.rename(folder / name)

    return folder, arrive


def listing(spark, folder):
    rows = [(str(p), p.stat().st_size) for p in folder.glob("*.csv")]
    return spark.createDataFrame(rows, "path string, length bigint").selectExpr("path", "timestamp'2024-10-01 00:00:00' AS mtime", "length")


def test_first_lines_of_odd_files(spark, tmp_path):
    texts = {"empty": b"", "one": b"a,b", "dos": b"a,b\r\nc", "long": b"x" * 200_000 + b"\nrest"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text)
    paths = spark.createDataFrame([(f"file:{tmp_path}/{name}",) for name in texts], "path string")
    found = {r["path"].rsplit("/", 1)[-1]: r["line"] for r in first_lines(paths).collect()}
    assert found == {"empty": "", "one": "a,b", "dos": "a,b", "long": "x" * 200_000}
