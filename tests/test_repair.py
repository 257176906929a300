"""Repairing a lake copy of an output tree; file contents are made up."""

import hashlib

import pytest

from cardveil.plans import repair


@pytest.fixture
def trees(tmp_path, spark):
    def write(root, files):
        for path, content in files.items():
            (tmp_path / root / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / root / path).write_bytes(content)

    write("local", {
        "c1/t_a/2024/09/one/part-0": b"same",
        "c1/t_a/2024/09/one/.part-0.crc": b"x",
        "c1/t_a/2024/09/one/_SUCCESS": b"",
        "c1/t_a/2024/09/two/part-0": b"new",
        "c1/t_a/2024/09/two/part 1 + é%20": b"",
        "c1/t_b/2024/10/three/deeper/part-0": b"deep",
        "top.txt": b"top",
    })
    write("lake", {
        "c1/t_a/2024/09/one/part-0": b"same",
        "c1/t_a/2024/09/one/_SUCCESS": b"",
        "c1/t_a/2024/09/two/part-0": b"old and longer",
        "trigger/t_a/two.trigger": b"5\n",
        "c9/extra": b"extra",
    })
    spark.range(7).coalesce(1).write.parquet(str(tmp_path / "local/c1/t_a/2024/09/rows"))
    return tmp_path


def state(root):
    return {str(p.relative_to(root)): hashlib.md5(p.read_bytes()).hexdigest() for p in root.rglob("*") if p.is_file()}


def result(df):
    rows = df.collect()
    found = {r["rel_path"]: (r["action"], r["md5"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_a_second_repair_changes_nothing(spark, trees):
    (parquet,) = [p.name for p in (trees / "local/c1/t_a/2024/09/rows").glob("part-*")]
    found = result(repair.repair_copies(spark, str(trees / "local"), f"file:{trees}/lake/"))
    assert {path: action for path, (action, _) in found.items()} == {
        "c1/t_a/2024/09/one/part-0": "kept",
        "c1/t_a/2024/09/one/_SUCCESS": "kept",
        "c1/t_a/2024/09/two/part-0": "replaced",
        "c1/t_a/2024/09/two/part 1 + é%20": "copied",
        f"c1/t_a/2024/09/rows/{parquet}": "copied",
        "c1/t_b/2024/10/three/deeper/part-0": "copied",
        "top.txt": "copied",
        "trigger/t_a/two.trigger": "kept",
        "trigger/t_a/one.trigger": "marked",
        "trigger/t_a/rows.trigger": "marked",
        "c9/extra": "kept",
    }
    after = state(trees / "lake")
    assert after.keys() == found.keys()
    assert all(md5 in (None, after[path]) and (md5 is None) == (action == "marked") for path, (action, md5) in found.items())
    assert (trees / "lake/trigger/t_a/rows.trigger").read_text() == "7\n"
    again = result(repair.repair_copies(spark, str(trees / "local"), str(trees / "lake")))
    assert state(trees / "lake") == after and {action for action, _ in again.values()} == {"kept"}


def test_a_folder_with_a_failed_copy_gets_no_marker(spark, trees):
    blocked = trees / "lake/c1/t_a/2024/09/rows"
    blocked.write_bytes(b"a file where a folder should be")
    found = result(repair.repair_copies(spark, str(trees / "local"), str(trees / "lake")))
    assert "trigger/t_a/rows.trigger" not in found and found["trigger/t_a/one.trigger"] == ("marked", None)
    assert [action for path, (action, _) in found.items() if "/rows/" in path] == ["failed"]
    assert not list((trees / "lake").glob("_incoming-*"))


def test_a_lake_that_does_not_exist_yet_is_filled(spark, trees):
    found = result(repair.repair_copies(spark, str(trees / "local"), str(trees / "new")))
    assert {action for action, _ in found.values()} == {"copied", "marked"}
    assert state(trees / "new").keys() == found.keys()
    assert repair.repair_copies(spark, str(trees / "nothing"), str(trees / "nowhere")).count() == 0
