from __future__ import annotations

import time
from types import SimpleNamespace

import pytest

from tests.support import values
from tillstar import storage
from tillstar.session import run_concurrently


def session_stub(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


@pytest.fixture(autouse=True)
def own_registry(monkeypatch):
    monkeypatch.setattr(storage, "_working_folders", [])


def test_working_folders_are_unique_and_under_shared_checkpoint_dir():
    cluster_session = session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first, second = (storage.new_working_folder(cluster_session, "x") for _ in range(2))
    assert first.startswith("hdfs:///shared/tillstar-x-") and first != second


def test_checkpoint_dir_is_required_except_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_working_folder(session_stub("yarn", {}), "x")
    assert storage.new_working_folder(session_stub("local[2]", {}), "x")


def test_cleanup_removes_only_working_folders_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "_shared_folder", lambda _: str(tmp_path))
    (tmp_path / "tillstar-step-of-another-run").mkdir()
    assert storage.materialize(spark.range(3)).count() == 3
    storage.remove_working_folders(spark)
    assert [path.name for path in tmp_path.iterdir()] == [
        "tillstar-step-of-another-run"
    ]


def test_write_table_overwrites_only_target_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    storage.write_table(spark.range(5), str(tmp_path), "numbers")
    assert values(
        storage.write_table(spark.range(1), str(tmp_path), "numbers"), "id"
    ) == [0]
    assert (tmp_path / "notes.txt").exists()


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2)))
    assert len(finished) == 1
