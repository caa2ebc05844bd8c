"""Staged files from a folder, the file inventory, and the command-line job list."""

from __future__ import annotations

import hashlib
from tidepool.sources.staged import file_inventory, stage_from_folder


def test_stage_from_folder_and_inventory(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    files = {"a.json": '[{"A": 1}]', "sub/b.csv": "1,2\nñ,3\n"}
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    staged = stage_from_folder(spark, str(tmp_path), "landing")
    inv = {r["path"]: r for r in file_inventory(staged).collect()}
    assert set(inv) == set(files)
    for name, text in files.items():
        assert inv[name]["md5"] == hashlib.md5(text.encode("utf-8")).hexdigest()
        assert inv[name]["size"] == len(text.encode("utf-8"))
        assert inv[name]["name"] == name.split("/")[-1] and inv[name]["stage"] == "landing"


def test_gzipped_files_are_read_as_text(spark, tmp_path):
    import gzip
    text = '[{"ACCOUNT_UID": "G1"}]'
    with gzip.open(tmp_path / "a.json.gz", "wt", encoding="utf-8") as f:
        f.write(text)
    rows = stage_from_folder(spark, str(tmp_path), "accounts").collect()
    assert [(r["path"], r["content"]) for r in rows] == [("a.json.gz", text)]
