"""The command-line runner resolves query names and writes results."""

from __future__ import annotations

import pytest

from eventtally.__main__ import main, resolve
from eventtally.plans import click_queries
from tests.conftest import data_dir


def test_resolve_names():
    assert resolve("click_queries.ctr_blocks") is click_queries.ctr_blocks
    for bad in ("ctr_blocks", "os.system", "click_queries._clicks", "click_queries.nothing"):
        with pytest.raises(SystemExit):
            resolve(bad)


def test_run_writes_the_result(spark, tmp_path):
    out = tmp_path / "peaks"
    main(["activity_queries.peak_open_buckets", data_dir("sf0.001"), "--out", str(out), "--format", "csv"])
    back = spark.read.option("header", "true").csv(str(out))
    assert back.columns == ["timestamp", "actions_count_open"] and back.count() >= 1
