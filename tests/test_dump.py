"""Dumps read back in one pass, however their text is split among tasks."""

import pytest

from stockroom.sources import dump
from stockroom.sources.tables import load_db
from tests.oracle import multiset, spark_rows

NAMES = ["details", "employee", "counteragent", "invoice"]


@pytest.fixture(params=["200b", "64m"])
def splits(spark, request):
    settings = {"spark.sql.files.maxPartitionBytes": request.param, "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_tables_come_back_as_written(spark, odd_dir, tmp_path):
    db = load_db(spark, odd_dir, NAMES)
    dump.write_dump(db, str(tmp_path / "dump"))
    got = dump.import_dump(spark, str(tmp_path / "dump"), NAMES)
    for name in NAMES:
        assert got[name].dtypes == db[name].dtypes
        assert multiset(spark_rows(got[name])) == multiset(spark_rows(db[name]))


def test_blocks_over_files_and_splits(spark, splits, tmp_path):
    # made-up dump text
    rooms = [f"{n}\t{n % 7}\t{n * 3}" for n in range(60)]
    lines = ["-- a comment", "COPY public.room (room_id, warehouseid, room_number) FROM stdin;", *rooms]
    after = ["60\t\\N\t1", "\\.", "SELECT 1;", "", "7\t7\t7", "COPY public.counteragent (counteragent_id, counteragent_name) FROM stdin;",
             "1\ta\\tb\\\\n \"x\"", "2\t\\N", "\\.", "3\tnot in a block", "COPY public.rack (rack_id, roomid, rack_number) FROM stdin;", "\\."]
    (tmp_path / "a.sql").write_text("\n".join(lines) + "\n")
    (tmp_path / "b.sql").write_text("\n".join(after) + "\n")
    got = dump.import_dump(spark, str(tmp_path), ["room", "counteragent", "rack", "shelf"])
    assert sorted(r["room_id"] for r in got["room"].collect()) == list(range(61))
    assert {tuple(r) for r in got["counteragent"].select("counteragent_id", "counteragent_name").collect()} == {(1, 'a\tb\\n "x"'), (2, None)}
    assert got["rack"].count() == got["shelf"].count() == 0


def test_no_task_sorts_more_as_a_dump_grows(spark, odd_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(dump, "PART_LINES", 20)
    db = load_db(spark, odd_dir, ["details"])
    dump.write_dump(db, str(tmp_path / "dump"))
    assert len(list((tmp_path / "dump").glob("part-*"))) > db["details"].count() // 40
    dump.block_lines(spark, str(tmp_path / "dump")).explain()
    assert "SortAggregate" not in capsys.readouterr().out
