import os
from eventyard.plans import warehouse as wh
from eventyard.session import prepare
from eventyard.sources import hadoop
from eventyard.sources.store import KeyedTable


def test_sequence_files_both_apis(spark, tmp_path):
    prepare(spark)
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    for api in ("old", "new"):
        hadoop.write_sequence_file(df, str(tmp_path / api), "k", "v", api)
        back = hadoop.read_sequence_file(spark, str(tmp_path / api), "k", "v", api)
        assert sorted(map(tuple, back.collect())) == [("a", 1), ("b", 2)]


def test_line_offsets(spark, tmp_path):
    prepare(spark)
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "a.txt").write_text("héllo\n\nworld\n", encoding="utf-8")
    got = sorted((r["offset"], r["line"]) for r in hadoop.read_lines_with_offsets(spark, str(tmp_path / "t")).collect())
    assert got == [(0, "héllo"), (7, ""), (8, "world")]


def test_compaction_is_byte_exact_and_bounded(spark, tmp_path):
    prepare(spark)
    hour = 1_772_323_200_000
    # Made-up landed lines: GBK, UTF-8, an empty line and a repeat.
    lines = [(hour + i * 600_000 % 3_600_000, ("行%d\t数据" % i).encode("gbk")) for i in range(60)]
    lines += [(hour, "中文\tutf8".encode("utf-8")), (hour, b""), (hour, b""), (hour + 3_600_000, b"\xff\xfe")]
    df = spark.createDataFrame(lines, "batch_ms bigint, line binary").repartition(7)
    out = str(tmp_path / "c")
    wh.compact_files(df, out, files=3)
    back = wh.read_raw_lines(spark, out)
    got = sorted((int(r["hour_start"]), bytes(r["line"])) for r in back.collect())
    want = sorted((b - b % 3_600_000, bytes(l)) for b, l in lines)
    assert got == want
    for d in os.listdir(out):
        if d.startswith("hour_start="):
            assert len([f for f in os.listdir(os.path.join(out, d)) if f.startswith("part-")]) <= 3


def test_publish_rerun_replaces_only_its_hour(spark, tmp_path):
    prepare(spark)
    rows = [(1, b"2026-03-05 08:00:00\ta"), (1, b"2026-03-05 09:00:00\tb"), (2, b"bad\tline")]
    df = spark.createDataFrame(rows, "batch_ms bigint, line binary")
    table = str(tmp_path / "events")
    wh.publish_hours(df, table, str(tmp_path / "rejects"))
    again = spark.createDataFrame([(3_600_003, b"2026-03-05 08:00:00\tc")], "batch_ms bigint, line binary")
    wh.publish_hours(again, table)
    got = sorted((r["day"], r["hour"], bytes(r["line"])) for r in wh.read_published(spark, table).collect())
    # A late line joins its event hour; a rerun of its landing hour replaces that line only.
    assert got == [("20260305", "08", b"2026-03-05 08:00:00\ta"), ("20260305", "08", b"2026-03-05 08:00:00\tc"),
                   ("20260305", "09", b"2026-03-05 09:00:00\tb")]
    wh.publish_hours(again, table)
    assert sorted(bytes(r["line"])[-1:] for r in wh.read_published(spark, table).collect()) == [b"a", b"b", b"c"]
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 1


def test_stream_to_text(spark, tmp_path):
    from eventyard.streaming import core

    prepare(spark)
    spark.createDataFrame([("a",), ("b",)], "value string").write.parquet(str(tmp_path / "src"))
    stream = core.file_stream(spark, str(tmp_path / "src"), "value string")
    core.run(core.stream_to_text(stream, str(tmp_path / "out")), str(tmp_path / "ck"))
    assert sorted(r[0] for r in spark.read.text(str(tmp_path / "out")).collect()) == ["a", "b"]


def files_by_bucket(path):
    found = {}
    for file in path.rglob("*.parquet"):
        found.setdefault(file.parent.name, set()).add(file.name)
    return found


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    from eventyard.plans import profiles as pf

    prepare(spark)
    base = spark.createDataFrame([(f"d{i}", "user", "uid", 1, i, f"u{i}") for i in range(40)], pf.CELL_SCHEMA)
    table = KeyedTable(spark, str(tmp_path / "cells"), "row_key", pf.CELL_SCHEMA, buckets=8)
    assert table.is_new and table.read().count() == 0
    table.replace(base)
    before = files_by_bucket(tmp_path / "cells")
    updates = spark.createDataFrame([("d3", "user", "uid", 2, 0, "new"), ("d3", "user", "os", 2, 0, "ios"),
                                     ("d99", "user", "uid", 1, 0, "x")], pf.CELL_SCHEMA)
    again = KeyedTable(spark, str(tmp_path / "cells"), "row_key", pf.CELL_SCHEMA, buckets=99)
    assert not again.is_new and again.buckets == 8
    again.merge(updates, pf.upsert_cells)
    again.merge(updates.limit(0), pf.upsert_cells)
    after = files_by_bucket(tmp_path / "cells")
    assert 1 <= sum(after[b] != before.get(b) for b in after) <= 2 and before.keys() <= after.keys()
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, pf.upsert_cells(base, updates).collect()))


def test_generic_hadoop_scan_gives_offsets(spark, tmp_path):
    prepare(spark)
    (tmp_path / "h").mkdir()
    (tmp_path / "h" / "f.txt").write_text("ab\ncde\n", encoding="utf-8")
    rows = sorted(tuple(r) for r in hadoop.read_hadoop(spark, str(tmp_path / "h")).collect())
    assert rows == [(0, "ab"), (3, "cde")]


def test_line_offsets_of_empty_and_oddly_named_and_split_files(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    texts = {"a.txt": "", "b, c.txt": "x\nyy\n", "d [e]*.txt": "".join(f"line {i}\n" for i in range(200)), "f.txt": "é\nz"}
    for name, text in texts.items():
        (folder / name).write_text(text, encoding="utf-8")
    want = set()
    for name, text in texts.items():
        offset = 0
        for line in text.splitlines():
            want.add((name, offset, line))
            offset += len(line.encode()) + 1
    small_splits = {"mapreduce.input.fileinputformat.split.maxsize": "300"}
    urls = [(folder / name).as_uri() for name in texts]
    for source in (str(folder), urls):
        rows = hadoop.read_lines_with_offsets(spark, source, small_splits)
        assert rows.rdd.getNumPartitions() > len(texts)
        got = [(r["path"].rsplit("/", 1)[1], r["offset"], r["line"]) for r in rows.collect()]
        assert len(got) == len(want) and set(got) == want


def test_join_of_bucketed_tables_has_no_exchange(spark, sf01):
    from eventyard.jobs import io

    plan = io.bucketed_device_join(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
