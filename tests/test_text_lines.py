"""Text files read back as line tables with exact line numbers, even when split into many blocks."""

from __future__ import annotations

import os
import tempfile

from clickrank.sources.text import read_text_lines


def test_line_numbers_survive_block_splits(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    # Behaviour-like lines generated for the test, with an empty line in every file.
    expected = {}
    for f in range(3):
        lines = [f"{f},{i},{'x' * (i % 37)},pv,{1704067200 + i}" for i in range(1, 400 + 200 * f)]
        lines[5] = ""
        path = os.path.join(folder, f"part-{f}.csv")
        with open(path, "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
        for i, line in enumerate(lines):
            expected[(os.path.basename(path), i + 1)] = line
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = read_text_lines(spark, folder)
        assert df.rdd.getNumPartitions() > 3
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = {(os.path.basename(r.source_file), r.line_no): r.value for r in rows}
    assert got == expected


def test_ingest_behavior_files_reads_raw_text(spark):
    from clickrank.plans.items import ingest_behavior_files

    folder = tempfile.mkdtemp(prefix="text-")
    with open(os.path.join(folder, "day.csv"), "w", encoding="utf-8") as out:
        out.write("user_id,item_id,category_id,behavior,timestamp\n1,101,1,pv,1704067200\n2,102,1,buy,1704067260\n")
    rows = ingest_behavior_files(spark, folder, on_error="drop").orderBy("line_no").collect()
    assert [(r.line_no, r.item_id, r.behavior) for r in rows] == [(2, 101, "pv"), (3, 102, "buy")]


def test_command_line_runs_a_job(spark, sf0001):
    from clickrank.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "hot_items")
    main(["hot_items", sf0001, out], spark=spark)
    assert spark.read.parquet(out).columns == ["window_end_ms", "item_id", "cnt", "row_num"]
