"""Delimited and text-file readers and writers on made-up rows with awkward values."""

import os

import pytest
from pyspark.sql import functions as F

from martspark.plans import files
from martspark.schemas import METER_CONFIG_HEADER, METER_CONFIGS, SHOPPERS
from martspark.sources.delimited import read_csv_table, read_pipe_table, write_pipe_records, write_records
from martspark.sources.reports import write_report
from martspark.sources.text import read_by_source, read_text_files

from tests.conftest import rows

# Made-up configuration rows with quotes, commas, accents, padding, nulls and an empty string.
CONFIGS = [
    (1, "00000000000001", "Résidentiel", "Base", None, None, None, '12 rue "du Port", Nantes'),
    (2, "00000000000002", "Entreprise ", "HP / HC", None, None, 36, "  padded  "),
    (3, "00000000000003", None, "", None, None, 9, 'a,b,"c"'),
]


def _configs(spark):
    import datetime
    data = [(a, b, c, d, datetime.date(2024, 1, 2), None if a == 1 else datetime.date(2025, 12, 31), g, h)
            for a, b, c, d, _, _, g, h in CONFIGS]
    return spark.createDataFrame(data, METER_CONFIGS)


def test_csv_export_round_trip_keeps_every_value(spark, workdir):
    df = _configs(spark)
    write_records(df, f"{workdir}/export")
    assert rows(read_csv_table(spark, f"{workdir}/export", METER_CONFIGS)) == rows(df)
    with pytest.raises(Exception):
        write_records(df, f"{workdir}/export")


def _write_text(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_csv_with_header_drops_repeated_headers_and_blank_lines(spark, workdir):
    header = ",".join(METER_CONFIG_HEADER)
    _write_text(f"{workdir}/cfg/a.csv", [header, '1,0001,Résidentiel,Base,2024-01-02,NULL,6,"x, ""y"""',
                                         header, "", "2,0002,NULL,HP/HC,2024-01-03,2024-02-01,NULL,z ",
                                         '3,0003,Dupont",Base,2024-01-03,NULL,3,w'])
    got = rows(files.read_meter_config_csv(spark, f"{workdir}/cfg"))
    assert [r[:4] for r in got] == [(1, "0001", "Résidentiel", "Base"), (2, "0002", None, "HP/HC"),
                                    (3, "0003", 'Dupont"', "Base")]
    assert got[0][7] == 'x, "y"' and got[1][7] == "z " and got[1][6] is None


def test_csv_with_wrong_header_or_bad_value_fails(spark, workdir):
    wrong = ",".join(["ID"] + METER_CONFIG_HEADER[1:])
    _write_text(f"{workdir}/bad/a.csv", [wrong, "1,0001,R,Base,2024-01-02,NULL,6,x"])
    with pytest.raises(Exception):
        files.read_meter_config_csv(spark, f"{workdir}/bad").collect()
    header = ",".join(METER_CONFIG_HEADER)
    _write_text(f"{workdir}/bad2/a.csv", [header, "1,0001,R,Base,2024-01-02,NULL,6.5,x"])
    with pytest.raises(Exception):
        files.read_meter_config_csv(spark, f"{workdir}/bad2").collect()


def test_pipe_round_trip_and_malformed_number(spark, workdir):
    import decimal
    data = [(1, "Customer#1", " 12 Elm St, Apt 3", 7, "25-989-741-2988", decimal.Decimal("-12.50"),
             "BUILDING", "note, with comma"),
            (2, "Customer#2", "x", 0, "1", decimal.Decimal("0.00"), "AUTO", "ends with space ")]
    df = spark.createDataFrame(data, SHOPPERS)
    write_pipe_records(df, f"{workdir}/pipe")
    back = read_pipe_table(spark, f"{workdir}/pipe", SHOPPERS)
    assert back.columns == SHOPPERS.names
    assert rows(back) == rows(df)
    _write_text(f"{workdir}/pipe-bad/a.tbl", ["x1|n|a|1|p|1.00|s|c|"])
    with pytest.raises(Exception):
        read_pipe_table(spark, f"{workdir}/pipe-bad", SHOPPERS).collect()


def test_text_files_keep_lines_and_number_them_across_splits(spark, workdir):
    # Made-up files; small split size forces each file across several scan splits.
    big = [f"line {i}" + (" \t" if i % 7 == 0 else "") for i in range(3000)]
    _write_text(f"{workdir}/txt/a/one.txt", big)
    _write_text(f"{workdir}/txt/b/two words.txt", ["", "  indented", "x\r", ""])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_files(spark, f"{workdir}/txt").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [("a/one.txt", i + 1, line) for i, line in enumerate(big)] + \
               [("b/two words.txt", i + 1, line) for i, line in enumerate(["", "  indented", "x\r", ""])]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_read_by_source_reads_only_named_files(spark, workdir):
    _write_text(f"{workdir}/src/a.csv", ["1", "2"])
    _write_text(f"{workdir}/src/b.csv", ["3"])
    _write_text(f"{workdir}/src/sub/b.csv", ["4"])
    got = rows(read_by_source(spark, f"{workdir}/src", ["b.csv", "B.csv", "sub/b.csv"]))
    assert got == [("b.csv", "3"), ("sub/b.csv", "4")]
    assert rows(read_by_source(spark, f"{workdir}/src", ["sub/a.csv"])) == []


def test_report_folder_is_never_overwritten(spark, workdir):
    df = spark.createDataFrame([("a", 1.5), (None, None)], "k string, v double")
    path = write_report(df, ["k"], ["v"], workdir, "report-")
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == ["\t", "a\t1.5"]
    with pytest.raises(Exception):
        df.select(F.lit("x").alias("line")).write.mode("errorifexists").text(path)


def test_table_with_drifted_types_is_rejected_before_reading(spark, workdir):
    from martspark.sources.tables import SchemaMismatch, read_table
    # Made-up order lines whose quantity arrives as text.
    spark.createDataFrame([(1, "2")], "row_id bigint, quantity string") \
        .write.parquet(f"{workdir}/retail_lines.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, workdir, "retail_lines")


def test_text_files_without_final_newline_and_empty_files(spark, workdir):
    os.makedirs(f"{workdir}/t")
    with open(f"{workdir}/t/last.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("one\ntwo")
    open(f"{workdir}/t/empty.txt", "w").close()
    got = sorted(map(tuple, read_text_files(spark, f"{workdir}/t").collect()))
    assert got == [("last.txt", 1, "one"), ("last.txt", 2, "two")]
