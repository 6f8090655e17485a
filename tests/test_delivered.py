"""Delivered comma and pipe files: exact round trips, several tasks for a large file, and strict reading."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from martspark.plans import deliveries
from martspark.schemas import DELIVERED, SHOPPER_ORDERS, SHOPPERS
from martspark.sources.delimited import holds_line_ends, read_csv_table, read_pipe_table, write_pipe_records
from martspark.sources.delivered import read_delivered, write_delivered

from tests.conftest import rows

SCHEMA, HEADER = DELIVERED["energy_clients"]
_PLAIN = (1, "Ana", "France", "Hérault", "34000", dt.date(2024, 1, 2))
# Made-up clients whose values could be taken for something else.
_AWKWARD = [
    _PLAIN, (2, "NULL", None, "", " ", None), (3, 'say "hi"', "a,b", '"', '""', dt.date(1899, 12, 14)),
    (4, "  padded ", "null", "x\ty", "NULL ", None), (None, "é 中", "|", "'", "\\", None), (5, "," * 9, "NULL,NULL", "x" * 20_000, '"' * 501, None)]
_LINE_ENDS = [(6, "two\nlines", "a\r\nb", "\n", 'x"\n"y,\nNULL', None), (7, "\n\n1,2,3\n", HEADER[0], ",".join(HEADER), "", None)]


def _write(path, *lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("".join(line + "\n" for line in lines))


@pytest.mark.parametrize("clients", [_AWKWARD, _AWKWARD + _LINE_ENDS, []], ids=["one-line", "line-ends", "none"])
def test_round_trip(spark, workdir, clients):
    df = spark.createDataFrame(clients, SCHEMA).repartition(3)
    write_delivered(df, f"{workdir}/files", HEADER)
    back = read_delivered(spark, f"{workdir}/files", SCHEMA, HEADER)
    assert back.schema == SCHEMA and rows(back) == rows(df)


def test_strict_reading(spark, workdir):
    head, good = ",".join(HEADER), "1,Ana,France,H,34000,2024-01-02"
    _write(f"{workdir}/good/a.csv", head, good, "", head, good)
    assert rows(read_delivered(spark, f"{workdir}/good", SCHEMA, HEADER).select("client_id", "name")) == [(1, "Ana")] * 2
    bad = {"header": [head.replace("NOM", "NAME"), good], "order": [",".join(HEADER[::-1]), good], "headless": [good],
           "number": [head, good.replace("1,", "x,", 1)], "empty number": [head, good[1:]], "date": [head, good.replace("-01-", "-13-")],
           "few": [head, "1,Ana"], "many": [head, good + ",more"], "quote": [head, good.replace("Ana", '"Ana"x')],
           "header before line ends": ["ID" + head, good.replace("Ana", '"A\nna"')]}
    for name, lines in bad.items():
        _write(f"{workdir}/{name}/a.csv", *lines)
        _write(f"{workdir}/{name}/b.csv", head, good)
        # Values are checked in columns that aren't selected, too.
        with pytest.raises(Exception, match="(?i)header|malformed"):
            read_delivered(spark, f"{workdir}/{name}", SCHEMA, HEADER).select("country").collect()


def test_large_files_are_read_by_several_tasks(spark, workdir):
    line = '{},"Ana, B",France,H,34000,NULL'
    _write(f"{workdir}/big/a.csv", ",".join(HEADER), *(line.format(i) for i in range(3000)))
    _write(f"{workdir}/broken/a.csv", ",".join(HEADER), *(line.format(i).replace(", ", "\n") for i in range(3000)))
    assert not holds_line_ends(spark, f"{workdir}/big") and holds_line_ends(spark, f"{workdir}/broken")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        for folder, several, name in (("big", True, "Ana, B"), ("broken", False, "Ana\nB")):
            for read in (read_csv_table, read_delivered):
                table = read(spark, f"{workdir}/{folder}", SCHEMA, HEADER, *(["NULL"] if read is read_csv_table else []))
                if read is read_csv_table or several:
                    assert (table.rdd.getNumPartitions() > 5) == several
                assert rows(table.select("client_id", "name")) == sorted([(i, name) for i in range(3000)], key=repr)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _order(key, customer, comment):
    return key, customer, "O", Decimal("1.50"), dt.date(2024, 1, 2), "1-URGENT", "Clerk", 0, comment


def test_order_comments_from_pipe_files(spark, workdir):
    # Made-up customers and orders; the second name of customer 1 is the one used.
    customers = [(1, "Ada", " a, b", 1, "1", Decimal("-0.50"), "AUTO", "c|"), (1, "Bo", "", 1, "1", Decimal("0"), "AUTO", None),
                 (2, "", "x", 0, "1", Decimal("1"), "AUTO", "|")]
    orders = [_order(1, 1, "a|b||"), _order(2, 1, None), _order(3, None, "nobody"), _order(4, 9, "unknown"), _order(5, 2, " |x\r"),
              _order(5, 2, " |x\r")]
    for name, data, schema in (("customers", customers, SHOPPERS), ("orders", orders, SHOPPER_ORDERS)):
        write_pipe_records(spark.createDataFrame(data, schema), f"{workdir}/{name}")
    found = deliveries.order_comments_from_files(spark, f"{workdir}/customers", f"{workdir}/orders")
    assert rows(found) == [("", " |x\r"), ("", " |x\r"), ("Bo", ""), ("Bo", "a|b||")]
    for at, text in ((5, "1|URGENT"), (8, "two\nlines")):
        unfit = list(_order(1, 1, "ok"))
        unfit[at] = text
        with pytest.raises(Exception, match="cannot hold"):
            write_pipe_records(spark.createDataFrame([tuple(unfit)], SHOPPER_ORDERS), f"{workdir}/unfit-{at}")


@pytest.mark.parametrize("line", ["x|1|O|1.50|2024-01-02|p|c|0|hi|", "1|1|O|1.50|2024-01-02|p|c|0|", "1|1|O|1.50|2024-01-02|p|c|0|hi"])
def test_malformed_pipe_lines_fail(spark, workdir, line):
    _write(f"{workdir}/orders/a.tbl", line)
    with pytest.raises(Exception, match="(?i)pipes|cast"):
        read_pipe_table(spark, f"{workdir}/orders", SHOPPER_ORDERS).collect()
