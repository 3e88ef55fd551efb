"""Records of CSV files: quotes, line breaks, line numbers and rejected records."""

import os

import numpy as np
import pytest

from studgrid.model import SPECS
from studgrid.session import local_path, new_run_dir
from studgrid.sources.store import TableStore
from studgrid.streaming.lines_stream import inventory_parts_stream_ingest

# Made-up extract: line breaks, commas and doubled quotes in names, and bad records between good ones.
CATEGORIES = (
    "id,name\r\n"
    '1,"two\r\nlines, ""quoted"""\r\n'
    "2,NA\r\n"
    '3,mis"placed\r\n'
    "4, plain \r\n"
    '5,"closed" early\r\n'
    '6,"a\n\n""\nb"\r\n'
    "seven,x\r\n"
    '"8","y,z"\r\n'
    '9,""\r\n'
    "10,x,y\r\n"
    '11,"never closed\r\n'
    "12,swallowed\r\n"
)
VALID = {(1, 'two\r\nlines, "quoted"'), (2, "NA"), (4, " plain "), (6, 'a\n\n"\nb'), (8, "y,z"), (9, None)}


def _file(spark, name, text):
    folder = new_run_dir(spark, "records")
    os.makedirs(local_path(folder))
    with open(os.path.join(local_path(folder), name), "w", newline="") as fh:
        fh.write(text)
    return folder


def test_stream_keeps_line_breaks_and_numbers_rejected_lines(spark):
    header = ",".join(SPECS["inventory_parts"].column_names)
    folder = _file(spark, "a.csv", header + '\n1,"p\n1",0,2,false,""\n1,p,0,"2,false,\n')
    store = TableStore(spark, new_run_dir(spark, "records-out"))
    out = inventory_parts_stream_ingest(spark, folder, store, new_run_dir(spark, "records-ck"))
    assert [tuple(r) for r in out.collect()] == [(1, "p\n1", 0, 2, False, "")]
    assert [(r.line_no, r.reason) for r in store.read("quarantine").collect()] == [(4, "misplaced or unclosed quote")]
