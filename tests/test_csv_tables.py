"""CSV exports that come back as they were, and that replace each other."""

import tempfile

from tractlens.sources.csv_io import export_tables, read_export, scan_csv, sink_csv

# Made-up cells that a careless reader would split, trim or mix up.
CELLS = [("a,b", 1), ('say "hi"', 2), ("two\nlines", 3), ("\r\nÉ ñ 日本", 4), ("", 5), (None, 6),
         ("  padded ", 7), ("back\\slash\\", 8), ("NULL", 9), ("'", 2**62 + 1)]


def test_cells_come_back_unchanged(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = spark.createDataFrame(CELLS, "name string, id long")
    sink_csv(table, f"{folder}/t.csv")
    text = scan_csv(spark, f"{folder}/t.csv")
    assert sorted((r["name"], int(r["id"])) for r in text.collect() if r["name"] is not None) == \
        sorted(c for c in CELLS if c[0] is not None)
    export_tables(spark, f"{folder}/out", {"t": table.limit(1)})
    export_tables(spark, f"{folder}/out", {"t": table})
    back = read_export(spark, f"{folder}/out", {"t": table})["t"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(CELLS, key=str)
