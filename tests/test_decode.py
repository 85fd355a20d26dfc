"""Decoding uploaded CSV and XLSX files, alone and as a Spark job."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from tests.golden import GOLDEN_CSV
from tests.xlsx import build_xlsx

UPLOAD_SCHEMA = "upload_id bigint, export_id string, file_name string, content binary, uploaded_at timestamp_ntz"


def _golden_as_workbook() -> bytes:
    rows = list(csv.reader(io.StringIO(GOLDEN_CSV)))
    out = []
    for i, row in enumerate(rows):
        cells = []
        for j, v in enumerate(row):
            if v == "":
                cells.append(None)
            elif i > 0 and j == 4 and v[:4].isdigit():
                cells.append(dt.datetime.fromisoformat(v))
            else:
                cells.append(v)
        out.append(cells)
    return build_xlsx(out)


def test_folder_of_files_reads_like_uploads(spark, tmp_path):
    (tmp_path / "new").mkdir()
    (tmp_path / "new" / "Analytics_A+B &%41 Co.v2.csv").write_text(GOLDEN_CSV)
    (tmp_path / "Analytics_Northwind.xlsx").write_bytes(_golden_as_workbook())
    from readlens.sources.files import scan_exports

    rows, rejects = scan_exports(spark, str(tmp_path))
    assert rejects.count() == 0
    names = {r[0] for r in rows.select("export_id").distinct().collect()}
    assert names == {"new/Analytics_A+B &%41 Co.v2.csv", "Analytics_Northwind.xlsx"}
    assert rows.count() == 17 + 16
