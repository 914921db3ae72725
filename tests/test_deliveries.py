"""Deliveries of workbooks of which some are damaged, and versions of tables that share files. All
workbooks, names and codes are made up."""

from __future__ import annotations

import datetime as dt
import os
import zipfile
from xml.sax.saxutils import escape

import pytest
from matricula.plans.load import read_run, write_load
from matricula.session import work_root
from matricula.spec import ENROLMENT_REQUIRED, HIERARCHY_CELLS, INSTITUTION_CELLS
from tests import sheets as S

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_xlsx(path, rows, cut: str | None = None) -> None:
    """A workbook of text cells; its sheet ends before the text ``cut``, if one is given."""
    cells = ["".join(f'<c t="inlineStr"><is><t>{escape(v)}</t></is></c>' if v is not None else "<c/>" for v in row) for row in rows]
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>' + "".join(f"<row>{c}</row>" for c in cells) + "</sheetData></worksheet>"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{R}"><sheets><sheet name="A" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet.split(cut)[0] if cut else sheet)


@pytest.fixture
def inbox(spark, tmp_path):
    """Two good enrolment workbooks, one cut in half, one whose sheet breaks off, one without a column."""
    def enrolments(*codes):
        rows = [S.student(f"S{c}", code_inscription=c, id_parcours="P1") for c in codes]
        return [list(ENROLMENT_REQUIRED), *[[r.get(c) for c in ENROLMENT_REQUIRED] for r in rows]]

    write_xlsx(tmp_path / "inst.xlsx", [INSTITUTION_CELLS, ["I1", "Université Une", "Public"]])
    hierarchy = S.hierarchy(spark).select(*HIERARCHY_CELLS).collect()
    write_xlsx(tmp_path / "meta.xlsx", [HIERARCHY_CELLS, *hierarchy])
    write_xlsx(tmp_path / "a.xlsx", enrolments("E1", "E2"))
    write_xlsx(tmp_path / "b.xlsx", enrolments("E3", "E1"))
    write_xlsx(tmp_path / "empty.xlsx", enrolments())
    write_xlsx(tmp_path / "half.xlsx", enrolments("E4"))
    os.truncate(tmp_path / "half.xlsx", os.path.getsize(tmp_path / "half.xlsx") // 2)
    write_xlsx(tmp_path / "torn.xlsx", enrolments("E5", "E6", "E7"), cut="E7")
    write_xlsx(tmp_path / "short.xlsx", [r[1:] for r in enrolments("E8")])
    kinds = {"inst": "institutions", "meta": "metadonnees"} | dict.fromkeys(["a", "b", "empty", "half", "torn", "short"], "inscriptions")
    rows = [(f"{n}.xlsx", kind, dt.datetime(2020, 9, 1 + i)) for i, (n, kind) in enumerate(kinds.items())]
    return str(tmp_path), spark.createDataFrame(rows, "src_file string, sheet_kind string, received_at timestamp")


def test_a_small_delivery_writes_only_what_it_changes(spark, tmp_path):
    rows = [S.student(f"S{i:03}", code_inscription=f"E{i:03}", mail=f"{i}@example.org") for i in range(200)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files a table
    try:
        write_load(spark, S.sheets(spark, rows), f"{tmp_path}/run1")
        current, paths = read_run(spark, f"{tmp_path}/run1")
        more = [S.student("S007", code_inscription="E007", mail="new@example.org"), S.student("S999", code_inscription="E999")]
        write_load(spark, S.sheets(spark, more), f"{tmp_path}/run2", current, paths)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    tables, after = read_run(spark, f"{tmp_path}/run2")
    before = current["etudiants"].inputFiles()
    shared = set(before) & set(tables["etudiants"].inputFiles())
    assert len(shared) == len(before) - 1 > 1
    written = {r.code_etudiant for r in spark.read.parquet(f"{tmp_path}/run2/etudiants").collect()}
    assert {"S007", "S999"} <= written and len(written) < 110
    students = {r.code_etudiant: r.mail for r in tables["etudiants"].collect()}
    assert students == {f"S{i:03}": f"{i}@example.org" for i in range(200)} | {"S007": "new@example.org", "S999": None}
    assert tables["inscriptions"].count() == tables["inscriptions"].select("code_inscription").distinct().count() == 201
    # A delivery without any row leaves every version as it is.
    write_load(spark, S.sheets(spark, []), f"{tmp_path}/run3", tables, after)
    last, _ = read_run(spark, f"{tmp_path}/run3")
    assert sorted(last["etudiants"].inputFiles()) == sorted(tables["etudiants"].inputFiles())


def written_folders(spark) -> int:
    root = work_root(spark).removeprefix("file:")
    return sum("_SUCCESS" in files for _, _, files in os.walk(root))


def test_a_load_into_empty_tables_writes_each_result_once(spark, sf_small):
    from matricula.plans import loading

    loading._CACHE.clear()
    before = written_folders(spark)
    assert loading.enrolment_load_summary(spark, sf_small).count() == 6
    assert 0 < written_folders(spark) - before <= 10
    between = written_folders(spark)
    loading.enrolment_load_summary(spark, sf_small).count()
    assert written_folders(spark) == between
