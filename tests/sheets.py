"""Small hand-made sheets for rule tests. Names, codes and personal details are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from matricula.plans.load import Sheets
from matricula.spec import ENROLMENT_CELLS, HIERARCHY_CELLS

T0 = dt.datetime(2020, 9, 1, 8, 0, 0)


def institutions(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows if rows is not None else [("I1", "Université Une", "Public")]
    data = [("institutions.xlsx", i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(
        data, "src_file string, src_row bigint, institution_id string, institution_nom string, institution_type string"
    )


def hierarchy(spark: SparkSession, rows=None) -> DataFrame:
    base = dict(
        institution_id="I1", composante="C1", label_composante="Faculté", domaine="D1", label_domaine="Sciences",
        id_mention="M1", mention="MATH", label_mention="Mathématiques", id_parcours="P1", parcours="FD",
        label_parcours="Fondamental", date_creation="2010", date_fin=None,
    )
    rows = rows if rows is not None else [{}, {"id_parcours": "P2", "parcours": "PRO"}]
    data = []
    for i, r in enumerate(rows):
        cell = {**base, **r}
        data.append(("metadonnees.xlsx", i, *[cell[c] for c in HIERARCHY_CELLS]))
    schema = "src_file string, src_row bigint, " + ", ".join(f"{c} string" for c in HIERARCHY_CELLS)
    return spark.createDataFrame(data, schema)


def student(code: str, **extra) -> dict:
    cell = dict(
        code_etudiant=code, annee_universitaire="2020-2021", id_parcours_caractere="P1", niveau="L1",
        formation="FI", nom="RAKOTO", prenoms="Jean", sexe="M", naissance_date="01/02/2000",
        bacc_annee="2019", cin_date="2019-05-06", mail=None, adresse="Lot 1",
    )
    cell.update(extra)
    return cell


def enrolments(spark: SparkSession, rows: list[dict], received=None) -> DataFrame:
    """Rows as dicts of cells (plus optional src_file, src_row, received_at)."""
    data = []
    for i, r in enumerate(rows):
        r = dict(r)
        src_file = r.pop("src_file", "inscriptions_A.xlsx")
        src_row = r.pop("src_row", i)
        received_at = r.pop("received_at", received or T0)
        data.append((src_file, src_row, received_at, *[r.get(c) for c in ENROLMENT_CELLS]))
    schema = "src_file string, src_row bigint, received_at timestamp, " + ", ".join(f"{c} string" for c in ENROLMENT_CELLS)
    return spark.createDataFrame(data, schema)


def sheets(spark: SparkSession, enrol_rows: list[dict], inst_rows=None, hier_rows=None) -> Sheets:
    return Sheets(institutions(spark, inst_rows), hierarchy(spark, hier_rows), enrolments(spark, enrol_rows))
