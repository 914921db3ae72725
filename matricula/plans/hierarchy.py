"""Hierarchy stage: institutions, then faculties, domains, programmes and tracks.

The institution sheet and the academic hierarchy sheet are small and fixed, so these
plans are cheap; their results are the parents every enrolment is checked against.
Two groups are all-or-nothing: institutions alone, then the four tables read from the
hierarchy sheet together. Deciding a group is the one driver-side step: an emptiness
check on its reject rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matricula.functions.numbers import nullable_int, nullable_int_error
from matricula.functions.text import clean_text, normalize_key, normalize_nulls
from matricula.plans.entities import EntityLoad, empty_counts, keep_first_load
from matricula.sinks.store import Checkpointer
from matricula.sources.tables import sheet_order, with_row_id
from matricula.spec import (
    COMPOSANTES,
    DOMAINES,
    HIERARCHY_CELLS,
    HIERARCHY_GROUP_2,
    HIERARCHY_KEYS,
    INSTITUTIONS,
    MENTIONS,
    PARCOURS,
    TABLES,
)



def _null_str():
    return F.lit(None).cast("string")


def stage_metadata(hierarchy_sheet: DataFrame) -> DataFrame:
    """The hierarchy sheet with tokens turned to NULL and its five keys normalized."""
    sheet = with_row_id(hierarchy_sheet)
    cells = [
        (normalize_key(c) if c in HIERARCHY_KEYS else normalize_nulls(c)).alias(c) for c in HIERARCHY_CELLS
    ]
    return sheet.select("src_file", "src_row", *cells, "_row_id")


def _position(df: DataFrame) -> list:
    return [F.col("src_file"), F.col("src_row"), sheet_order().alias("_order")]


def institution_rows(institution_sheet: DataFrame) -> DataFrame:
    sheet = with_row_id(institution_sheet)
    return sheet.select(
        normalize_key("institution_id").alias("id_institution"),
        clean_text("institution_nom").alias("nom"),
        clean_text("institution_type").alias("type_institution"),
        _null_str().alias("description"),
        *_position(sheet),
    )


def load_institutions(institution_sheet: DataFrame, stored: DataFrame | None = None) -> EntityLoad:
    """First row per id; name and type are NOT NULL, the name is unique."""
    return keep_first_load(
        INSTITUTIONS, institution_rows(institution_sheet), not_null=("nom", "type_institution"), stored=stored
    )


def faculty_rows(staged: DataFrame) -> DataFrame:
    return staged.select(
        F.col("composante").alias("code"),
        clean_text("label_composante").alias("label"),
        _null_str().alias("description"),
        F.col("institution_id").alias("id_institution"),
        *_position(staged),
    )


def load_faculties(staged: DataFrame, institution_keys: DataFrame) -> EntityLoad:
    """First row per faculty code, checked for length and for its institution."""
    return keep_first_load(COMPOSANTES, faculty_rows(staged), fks=[("id_institution", institution_keys)])


def domain_rows(staged: DataFrame) -> DataFrame:
    return staged.select(
        F.col("domaine").alias("code"),
        clean_text("label_domaine").alias("label"),
        _null_str().alias("description"),
        *_position(staged),
    )


def load_domains(staged: DataFrame) -> EntityLoad:
    """First row per field-of-study code with its label."""
    return keep_first_load(DOMAINES, domain_rows(staged))


def programme_rows(staged: DataFrame) -> DataFrame:
    return staged.select(
        F.col("id_mention"),
        clean_text("mention").alias("code_mention"),
        clean_text("label_mention").alias("label"),
        _null_str().alias("description"),
        F.col("composante").alias("composante_code"),
        F.col("domaine").alias("domaine_code"),
        *_position(staged),
    )


def load_programmes(staged: DataFrame, faculty_keys: DataFrame, domain_keys: DataFrame) -> EntityLoad:
    """First row per id_mention, with its faculty and field of study as parents."""
    return keep_first_load(
        MENTIONS,
        programme_rows(staged),
        fks=[("composante_code", faculty_keys), ("domaine_code", domain_keys)],
    )


def track_rows(staged: DataFrame) -> DataFrame:
    """The track columns under their target names, years still as text cells."""
    return staged.select(
        F.col("id_parcours"),
        clean_text("parcours").alias("code_parcours"),
        clean_text("label_parcours").alias("label"),
        _null_str().alias("description"),
        F.col("id_mention").alias("mention_id"),
        F.col("date_creation").alias("_raw_date_creation"),
        F.col("date_fin").alias("_raw_date_fin"),
        *_position(staged),
    )


def load_tracks(staged: DataFrame, mention_keys: DataFrame) -> EntityLoad:
    """First row per id_parcours; skipped when that row has no programme; two integer years."""
    rows = track_rows(staged)
    rows = rows.withColumn("date_creation", nullable_int("_raw_date_creation")).withColumn(
        "date_fin", nullable_int("_raw_date_fin")
    )
    load = keep_first_load(
        PARCOURS,
        rows,
        skip_after_dedup=("mention_id",),
        int_errors={
            "date_creation": nullable_int_error("_raw_date_creation"),
            "date_fin": nullable_int_error("_raw_date_fin"),
        },
        fks=[("mention_id", mention_keys)],
    )
    load.rows = load.rows.drop("_raw_date_creation", "_raw_date_fin")
    return load


def keys_of(*tables: DataFrame | None, key: str) -> DataFrame:
    """Union of the key column of several tables (stored plus newly accepted)."""
    parts = [t.select(F.col(key).alias("key")) for t in tables if t is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def empty_load(spark: SparkSession, name: str) -> EntityLoad:
    spec = TABLES[name]
    schema = spec.schema.add("_status", T.StringType()).add("_columns", T.ArrayType(T.StringType()))
    schema = schema.add("src_file", T.StringType()).add("src_row", T.LongType())
    return EntityLoad(spec, spark.createDataFrame([], schema), empty_counts(spark))


@dataclass
class HierarchyLoad:
    """The five hierarchy loads, which of them were written, and the tables after the stage."""

    loads: dict[str, EntityLoad]
    written: dict[str, bool]
    tables: dict[str, DataFrame] = field(default_factory=dict)


def load_hierarchy(
    spark: SparkSession,
    institution_sheet: DataFrame,
    hierarchy_sheet: DataFrame,
    current: dict[str, DataFrame],
    materialize=None,
    unreadable: frozenset[str] = frozenset(),
) -> HierarchyLoad:
    """Run both all-or-nothing groups over the tables in ``current``.

    Foreign keys see stored plus newly accepted parents. A group with any reject writes
    nothing; if institutions fail, the stage stops and the other tables read nothing.
    ``unreadable`` names kinds of workbook (``institutions``, ``metadonnees``) of which one is damaged or
    lacks columns; that cancels the kind's group like a reject.
    ``materialize`` (see ``matricula.sinks.store``) persists results and returns them re-read, so
    children are checked against the written parent rather than its whole lineage.
    """
    materialize = materialize or Checkpointer(spark)
    tables = dict(current)
    loads: dict[str, EntityLoad] = {}
    written: dict[str, bool] = {}

    inst = load_institutions(institution_sheet, stored=current["institutions"])
    inst.rows = materialize("_rows_institutions", inst.rows)
    loads["institutions"] = inst
    if "institutions" in unreadable or not inst.rejects().isEmpty():
        written["institutions"] = False
        for name in HIERARCHY_GROUP_2:
            loads[name] = empty_load(spark, name)
            written[name] = False
        return HierarchyLoad(loads, written, tables)

    tables["institutions"] = materialize.merge(current["institutions"], inst.accepted(), INSTITUTIONS)
    written["institutions"] = True

    staged = stage_metadata(hierarchy_sheet)
    fac = load_faculties(staged, keys_of(tables["institutions"], key="id_institution"))
    fac.rows = materialize("_rows_composantes", fac.rows)
    dom = load_domains(staged)
    dom.rows = materialize("_rows_domaines", dom.rows)
    men = load_programmes(
        staged,
        keys_of(current["composantes"], fac.accepted(), key="code"),
        keys_of(current["domaines"], dom.accepted(), key="code"),
    )
    men.rows = materialize("_rows_mentions", men.rows)
    par = load_tracks(staged, keys_of(current["mentions"], men.accepted(), key="id_mention"))
    par.rows = materialize("_rows_parcours", par.rows)
    group = {"composantes": fac, "domaines": dom, "mentions": men, "parcours": par}
    loads.update(group)

    rejects = None
    for load in group.values():
        rejects = load.rejects() if rejects is None else rejects.unionByName(load.rejects())
    ok = "metadonnees" not in unreadable and rejects.isEmpty()
    for name, load in group.items():
        written[name] = ok
        if ok:
            tables[name] = materialize.merge(current[name], load.accepted(), TABLES[name])
    return HierarchyLoad(loads, written, tables)
