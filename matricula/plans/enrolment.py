"""Enrolment stage: academic years, then students, then enrolments, from the
enrolment sheet (one row per enrolment, the student's details repeated on each).

Bad rows are quarantined one by one and never stop the stage. Rows are ordered by
arrival: ``received_at`` of their workbook, then ``src_file``, then ``src_row``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.dates import parse_date_dayfirst
from matricula.functions.numbers import nullable_int, nullable_int_error
from matricula.functions.text import clean_text, normalize_key, normalize_nulls, over_limit_columns
from matricula.operators.checks import check_foreign_keys, first_holder, held_by_stored
from matricula.operators.dedup import tag_extreme
from matricula.plans.entities import EntityLoad, empty_counts, keep_first_load
from matricula.sources.tables import enrolment_order, with_row_id
from matricula.functions.headers import conform_frame
from matricula.spec import (
    ANNEES,
    ENROLMENT_CELLS,
    ENROLMENT_KEYS,
    ENROLMENT_OPTIONAL,
    ENROLMENT_REQUIRED,
    ETUDIANTS,
    INSCRIPTIONS,
    STUDENT_TEXT,
)

DATE_CELLS = ("naissance_date", "cin_date")


def _empty_array():
    return F.array().cast("array<string>")


def stage_enrolments(enrolment_sheet: DataFrame) -> DataFrame:
    """Tokens to NULL, the track cell renamed ``id_parcours`` and key-normalized, the two
    date cells parsed day-first; every other cell keeps its text (nothing trimmed).

    A sheet whose track column is plainly ``id_parcours`` is read the same way; missing
    optional columns read as NULL; a missing required column raises before any work.
    """
    sheet = with_row_id(enrolment_sheet)
    if "id_parcours_caractere" not in sheet.columns and "id_parcours" in sheet.columns:
        sheet = sheet.withColumnRenamed("id_parcours", "id_parcours_caractere")
    required = [("id_parcours_caractere" if c == "id_parcours" else c) for c in ENROLMENT_REQUIRED]
    sheet = conform_frame(sheet, required, ENROLMENT_OPTIONAL)
    cells = []
    for c in ENROLMENT_CELLS:
        if c == "id_parcours_caractere":
            cells.append(normalize_key(c).alias("id_parcours"))
        elif c in DATE_CELLS:
            cells.append(parse_date_dayfirst(c).alias(c))
        else:
            cells.append(normalize_nulls(c).alias(c))
    return sheet.select("src_file", "src_row", "received_at", *cells, "_row_id")


def year_load(staged: DataFrame) -> EntityLoad:
    """Distinct cleaned years of every row (rows with other keys missing included).

    A year longer than its column is a ``data`` reject, positioned at its first row; any
    other value is accepted as written.
    """
    years = (
        staged.select(normalize_key("annee_universitaire").alias("annee"), enrolment_order().alias("_order"))
        .where(F.col("annee").isNotNull())
        .groupBy("annee")
        .agg(F.min("_order").alias("_order"))
    )
    data = over_limit_columns(ANNEES.limits)
    rows = years.select(
        "annee",
        "_order",
        F.lit(None).cast("string").alias("description"),
        F.col("_order.src_file").alias("src_file"),
        F.col("_order.src_row").alias("src_row"),
        F.when(F.size(data) > 0, F.lit("data")).otherwise(F.lit("accepted")).alias("_status"),
        F.when(F.size(data) > 0, data).otherwise(_empty_array()).alias("_columns"),
    )
    return EntityLoad(ANNEES, rows, empty_counts(staged.sparkSession))


def student_rows(staged: DataFrame) -> DataFrame:
    """The student columns of every row: text cleaned, dates as staged, bacc_annee as int."""
    cols = [normalize_key("code_etudiant").alias("code_etudiant")]
    for spec_col in ETUDIANTS.columns[1:]:
        name = spec_col.name
        if name in STUDENT_TEXT:
            cols.append(clean_text(name).alias(name))
        elif name == "bacc_annee":
            cols.append(nullable_int(name).alias(name))
        else:
            cols.append(F.col(name))
    return staged.select(
        *cols,
        F.col("bacc_annee").alias("_raw_bacc_annee"),
        "src_file",
        "src_row",
        enrolment_order().alias("_order"),
    )


def student_load(staged: DataFrame) -> EntityLoad:
    """First row per cleaned student code; a bad first row is rejected without replacement."""
    load = keep_first_load(
        ETUDIANTS, student_rows(staged), int_errors={"bacc_annee": nullable_int_error("_raw_bacc_annee")}
    )
    load.rows = load.rows.drop("_raw_bacc_annee")
    return load


def staged_keys() -> list:
    """The five keys of a staged row, normalized; staging has done so with the track key, and a
    second pass could take a padded token that the first left for missing."""
    return [F.col(k) if k == "id_parcours" else normalize_key(k).alias(k) for k in ENROLMENT_KEYS]


def enrolment_rows(staged: DataFrame) -> DataFrame:
    """The five keys (normalized) and the cleaned study mode of every row, with position."""
    return staged.select(
        *staged_keys(),
        clean_text("formation").alias("formation"),
        "src_file",
        "src_row",
        "received_at",
        enrolment_order().alias("_order"),
    )


def enrolment_statuses(
    staged: DataFrame,
    student_keys: DataFrame,
    year_keys: DataFrame,
    track_keys: DataFrame,
    stored: DataFrame | None = None,
    materialize=None,
) -> DataFrame:
    """One status per enrolment row (see ``matricula.plans.entities``).

    Parents are the given key sets (stored plus newly accepted). With ``stored``, a
    tuple held by a stored row under another code blocks a row before superseding is
    decided, and stored rows keep their tuples for the whole load. Superseding keeps the
    last valid row per code; of the survivors, the first per unique tuple holds it.
    Rows missing a key are set aside before any join, so NULL keys never meet in one
    partition. ``materialize(name, df)`` (optional) persists the checked rows once, so
    the keep-last and first-holder passes do not each redo the parent joins, and the keys that several
    rows share, so that Spark knows how few they are and broadcasts them. The
    year and track key sets hold one row per year or track; Spark broadcasts them while their
    measured size allows, so the sheet is not shuffled for them. The joins carry a row's place once,
    in ``_order``.
    """
    materialize = materialize or (lambda name, df: df)
    place = ("src_file", "src_row", "received_at")
    rows = enrolment_rows(staged).drop(*place)
    skip = F.lit(False)
    for k in ENROLMENT_KEYS:
        skip = skip | F.col(k).isNull()
    rows = rows.withColumn("_skip", skip)
    skipped = rows.where("_skip").select(
        *[c for c in rows.columns if c != "_skip"],
        _empty_array().alias("_data"),
        _empty_array().alias("_fk"),
        F.lit("skipped").alias("_status"),
        _empty_array().alias("_columns"),
        F.lit(None).cast("string").alias("_holder"),
        F.lit(None).cast("boolean").alias("_last"),
    )

    keyed = rows.where(~F.col("_skip")).drop("_skip").withColumn("_data", over_limit_columns(INSCRIPTIONS.limits))
    keyed = check_foreign_keys(
        keyed,
        [
            ("code_etudiant", student_keys),
            ("annee_universitaire", year_keys),
            ("id_parcours", track_keys),
        ],
    )
    early = F.when(F.size("_data") > 0, F.lit("data")).when(F.size("_fk") > 0, F.lit("fk"))
    keyed = keyed.withColumn("_early", early)
    tuple_cols = list(INSCRIPTIONS.unique)
    if stored is not None:
        keyed = held_by_stored(keyed, stored, "code_inscription", tuple_cols)
        keyed = keyed.withColumn(
            "_stored_holder", F.when(F.col("_early").isNull(), F.col("_stored_holder"))
        )
    else:
        keyed = keyed.withColumn("_stored_holder", F.lit(None).cast("string"))
    keyed = materialize("_checked_inscriptions", keyed)
    valid = F.col("_early").isNull() & F.col("_stored_holder").isNull()
    # Few rows share their code or tuple with another valid one. Only these are compared; a hash that
    # two different keys happen to have adds rows to compare, no more.
    hashes = {"_code": F.xxhash64("code_inscription"), "_tuple": F.xxhash64(*tuple_cols)}
    shared = keyed.where(valid).select(F.explode(F.array(*hashes.values())).alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
    shared = materialize("_shared_keys", shared.where("n > 1").select("hash"))
    for name, key_hash in hashes.items():
        keyed = keyed.withColumn(name, key_hash).join(shared.select(F.col("hash").alias(name), F.lit(True).alias(f"{name}_shared")), name, "left")
    compared = valid & (F.col("_code_shared") | F.col("_tuple_shared"))
    keyed = keyed.withColumn("_compared", F.coalesce(compared, F.lit(False))).drop(*hashes, *[f"{name}_shared" for name in hashes])
    alone = keyed.where("NOT _compared").withColumns({"_last": F.when(valid, True), "_holds": F.when(valid, True)})
    keyed = tag_extreme(keyed.where("_compared"), ["code_inscription"], "_order", "_last", agg=F.max)
    keyed = first_holder(keyed, tuple_cols, "_order", F.col("_last")).unionByName(alone).drop("_compared")
    status = F.coalesce(
        F.col("_early"),
        F.when(F.col("_stored_holder").isNotNull(), F.lit("unique")),
        F.when(F.col("_last") == F.lit(False), F.lit("superseded")),
        F.when(F.col("_holds") == F.lit(False), F.lit("unique")),
        F.lit("accepted"),
    )
    columns = (
        F.when(status == "data", F.col("_data"))
        .when(status == "fk", F.col("_fk"))
        .when(status == "unique", F.array_sort(F.array(*[F.lit(c) for c in tuple_cols])))
        .otherwise(_empty_array())
    )
    keyed = keyed.withColumn("_status", status).withColumn("_columns", columns)
    keyed = keyed.withColumn("_holder", F.col("_stored_holder"))
    keyed = keyed.drop("_early", "_stored_holder", "_holds")
    return keyed.unionByName(skipped).withColumns({c: F.col(f"_order.{c}") for c in place})


def enrolment_load(
    staged: DataFrame,
    student_keys: DataFrame,
    year_keys: DataFrame,
    track_keys: DataFrame,
    stored: DataFrame | None = None,
    materialize=None,
) -> EntityLoad:
    rows = enrolment_statuses(staged, student_keys, year_keys, track_keys, stored, materialize)
    return EntityLoad(INSCRIPTIONS, rows, empty_counts(staged.sparkSession))
