"""Cleaning and staging jobs over the raw sheets, before anything is loaded.

Each job takes the session and the folder holding the staged sheets and returns a
DataFrame; all work stays in built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.functions.dates import DATE_FORMATS, date_format_class, parse_date_dayfirst
from matricula.functions.headers import (
    alias_track_column,
    header_collisions,
    normalize_header,
    normalize_header_list,
    track_source,
)
from matricula.functions.numbers import nullable_int, nullable_int_error
from matricula.functions.text import clean_text, is_missing_token, normalize_key, normalize_nulls
from matricula.operators.dedup import keep_first, keep_last
from matricula.operators.ordering import dense_ranks
from matricula.plans import duck as _d
from matricula.plans.enrolment import stage_enrolments, staged_keys
from matricula.plans.hierarchy import stage_metadata
from matricula.sources.tables import enrolment_order, read_sheet, read_table
from matricula.spec import ENROLMENT_CELLS, ENROLMENT_KEYS, ENROLMENT_OPTIONAL, ENROLMENT_REQUIRED, ETUDIANTS

# Length limits of the enrolment sheet's cells in their target columns; dates and the
# integer bacc_annee have none.
CELL_LIMITS: dict[str, int] = {
    "code_inscription": 50,
    "code_etudiant": 50,
    "annee_universitaire": 9,
    "id_parcours_caractere": 50,
    "niveau": 20,
    "formation": 20,
    **{k: v for k, v in ETUDIANTS.limits.items() if k != "code_etudiant"},
}


def _enrolment_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    files = read_table(spark, folder, "sheet_files")
    return files.where(F.col("sheet_kind") == "inscriptions").select(
        "src_file", normalize_header_list("headers").alias("_names")
    )


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Every workbook's first-row headers as column names (lower case, spaces to '_')."""
    files = read_table(spark, folder, "sheet_files")
    return files.select("src_file", F.posexplode("headers").alias("_pos", "header")).select(
        "src_file",
        (F.col("_pos") + 1).cast("int").alias("ordinal"),
        "header",
        normalize_header("header").alias("column_name"),
    )


def alias_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each enrolment workbook's resolved track column and its final column names."""
    wb = _enrolment_workbooks(spark, folder)
    return wb.select("src_file", track_source("_names").alias("track_source"), alias_track_column("_names").alias("columns"))


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each enrolment workbook's missing required and optional columns and colliding names."""
    wb = _enrolment_workbooks(spark, folder).withColumn("_cols", alias_track_column("_names"))
    req = F.array(*[F.lit(c) for c in sorted(ENROLMENT_REQUIRED)])
    opt = F.array(*[F.lit(c) for c in sorted(ENROLMENT_OPTIONAL)])
    out = wb.select(
        "src_file",
        F.array_except(req, F.col("_cols")).alias("missing_required"),
        F.array_except(opt, F.col("_cols")).alias("missing_optional"),
        header_collisions(F.col("_cols")).alias("collisions"),
    )
    bad = (F.size("missing_required") > 0) | (F.size("collisions") > 0)
    return out.withColumn("status", F.when(bad, F.lit("error")).otherwise(F.lit("ok")))


def normalize_nulls_job(spark: SparkSession, folder: str) -> DataFrame:
    """The enrolment sheet with every missing-value token turned into NULL."""
    sheet = read_table(spark, folder, "enrolment_sheet")
    return sheet.select("src_file", "src_row", "received_at", *[normalize_nulls(c).alias(c) for c in ENROLMENT_CELLS])


def _distinct_cells(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    sheet = read_table(spark, folder, "enrolment_sheet")
    parts = [sheet.select(F.col(c).alias("raw")) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("raw").isNotNull()).distinct()


def clean_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """clean_text of each distinct given-names cell."""
    return _distinct_cells(spark, folder, "prenoms").select("raw", clean_text("raw").alias("cleaned"))


def normalize_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """normalize_key of each distinct student-code cell."""
    return _distinct_cells(spark, folder, "code_etudiant").select("raw", normalize_key("raw").alias("key"))


def parse_date_dayfirst_job(spark: SparkSession, folder: str) -> DataFrame:
    """parse_date_dayfirst of each distinct birth-date or ID-card-date cell."""
    return _distinct_cells(spark, folder, "naissance_date", "cin_date").select(
        "raw", parse_date_dayfirst("raw").alias("parsed")
    )


def nullable_int_job(spark: SparkSession, folder: str) -> DataFrame:
    """nullable_int of each distinct school-leaving-year cell, with its error class."""
    return _distinct_cells(spark, folder, "bacc_annee").select(
        "raw", nullable_int("raw").alias("value"), nullable_int_error("raw").alias("error")
    )


def project_entity(spark: SparkSession, folder: str) -> DataFrame:
    """The track columns of the hierarchy sheet under their target names, uncleaned."""
    sheet = read_table(spark, folder, "hierarchy_sheet")
    return sheet.select(
        "src_file",
        "src_row",
        "id_parcours",
        F.col("parcours").alias("code_parcours"),
        F.col("label_parcours").alias("label"),
        F.col("id_mention").alias("mention_id"),
        "date_creation",
        "date_fin",
    )


def stage_metadata_job(spark: SparkSession, folder: str) -> DataFrame:
    """The staged hierarchy sheet: tokens to NULL, five keys normalized."""
    return stage_metadata(read_sheet(spark, folder, "hierarchy_sheet")).drop("_row_id")


def stage_enrolments_job(spark: SparkSession, folder: str) -> DataFrame:
    """The staged enrolment sheet: tokens to NULL, track key aliased and normalized, dates parsed."""
    return stage_enrolments(read_sheet(spark, folder, "enrolment_sheet")).drop("_row_id")


def require_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolment rows whose five required keys are all present after normalization."""
    staged = stage_enrolments(read_sheet(spark, folder, "enrolment_sheet"))
    keys = staged.select("src_file", "src_row", *staged_keys())
    return keys.na.drop(subset=list(ENROLMENT_KEYS))


def source_position(spark: SparkSession, folder: str) -> DataFrame:
    """A global position for every enrolment row: workbook arrival order, then row.

    Positions rank the distinct (received_at, src_file, src_row) triples, workbook
    numbers the distinct (received_at, src_file) pairs, so exact copies share a position and
    the result does not depend on how the table is split.
    """
    sheet = read_table(spark, folder, "enrolment_sheet").select("src_file", "src_row", "received_at")
    workbook = ["received_at", "src_file"]
    return dense_ranks(sheet, workbook_seq=workbook, position=[*workbook, "src_row"])


def distinct_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned study levels found in the enrolment sheet."""
    sheet = read_table(spark, folder, "enrolment_sheet")
    return sheet.select(normalize_key("niveau").alias("niveau")).where(F.col("niveau").isNotNull()).distinct()


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first row per cleaned student code in arrival order, its cells unchanged."""
    sheet = read_sheet(spark, folder, "enrolment_sheet")
    rows = sheet.select(
        normalize_key("code_etudiant").alias("code_etudiant"),
        "src_file",
        "src_row",
        "mail",
        "adresse",
        "nom",
        enrolment_order().alias("_order"),
    )
    return keep_first(rows, "code_etudiant", F.col("_order")).drop("_order")


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """The last row per cleaned enrolment code in arrival order, with no validity check."""
    sheet = read_sheet(spark, folder, "enrolment_sheet")
    rows = sheet.select(
        normalize_key("code_inscription").alias("code_inscription"),
        "src_file",
        "src_row",
        "niveau",
        "id_parcours_caractere",
        enrolment_order().alias("_order"),
    )
    return keep_last(rows, "code_inscription", F.col("_order")).drop("_order")


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell column of the enrolment sheet: missing, token and padded cells, distinct
    cleaned values, longest value and values over the target limit.

    The 22 columns are unpivoted into (column_name, cell) pairs, then aggregated once;
    the distinct count is a two-level aggregation, so no column's values meet in one task.
    """
    sheet = read_table(spark, folder, "enrolment_sheet")
    long = sheet.unpivot([], list(ENROLMENT_CELLS), "column_name", "cell")
    limits = F.create_map(*[x for c, n in CELL_LIMITS.items() for x in (F.lit(c), F.lit(n))])
    cleaned = clean_text("cell")
    long = long.select(
        "column_name",
        "cell",
        cleaned.alias("cleaned"),
        limits[F.col("column_name")].alias("_limit"),
    )
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("cell").isNull()).alias("null_cells"),
        F.count_if(is_missing_token("cell")).alias("token_cells"),
        F.count_if(F.col("cleaned").isNotNull() & (F.col("cleaned") != F.col("cell"))).alias("padded_cells"),
        F.count_distinct("cleaned").alias("distinct_values"),
        F.max(F.char_length("cleaned")).cast("int").alias("max_length"),
        F.when(
            F.first("_limit", ignorenulls=True).isNotNull(),
            F.count_if(F.char_length("cleaned") > F.col("_limit")),
        ).alias("over_limit"),
    ).select(
        "column_name",
        *[F.col(c).cast("bigint").alias(c) for c in ("cells", "null_cells", "token_cells", "padded_cells", "distinct_values")],
        "max_length",
        F.col("over_limit").cast("bigint").alias("over_limit"),
    )


def date_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How each of the two date columns is written: counts per accepted format, missing
    and unparseable cells, all twelve (column, format) pairs."""
    sheet = read_table(spark, folder, "enrolment_sheet")
    long = sheet.unpivot([], ["naissance_date", "cin_date"], "column_name", "cell")
    counts = long.groupBy("column_name", date_format_class("cell").alias("format")).agg(
        F.count(F.lit(1)).alias("n")
    )
    classes = ["missing", *[name for name, _, _ in DATE_FORMATS], "unparseable"]
    grid = spark.createDataFrame(
        [(c, f) for c in ("naissance_date", "cin_date") for f in classes], "column_name string, format string"
    )
    return grid.join(counts, ["column_name", "format"], "left").select(
        "column_name", "format", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


# DuckDB SQL stating the expected results of the jobs above, over the sheets registered as views.

_CELLS = list(ENROLMENT_CELLS)
NULL_TOKEN_CELLS_SQL = (
    "SELECT src_file, src_row, received_at, " + ", ".join(f"{_d.nulls(c)} AS {c}" for c in _CELLS) + " FROM enrolment_sheet"
)
CLEANED_GIVEN_NAMES_SQL = (
    f"SELECT DISTINCT prenoms AS raw, {_d.clean('prenoms')} AS cleaned FROM enrolment_sheet WHERE prenoms IS NOT NULL"
)
NORMALIZED_STUDENT_CODES_SQL = (
    f"SELECT DISTINCT code_etudiant AS raw, {_d.key('code_etudiant')} AS key FROM enrolment_sheet WHERE code_etudiant IS NOT NULL"
)
PARSED_DATES_SQL = f"""SELECT raw, {_d.parse_date('raw')} AS parsed FROM (
  SELECT naissance_date AS raw FROM enrolment_sheet UNION SELECT cin_date FROM enrolment_sheet) WHERE raw IS NOT NULL"""
PARSED_BACC_YEARS_SQL = f"""SELECT raw, {_d.int_value('raw')} AS value, {_d.int_error('raw')} AS error
FROM (SELECT DISTINCT bacc_annee AS raw FROM enrolment_sheet WHERE bacc_annee IS NOT NULL)"""
KEYED_ENROLMENT_ROWS_SQL = f"""SELECT * FROM (SELECT src_file, src_row, {_d.key('code_inscription')} AS code_inscription,
  {_d.key('code_etudiant')} AS code_etudiant, {_d.key('annee_universitaire')} AS annee_universitaire,
  {_d.key('id_parcours_caractere')} AS id_parcours, {_d.key('niveau')} AS niveau FROM enrolment_sheet)
WHERE code_inscription IS NOT NULL AND code_etudiant IS NOT NULL AND annee_universitaire IS NOT NULL
  AND id_parcours IS NOT NULL AND niveau IS NOT NULL"""
FIRST_ROW_PER_STUDENT_SQL = f"""SELECT code_etudiant, src_file, src_row, mail, adresse, nom FROM (
  SELECT {_d.key('code_etudiant')} AS code_etudiant, src_file, src_row, mail, adresse, nom,
         row_number() OVER (PARTITION BY {_d.key('code_etudiant')} ORDER BY received_at, src_file, src_row) AS rn
  FROM enrolment_sheet) WHERE rn = 1 AND code_etudiant IS NOT NULL"""
LAST_ROW_PER_ENROLMENT_SQL = f"""SELECT code_inscription, src_file, src_row, niveau, id_parcours_caractere FROM (
  SELECT {_d.key('code_inscription')} AS code_inscription, src_file, src_row, niveau, id_parcours_caractere,
         row_number() OVER (PARTITION BY {_d.key('code_inscription')} ORDER BY received_at DESC, src_file DESC, src_row DESC) AS rn
  FROM enrolment_sheet) WHERE rn = 1 AND code_inscription IS NOT NULL"""
DISTINCT_LEVELS_SQL = f"SELECT DISTINCT {_d.key('niveau')} AS niveau FROM enrolment_sheet WHERE {_d.key('niveau')} IS NOT NULL"
_DATE_CLASS = (
    "CASE WHEN {c} IS NULL OR {c} = '' THEN 'missing' "
    "WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') AND try_strptime({c}, '%d/%m/%Y') IS NOT NULL THEN 'd/M/yyyy' "
    "WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}$') AND try_strptime({c}, '%d/%m/%Y %H:%M') IS NOT NULL THEN 'd/M/yyyy H:mm' "
    "WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd' "
    "WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'yyyy-MM-dd HH:mm:ss' "
    "ELSE 'unparseable' END"
)
DATE_FORMAT_COUNTS_SQL = f"""WITH cells AS (
  SELECT 'naissance_date' AS column_name, {_d.clean('naissance_date')} AS v FROM enrolment_sheet
  UNION ALL SELECT 'cin_date', {_d.clean('cin_date')} FROM enrolment_sheet),
classes AS (SELECT column_name, {_DATE_CLASS.format(c='v')} AS format FROM cells),
grid AS (SELECT * FROM (VALUES ('naissance_date'), ('cin_date')) a(column_name),
  (VALUES ('missing'), ('d/M/yyyy'), ('d/M/yyyy H:mm'), ('yyyy-MM-dd'), ('yyyy-MM-dd HH:mm:ss'), ('unparseable')) b(format))
SELECT g.column_name, g.format, CAST(count(c.format) AS BIGINT) AS n FROM grid g
LEFT JOIN classes c ON c.column_name = g.column_name AND c.format = g.format GROUP BY g.column_name, g.format"""
_HKEYS = ("institution_id", "composante", "domaine", "id_mention", "id_parcours")
_HCELLS = ("institution_id", "composante", "label_composante", "domaine", "label_domaine", "id_mention", "mention",
           "label_mention", "id_parcours", "parcours", "label_parcours", "date_creation", "date_fin")
STAGED_HIERARCHY_SQL = "SELECT src_file, src_row, " + ", ".join(
    f"{_d.key(c) if c in _HKEYS else _d.nulls(c)} AS {c}" for c in _HCELLS
) + " FROM hierarchy_sheet"
TRACK_PROJECTION_SQL = """SELECT src_file, src_row, id_parcours, parcours AS code_parcours, label_parcours AS label,
  id_mention AS mention_id, date_creation, date_fin FROM hierarchy_sheet"""
STAGED_ENROLMENTS_SQL = "SELECT src_file, src_row, received_at, " + ", ".join(
    (f"{_d.key(c)} AS id_parcours" if c == "id_parcours_caractere" else f"{_d.parse_date(c)} AS {c}" if c in ("naissance_date", "cin_date") else f"{_d.nulls(c)} AS {c}")
    for c in _CELLS
) + " FROM enrolment_sheet"
HEADER_NAMES_SQL = """SELECT src_file, CAST(o AS INTEGER) AS ordinal, headers[o] AS header, replace(lower(headers[o]), ' ', '_') AS column_name
FROM sheet_files, LATERAL (SELECT unnest(range(1, len(headers) + 1)) AS o)"""
SOURCE_POSITIONS_SQL = """SELECT src_file, src_row, received_at,
  CAST(dense_rank() OVER (ORDER BY received_at, src_file) AS BIGINT) AS workbook_seq,
  CAST(dense_rank() OVER (ORDER BY received_at, src_file, src_row) AS BIGINT) AS position FROM enrolment_sheet"""
_NAMES = "list_transform(headers, lambda h: replace(lower(h), ' ', '_'))"
_ALIASED = (
    f"list_transform(CASE WHEN list_contains({_NAMES}, 'id_parcours_caractere') AND list_contains({_NAMES}, 'id_parcours') "
    f"THEN list_filter({_NAMES}, lambda x: x <> 'id_parcours') ELSE {_NAMES} END, "
    "lambda x: CASE WHEN x = 'id_parcours_caractere' THEN 'id_parcours' ELSE x END)"
)
TRACK_COLUMNS_SQL = f"""SELECT src_file,
  CASE WHEN list_contains({_NAMES}, 'id_parcours_caractere') THEN 'id_parcours_caractere'
       WHEN list_contains({_NAMES}, 'id_parcours') THEN 'id_parcours' END AS track_source,
  {_ALIASED} AS columns
FROM sheet_files WHERE sheet_kind = 'inscriptions'"""
_REQ = "[" + ", ".join(f"'{c}'" for c in sorted(ENROLMENT_REQUIRED)) + "]"
_OPT = "[" + ", ".join(f"'{c}'" for c in sorted(ENROLMENT_OPTIONAL)) + "]"
WORKBOOK_COLUMN_CHECK_SQL = f"""SELECT src_file, missing_required, missing_optional, collisions,
  CASE WHEN len(missing_required) > 0 OR len(collisions) > 0 THEN 'error' ELSE 'ok' END AS status FROM (
  SELECT src_file,
    list_filter({_REQ}, lambda x: NOT list_contains(cols, x)) AS missing_required,
    list_filter({_OPT}, lambda x: NOT list_contains(cols, x)) AS missing_optional,
    list_sort(list_distinct(list_filter(cols, lambda x: len(list_filter(cols, lambda y: y = x)) > 1))) AS collisions
  FROM (SELECT src_file, {_ALIASED} AS cols FROM sheet_files WHERE sheet_kind = 'inscriptions'))"""
_PROFILE_LIMITS = ", ".join(f"('{c}', {n})" for c, n in CELL_LIMITS.items())
COLUMN_PROFILE_SQL = f"""WITH long AS (
  SELECT column_name, cell FROM (SELECT {', '.join(_CELLS)} FROM enrolment_sheet)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({', '.join(_CELLS)}))),
limits AS (SELECT * FROM (VALUES {_PROFILE_LIMITS}) t(column_name, lim)),
c AS (SELECT l.column_name, cell, {_d.clean('cell')} AS cleaned, lim FROM long l LEFT JOIN limits USING (column_name))
SELECT column_name, CAST(count(*) AS BIGINT) AS cells, CAST(count(*) FILTER (WHERE cell IS NULL) AS BIGINT) AS null_cells,
  CAST(count(*) FILTER (WHERE cell IN {_d.TOKENS}) AS BIGINT) AS token_cells,
  CAST(count(*) FILTER (WHERE cleaned IS NOT NULL AND cleaned <> cell) AS BIGINT) AS padded_cells,
  CAST(count(DISTINCT cleaned) AS BIGINT) AS distinct_values, CAST(max(length(cleaned)) AS INTEGER) AS max_length,
  CAST(CASE WHEN max(lim) IS NULL THEN NULL ELSE count(*) FILTER (WHERE length(cleaned) > lim) END AS BIGINT) AS over_limit
FROM c GROUP BY column_name"""
