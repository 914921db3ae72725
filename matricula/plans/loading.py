"""Load jobs: each entity on its own, each stage, the full load and its outputs.

Every job takes the session and the folder holding the sheets, and runs only the stages it
needs. Jobs that need the full load share one run of it for as long as the folder's files stay
the same; its intermediate results lie in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.plans import hierarchy as hi
from matricula.plans import duck as _duck
from matricula.plans.duck import with_load
from matricula.plans.entities import EntityLoad
from matricula.plans.load import LoadResult, Sheets, empty_tables, run_load, stored_tables, write_load
from matricula.session import new_run_dir
from matricula.plans.enrolment import stage_enrolments, student_load, year_load
from matricula.sinks.store import Checkpointer, TableWriter
from matricula.sources.tables import SHEETS, STORES, read_sheet, read_table, table_path
from matricula.spec import ENROLMENT_STAGE, LOAD_ORDER, REJECT_CLASSES, TABLES

ENROLMENT_STATUSES = ("skipped", "data", "fk", "superseded", "unique", "accepted")
_CACHE: dict[tuple, tuple] = {}


def _cached(spark: SparkSession, kind: str, folder: str, tables: tuple[str, ...], build):
    """What ``build`` returned for these tables of the folder, as long as their files are the
    same by path, size and time of change. The files are listed, not read."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([table_path(folder, t) for t in tables])
    files = listed.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    key = (spark.sparkContext.applicationId, kind, folder)
    if key not in _CACHE or _CACHE[key][0] != files:
        _CACHE[key] = (files, build())
    return _CACHE[key][1]


def empty_load(spark: SparkSession, folder: str) -> LoadResult:
    """The full load of the folder's sheets into empty tables ."""
    return _cached(spark, "empty", folder, SHEETS, lambda: run_load(spark, Sheets.read(spark, folder), empty_tables()))


def stored_load(spark: SparkSession, folder: str) -> LoadResult:
    """The full load of the folder's sheets over its stored tables."""
    return _cached(
        spark,
        "stored",
        folder,
        (*SHEETS, *STORES.values()),
        lambda: run_load(spark, Sheets.read(spark, folder), stored_tables(spark, folder)),
    )


def entity_chain(spark: SparkSession, folder: str) -> dict[str, EntityLoad]:
    """The five hierarchy loads, each checking its parents against what the previous one
    returns (institutions return nothing when any institution row is rejected)."""

    def build():
        ck = Checkpointer(spark)
        inst = hi.load_institutions(read_sheet(spark, folder, "institution_sheet"))
        inst.rows = ck("inst", inst.rows)
        inst_keys = inst.accepted().select("id_institution")
        if not inst.rejects().isEmpty():
            inst_keys = inst_keys.limit(0)
        staged = ck("staged", hi.stage_metadata(read_sheet(spark, folder, "hierarchy_sheet")))
        fac = hi.load_faculties(staged, inst_keys)
        fac.rows = ck("fac", fac.rows)
        dom = hi.load_domains(staged)
        dom.rows = ck("dom", dom.rows)
        men = hi.load_programmes(staged, fac.accepted().select("code"), dom.accepted().select("code"))
        men.rows = ck("men", men.rows)
        par = hi.load_tracks(staged, men.accepted().select("id_mention"))
        par.rows = ck("par", par.rows)
        return {"institutions": inst, "composantes": fac, "domaines": dom, "mentions": men, "parcours": par}

    return _cached(spark, "chain", folder, SHEETS[:2], build)


def load_institutions(spark: SparkSession, folder: str) -> DataFrame:
    """Institutions: first row per id, checked. The table is written to a new run folder and
    read back, unless any row is rejected: then nothing is written or returned."""
    inst = entity_chain(spark, folder)["institutions"]
    if not inst.rejects().isEmpty():
        return inst.accepted().limit(0)
    return TableWriter(spark, new_run_dir(spark, "institutions"))("institutions", inst.accepted())


def load_faculties(spark: SparkSession, folder: str) -> DataFrame:
    """Faculties: first row per code, with label and institution, checked for length and parent."""
    return entity_chain(spark, folder)["composantes"].accepted()


def load_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of study: first row per code with its label."""
    return entity_chain(spark, folder)["domaines"].accepted()


def load_programmes(spark: SparkSession, folder: str) -> DataFrame:
    """Degree programmes: first row per id_mention, with faculty and field of study."""
    return entity_chain(spark, folder)["mentions"].accepted()


def load_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks: first row per id_parcours, skipped without a programme, two integer years."""
    return entity_chain(spark, folder)["parcours"].accepted()


def staged_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's staged enrolment sheet; years and students need no other."""
    return stage_enrolments(read_sheet(spark, folder, "enrolment_sheet"))


def load_years(spark: SparkSession, folder: str) -> DataFrame:
    """Academic years: distinct cleaned years of every row, overlong ones set aside."""
    return year_load(staged_sheet(spark, folder)).accepted()


def load_students(spark: SparkSession, folder: str) -> DataFrame:
    """Students: the first row per cleaned code, bad first rows rejected without replacement."""
    return student_load(staged_sheet(spark, folder)).accepted()


def load_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolments: rows with all five keys, checked against three parents and the unique
    tuple; the last valid row per code wins."""
    return empty_load(spark, folder).loads["inscriptions"].accepted()


_PARENT_KEY = {"composantes": "id_institution", "mentions": "composante_code", "parcours": "mention_id"}


def hierarchy_stage(spark: SparkSession, folder: str, materialize=None) -> hi.HierarchyLoad:
    """The hierarchy stage alone, into empty tables; the enrolment sheet isn't read."""
    sheets = (read_sheet(spark, folder, name) for name in SHEETS[:2])
    return hi.load_hierarchy(spark, *sheets, empty_tables(), materialize or Checkpointer(spark))


def load_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the five hierarchy tables written by the stage: entity, key, parent key.

    The tables go to a new run folder, with ``_outcome``: per table, whether its group was
    written, and how many rows were rejected.
    """
    writer = TableWriter(spark, new_run_dir(spark, "hierarchy"))
    result = hierarchy_stage(spark, folder, writer)
    outcome = [(name, result.written[name], load.rejects().count()) for name, load in result.loads.items()]
    spark.createDataFrame(outcome, "entity string, written boolean, rejects bigint").write.parquet(writer.path("_outcome"))
    out = spark.createDataFrame([], "entity string, pk string, parent_key string")
    for name in ("institutions", "composantes", "domaines", "mentions", "parcours"):
        if not result.written[name]:
            continue
        t = result.tables[name]
        parent = F.col(_PARENT_KEY[name]) if name in _PARENT_KEY else F.lit(None).cast("string")
        out = out.unionByName(
            t.select(F.lit(name).alias("entity"), F.col(TABLES[name].pk).alias("pk"), parent.alias("parent_key"))
        )
    return out


def status_counts(rows: DataFrame, statuses=ENROLMENT_STATUSES) -> DataFrame:
    """(status, n) for the given statuses, zeros included."""
    spark = rows.sparkSession
    grid = spark.createDataFrame([(s,) for s in statuses], "status string")
    counts = rows.groupBy(F.col("_status").alias("status")).agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, "status", "left").select("status", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def enrolment_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many enrolment rows go in, and why the others do not, loading into empty tables."""
    return status_counts(empty_load(spark, folder).loads["inscriptions"].rows)


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every enrolment row tagged once with its status; data, fk and unique rows are
    quarantined. Accepted rows are written as the enrolments table and quarantined rows
    to the reject table of a new run folder."""
    rows = empty_load(spark, folder).loads["inscriptions"].rows
    tagged = rows.select(
        "src_file",
        "src_row",
        "code_inscription",
        F.col("_status").alias("status"),
        F.col("_status").isin("data", "fk", "unique").alias("quarantined"),
    )
    out = new_run_dir(spark, "quarantine")
    load = empty_load(spark, folder).loads["inscriptions"]
    load.accepted().write.parquet(f"{out}/inscriptions")
    load.rejects().write.parquet(f"{out}/_rejects")
    return tagged


def error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Student and enrolment errors by class (fk, unique, data, other), zeros included."""
    result = empty_load(spark, folder)
    grid = spark.createDataFrame(
        [(e, c) for e in ("etudiants", "inscriptions") for c in ("fk", "unique", "data", "other")],
        "entity string, error_class string",
    )
    counts = None
    for name in ("etudiants", "inscriptions"):
        part = result.loads[name].rows.groupBy(F.col("_status").alias("error_class")).agg(
            F.count(F.lit(1)).alias("n")
        ).select(F.lit(name).alias("entity"), "error_class", "n")
        counts = part if counts is None else counts.unionByName(part)
    return grid.join(counts, ["entity", "error_class"], "left").select(
        "entity", "error_class", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def load_all(spark: SparkSession, folder: str) -> DataFrame:
    """The full load into empty tables, written to a new run folder: eight tables, the
    reject table and the load report; returns the report read back."""
    out = new_run_dir(spark, "load")
    write_load(spark, Sheets.read(spark, folder), out, empty_tables())
    return spark.read.parquet(f"{out}/_report")


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity: written or not, rows read, accepted, rejected, skipped, duplicate, stored rows."""
    return empty_load(spark, folder).summary(spark)


def reject_table(spark: SparkSession, folder: str) -> DataFrame:
    """The reject table of a full load into empty tables, written to a new run folder."""
    path = f"{new_run_dir(spark, 'rejects')}/_rejects"
    empty_load(spark, folder).rejects(spark).write.parquet(path)
    return spark.read.parquet(path)


def load_enrolment_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The enrolment stage into empty tables after a hierarchy stage that supplies the
    tracks: years, students and enrolments are written with their rejects and the error
    summary; returns the stored enrolments read back."""
    result = empty_load(spark, folder)
    out = new_run_dir(spark, "enrolment-stage")
    for name in ENROLMENT_STAGE:
        result.tables[name].write.parquet(f"{out}/{name}")
    rejects = None
    for name in ENROLMENT_STAGE:
        r = result.loads[name].rejects()
        rejects = r if rejects is None else rejects.unionByName(r)
    rejects.write.parquet(f"{out}/_rejects")
    error_summary(spark, folder).write.parquet(f"{out}/_error_summary")
    return spark.read.parquet(f"{out}/inscriptions")


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """The full load over the stored tracks, students, enrolments and years, written as
    new table versions beside the stored ones; returns the load report."""
    out = new_run_dir(spark, "incremental")
    write_load(spark, Sheets.read(spark, folder), out, stored_tables(spark, folder))
    return spark.read.parquet(f"{out}/_report")


def rerun_load_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Load twice, the second time over the first run's tables; per table, what changed."""
    sheets = Sheets.read(spark, folder)
    first_dir, second_dir = new_run_dir(spark, "rerun-1"), new_run_dir(spark, "rerun-2")
    first = write_load(spark, sheets, first_dir, empty_tables())
    second = write_load(spark, sheets, second_dir, dict(first.tables))
    out = None
    for name in LOAD_ORDER:
        part = table_diff(spark, name, first.tables[name], second.tables[name])
        out = part if out is None else out.unionByName(part)
    return out


def table_diff(spark: SparkSession, name: str, before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """rows_before, rows_after, inserted, deleted and changed keys between two versions."""
    spec = TABLES[name]
    schema = spec.schema
    before = before if before is not None else spark.createDataFrame([], schema)
    after = after if after is not None else spark.createDataFrame([], schema)
    cols = spec.column_names
    b = before.select(*cols).withColumn("_b", F.lit(True))
    a = after.select(*[F.col(c).alias(f"_a_{c}") if c != spec.pk else F.col(c) for c in cols]).withColumn("_a", F.lit(True))
    j = b.join(a, spec.pk, "full_outer")
    same = F.lit(True)
    for c in cols:
        if c != spec.pk:
            same = same & F.col(c).eqNullSafe(F.col(f"_a_{c}"))
    return j.agg(
        F.count_if(F.col("_b").isNotNull()).alias("rows_before"),
        F.count_if(F.col("_a").isNotNull()).alias("rows_after"),
        F.count_if(F.col("_b").isNull()).alias("inserted"),
        F.count_if(F.col("_a").isNull()).alias("deleted"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull() & ~same).alias("changed"),
    ).select(F.lit(name).alias("table_name"), *[F.col(c).cast("bigint").alias(c) for c in ("rows_before", "rows_after", "inserted", "deleted", "changed")])


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per source workbook, with distinct cleaned main keys and, for enrolment
    workbooks, distinct cleaned student codes."""
    sheets = Sheets.read(spark, folder)
    from matricula.functions.text import normalize_key

    def per_file(df: DataFrame, key: str, students: bool) -> DataFrame:
        return df.groupBy("src_file").agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_distinct(normalize_key(key)).cast("bigint").alias("distinct_keys"),
            (F.count_distinct(normalize_key("code_etudiant")) if students else F.lit(None)).cast("bigint").alias(
                "distinct_students"
            ),
        )

    return (
        per_file(sheets.institutions, "institution_id", False)
        .unionByName(per_file(sheets.hierarchy, "id_parcours", False))
        .unionByName(per_file(sheets.enrolments, "code_inscription", True))
    )


def all_or_nothing_report(runs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """For each named run of the hierarchy stage into empty tables: per entity, its
    reject count and whether its table was written."""
    out = None
    for run, (inst_sheet, hier_sheet) in runs.items():
        spark = inst_sheet.sparkSession
        h = hi.load_hierarchy(spark, inst_sheet, hier_sheet, empty_tables(), Checkpointer(spark))
        for name in ("institutions", "composantes", "domaines", "mentions", "parcours"):
            rej = h.loads[name].rows.where(F.col("_status").isin(list(REJECT_CLASSES)))
            part = rej.agg(F.count(F.lit(1)).cast("bigint").alias("rejects")).select(
                F.lit(run).alias("run"), F.lit(name).alias("entity"), "rejects", F.lit(h.written[name]).alias("written")
            )
            out = part if out is None else out.unionByName(part)
    return out


# DuckDB SQL stating the expected results of the jobs above, over the sheets registered as views.

ENROLMENT_STATUS_COUNTS_SQL = with_load(
    """SELECT s.status, CAST(count(e.status) AS BIGINT) AS n
FROM (VALUES ('skipped'), ('data'), ('fk'), ('superseded'), ('unique'), ('accepted')) AS s(status)
LEFT JOIN enr_status e ON e.status = s.status GROUP BY s.status"""
)
ACCEPTED_STUDENTS_SQL = with_load(
    """SELECT code_etudiant, numero_inscription, nom, prenoms, sexe, naissance_date, naissance_lieu, nationalite,
       bacc_annee, bacc_serie, bacc_centre, adresse, telephone, mail, cin, cin_date, cin_lieu
FROM stu_status WHERE status = 'accepted'"""
)
ACCEPTED_YEARS_SQL = with_load("SELECT annee, CAST(NULL AS VARCHAR) AS description FROM years WHERE NOT bad")
ACCEPTED_ENROLMENTS_SQL = with_load(
    """SELECT code_inscription, code_etudiant, annee_universitaire, id_parcours, niveau, formation
FROM enr_status WHERE status = 'accepted'"""
)
ENROLMENT_ROW_STATUS_SQL = with_load(
    """SELECT src_file, src_row, code_inscription, status, status IN ('data', 'fk', 'unique') AS quarantined
FROM enr_status"""
)
ERROR_CLASS_COUNTS_SQL = with_load(
    """SELECT g.entity, g.error_class, CAST(count(x.status) AS BIGINT) AS n
FROM (SELECT * FROM (VALUES ('etudiants'), ('inscriptions')) AS a(entity),
                    (VALUES ('fk'), ('unique'), ('data'), ('other')) AS b(error_class)) g
LEFT JOIN (SELECT 'etudiants' AS entity, status FROM stu_status
           UNION ALL SELECT 'inscriptions', status FROM enr_status) x
  ON x.entity = g.entity AND x.status = g.error_class
GROUP BY g.entity, g.error_class"""
)
ACCEPTED_INSTITUTIONS_SQL = with_load(
    """SELECT id_institution, nom, type_institution, CAST(NULL AS VARCHAR) AS description
FROM inst_status WHERE status = 'accepted' AND (SELECT ok FROM group1)"""
)
ACCEPTED_FACULTIES_SQL = with_load(
    "SELECT code, label, CAST(NULL AS VARCHAR) AS description, id_institution FROM fac_status WHERE status = 'accepted'"
)
ACCEPTED_DOMAINS_SQL = with_load(
    "SELECT code, label, CAST(NULL AS VARCHAR) AS description FROM dom_status WHERE status = 'accepted'"
)
ACCEPTED_PROGRAMMES_SQL = with_load(
    """SELECT id_mention, code_mention, label, CAST(NULL AS VARCHAR) AS description, composante_code, domaine_code
FROM men_status WHERE status = 'accepted'"""
)
ACCEPTED_TRACKS_SQL = with_load(
    """SELECT id_parcours, code_parcours, label, CAST(NULL AS VARCHAR) AS description, mention_id, date_creation, date_fin
FROM par_status WHERE status = 'accepted'"""
)


def jdbc_export(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery of a full load into an empty database: per table, in parent-first
    order, how many rows would be inserted and updated (see ``matricula.sinks.jdbc``)."""
    from matricula.sinks.jdbc import delivery_plan, plan_summary

    result = empty_load(spark, folder)
    return plan_summary(spark, delivery_plan(result.tables, {}))
LOAD_REPORT_SQL = _duck.load_report(stored=False)
INCREMENTAL_REPORT_SQL = _duck.load_report(stored=True)


def _cols(pairs: list[tuple[str, str]]) -> str:
    """A sorted list of the names whose condition holds (names are given sorted)."""
    return "list_filter([" + ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in pairs) + "], lambda x: x IS NOT NULL)"


_STUDENT_DATA = sorted(
    [(c, f"length({c}) > {n}") for c, n in _duck.STUDENT_LIMITS.items()] + [("bacc_annee", "bacc_error = 'data'")]
)
REJECT_TABLE_SQL = _duck.with_load(
    f"""SELECT 'institutions' AS entity, id_institution AS key, status AS error_class,
  CASE status WHEN 'data' THEN {_cols([('id_institution', 'length(id_institution) > 32'), ('nom', 'length(nom) > 255'), ('type_institution', 'length(type_institution) > 10')])}
              WHEN 'other' THEN {_cols([('nom', 'nom IS NULL'), ('type_institution', 'type_institution IS NULL')])}
              ELSE ['nom'] END AS columns, src_file, src_row
FROM inst_status WHERE status IN ('data', 'other', 'unique')
UNION ALL SELECT 'composantes', code, status,
  CASE status WHEN 'data' THEN {_cols([('code', 'length(code) > 10'), ('id_institution', 'length(id_institution) > 32'), ('label', 'length(label) > 100')])}
              ELSE ['id_institution'] END, src_file, src_row
FROM fac_status WHERE status IN ('data', 'fk') AND (SELECT ok FROM group1)
UNION ALL SELECT 'domaines', code, status, {_cols([('code', 'length(code) > 10'), ('label', 'length(label) > 100')])}, src_file, src_row
FROM dom_status WHERE status = 'data' AND (SELECT ok FROM group1)
UNION ALL SELECT 'mentions', id_mention, status,
  CASE status WHEN 'data' THEN {_cols([('code_mention', 'length(code_mention) > 20'), ('composante_code', 'length(composante_code) > 10'), ('domaine_code', 'length(domaine_code) > 10'), ('id_mention', 'length(id_mention) > 50'), ('label', 'length(label) > 100')])}
              ELSE {_cols([('composante_code', "composante_code IS NOT NULL AND composante_code NOT IN (SELECT code FROM fac_status WHERE status = 'accepted')"), ('domaine_code', "domaine_code IS NOT NULL AND domaine_code NOT IN (SELECT code FROM dom_status WHERE status = 'accepted')")])} END,
  src_file, src_row
FROM men_status WHERE status IN ('data', 'fk') AND (SELECT ok FROM group1)
UNION ALL SELECT 'parcours', id_parcours, status,
  CASE status WHEN 'data' THEN {_cols([('code_parcours', 'length(code_parcours) > 20'), ('date_creation', "e1 = 'data'"), ('date_fin', "e2 = 'data'"), ('id_parcours', 'length(id_parcours) > 50'), ('label', 'length(label) > 100'), ('mention_id', 'length(mention_id) > 50')])}
              WHEN 'other' THEN {_cols([('date_creation', "e1 = 'other'"), ('date_fin', "e2 = 'other'")])}
              ELSE ['mention_id'] END, src_file, src_row
FROM par_status WHERE status IN ('data', 'other', 'fk') AND (SELECT ok FROM group1)
UNION ALL SELECT 'annees_universitaires', y.annee, 'data', ['annee'], f.src_file, f.src_row
FROM years y JOIN (SELECT annee_universitaire, src_file, src_row, row_number() OVER (PARTITION BY annee_universitaire ORDER BY seq) AS rn FROM enr) f
  ON f.annee_universitaire = y.annee AND f.rn = 1 WHERE y.bad
UNION ALL SELECT 'etudiants', code_etudiant, status,
  CASE status WHEN 'data' THEN {_cols(_STUDENT_DATA)} ELSE ['bacc_annee'] END, src_file, src_row
FROM stu_status WHERE status IN ('data', 'other')
UNION ALL SELECT 'inscriptions', code_inscription, status,
  CASE status WHEN 'data' THEN data_cols WHEN 'fk' THEN fk_cols
              ELSE ['annee_universitaire', 'code_etudiant', 'id_parcours', 'niveau'] END, src_file, src_row
FROM enr_flags WHERE status IN ('data', 'fk', 'unique')"""
)
REJECT_COUNTS_PER_WORKBOOK_SQL = f"""SELECT src_file, entity, error_class, CAST(count(*) AS BIGINT) AS n
FROM ({REJECT_TABLE_SQL}) GROUP BY ALL"""
LOAD_SUMMARY_SQL = _duck.with_load(
    _duck._REPORT_SELECT.replace(
        "SELECT g.entity, g.status, CAST(COALESCE(sum(r.n), 0) AS BIGINT) AS n,",
        ", report AS (SELECT g.entity, g.status, CAST(COALESCE(sum(r.n), 0) AS BIGINT) AS n,",
    ).replace(
        "FROM grid g LEFT JOIN rep r ON r.entity = g.entity AND r.status = g.status GROUP BY g.entity, g.status",
        "FROM grid g LEFT JOIN rep r ON r.entity = g.entity AND r.status = g.status GROUP BY g.entity, g.status),"
        """
stored AS (
  SELECT 'institutions' AS entity, count(*) AS stored_rows FROM inst_w UNION ALL SELECT 'composantes', count(*) FROM fac_w
  UNION ALL SELECT 'domaines', count(*) FROM dom_w UNION ALL SELECT 'mentions', count(*) FROM men_w
  UNION ALL SELECT 'parcours', count(*) FROM par_w UNION ALL SELECT 'annees_universitaires', count(*) FROM years WHERE NOT bad
  UNION ALL SELECT 'etudiants', count(*) FROM stu_status WHERE status = 'accepted'
  UNION ALL SELECT 'inscriptions', count(*) FROM accepted_enr)
SELECT r.entity, CAST(sum(n) AS BIGINT) AS rows_read,
  CAST(sum(n) FILTER (WHERE status = 'accepted') AS BIGINT) AS accepted,
  CAST(sum(n) FILTER (WHERE status IN ('data', 'other', 'fk', 'unique')) AS BIGINT) AS rejected,
  CAST(sum(n) FILTER (WHERE status = 'skipped') AS BIGINT) AS skipped,
  CAST(sum(n) FILTER (WHERE status IN ('duplicate', 'superseded')) AS BIGINT) AS duplicate,
  bool_and(written) AS written, CAST(CASE WHEN bool_and(written) THEN max(s.stored_rows) ELSE 0 END AS BIGINT) AS stored_rows
FROM report r JOIN stored s ON s.entity = r.entity GROUP BY r.entity""",
    )
)
WRITTEN_HIERARCHY_SQL = _duck.with_load(
    """SELECT 'institutions' AS entity, id_institution AS pk, CAST(NULL AS VARCHAR) AS parent_key FROM inst_w
UNION ALL SELECT 'composantes', code, id_institution FROM fac_w
UNION ALL SELECT 'domaines', code, NULL FROM dom_w
UNION ALL SELECT 'mentions', id_mention, composante_code FROM men_w
UNION ALL SELECT 'parcours', id_parcours, mention_id FROM par_w"""
)
ROWS_PER_WORKBOOK_SQL = f"""SELECT src_file, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT {_duck.key('institution_id')}) AS BIGINT) AS distinct_keys, CAST(NULL AS BIGINT) AS distinct_students
FROM institution_sheet GROUP BY src_file
UNION ALL SELECT src_file, count(*), count(DISTINCT {_duck.key('id_parcours')}), NULL FROM hierarchy_sheet GROUP BY src_file
UNION ALL SELECT src_file, count(*), count(DISTINCT {_duck.key('code_inscription')}), count(DISTINCT {_duck.key('code_etudiant')})
FROM enrolment_sheet GROUP BY src_file"""
REJECT_COLUMNS_SQL = f"""SELECT entity, error_class, column_name, CAST(count(*) AS BIGINT) AS n
FROM (SELECT entity, error_class, unnest(columns) AS column_name FROM ({REJECT_TABLE_SQL})) GROUP BY ALL"""
