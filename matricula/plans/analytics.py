"""Analyses of the loaded tables and of the raw enrolment sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.functions.text import clean_text, normalize_key
from matricula.operators import relations as rel
from matricula.plans import duck as _d
from matricula.plans.enrolment import stage_enrolments
from matricula.plans.loading import empty_load, hierarchy_stage
from matricula.sinks.store import cut_lineage
from matricula.sources.tables import enrolment_order, read_sheet, read_table
from matricula.spec import STUDENT_ATTRIBUTES


def track_dimension(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """One row per track of the loaded tables, with its whole parent chain.

    The hierarchy tables are joined among themselves first; enrolments then need a single join
    on the track key.
    """
    parcours, mentions, composantes, institutions = (tables[t] for t in ("parcours", "mentions", "composantes", "institutions"))
    if parcours is None:
        return spark.createDataFrame(
            [],
            "id_parcours string, id_mention string, composante_code string, domaine_code string, "
            "id_institution string, institution_nom string",
        )
    dim = parcours.select("id_parcours", F.col("mention_id").alias("id_mention"))
    dim = rel.lookup_parent(dim, mentions, "id_mention", "id_mention", ["composante_code", "domaine_code"])
    dim = rel.lookup_parent(dim, composantes, "composante_code", "code", ["id_institution"])
    return rel.lookup_parent(
        dim, institutions.select("id_institution", F.col("nom").alias("institution_nom")), "id_institution", "id_institution", ["institution_nom"]
    )


def _enrolments_with_parents(spark: SparkSession, folder: str) -> DataFrame:
    result = empty_load(spark, folder)
    dim = cut_lineage(track_dimension(spark, result.tables), "track-dimension")
    return result.loads["inscriptions"].accepted().join(dim, "id_parcours", "left")


def lookup_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded enrolment with its track, programme, faculty, field and institution."""
    return _enrolments_with_parents(spark, folder).select(
        "code_inscription", "id_parcours", "id_mention", "composante_code", "domaine_code", "id_institution", "institution_nom"
    )


def collect_children(spark: SparkSession, folder: str) -> DataFrame:
    """Each written programme with the sorted list of its written tracks."""
    t = hierarchy_stage(spark, folder).tables
    if t["mentions"] is None:
        return spark.createDataFrame([], "id_mention string, tracks array<string>, n_tracks int")
    out = rel.collect_children(t["mentions"].select("id_mention"), t["parcours"], "id_mention", "mention_id", "id_parcours", "tracks")
    return out.select("id_mention", "tracks", F.size("tracks").cast("int").alias("n_tracks"))


def enrolments_by_programme(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded enrolments and distinct students per institution, faculty, programme, year and level."""
    keys = ["id_institution", "composante_code", "id_mention", "annee_universitaire", "niveau"]
    return _enrolments_with_parents(spark, folder).groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_enrolments"),
        F.count_distinct("code_etudiant").cast("bigint").alias("n_students"),
    )


def students_per_institution_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct loaded students and enrolments per institution and academic year."""
    return _enrolments_with_parents(spark, folder).groupBy("id_institution", "annee_universitaire").agg(
        F.count_distinct("code_etudiant").cast("bigint").alias("n_students"),
        F.count(F.lit(1)).cast("bigint").alias("n_enrolments"),
    )


def histories(students: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Each student with the list of their enrolments, by year, level and enrolment code."""
    item = F.struct("annee_universitaire", "niveau", "code_inscription", "id_parcours")
    lists = enrolments.groupBy("code_etudiant").agg(F.array_sort(F.collect_list(item)).alias("enrolments"))
    fields = ("annee_universitaire", "niveau", "id_parcours", "code_inscription")
    ordered = F.transform("enrolments", lambda x: F.struct(*[x[c].alias(c) for c in fields]))
    empty = F.array().cast("array<struct<" + ",".join(f"{c}:string" for c in fields) + ">>")
    out = students.select("code_etudiant").join(lists, "code_etudiant", "left").withColumn("enrolments", F.coalesce(ordered, empty))
    years = F.size(F.array_distinct(F.transform("enrolments", lambda x: x["annee_universitaire"])))
    return out.select("code_etudiant", "enrolments", years.cast("int").alias("n_years"))


def student_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded student with the ordered list of their loaded enrolments."""
    loads = empty_load(spark, folder).loads
    return histories(loads["etudiants"].accepted(), loads["inscriptions"].accepted())


def programme_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many students of each programme and entry year are enrolled in it again one, two or
    more years later, up to the latest year on file; zeros included."""
    tracks = read_table(spark, folder, "track_store").select("id_parcours", "mention_id").where("mention_id IS NOT NULL")
    first, second = (F.regexp_extract("annee_universitaire", r"^([0-9]{4})-([0-9]{4})$", i) for i in (1, 2))
    rows = read_table(spark, folder, "enrolment_store").where("code_etudiant IS NOT NULL").join(tracks, "id_parcours")
    rows = rows.select("mention_id", "code_etudiant", first.alias("y"), second.alias("z")).where("y != ''")
    rows = rows.selectExpr("mention_id", "code_etudiant", "CAST(y AS INT) AS y", "CAST(z AS INT) AS z").where("z = y + 1")
    years = rows.groupBy("mention_id", "code_etudiant").agg(F.collect_set("y").alias("years")).withColumn("entry", F.array_min("years"))
    back = years.select("mention_id", "entry", F.explode("years").alias("y")).groupBy("mention_id", "entry", (F.col("y") - F.col("entry")).alias("years_since")).agg(F.count("*").alias("retained"))
    latest = rows.agg(F.max("y")).first()[0] or 0
    cohorts = back.where("years_since = 0").select("mention_id", "entry", F.col("retained").alias("n_students"), F.explode(F.sequence(F.lit(0), latest - F.col("entry"))).alias("years_since"))
    found = cohorts.join(back, ["mention_id", "entry", "years_since"], "left").withColumn("retained", F.coalesce("retained", F.lit(0)))
    name = F.format_string("%04d-%04d", "entry", F.col("entry") + 1)
    return found.select("mention_id", name.alias("cohort"), "years_since", "n_students", "retained", (F.col("retained") / F.col("n_students")).alias("share"))


def level_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of level transitions from one academic year to the next.

    Enrolments are first counted per (student, year, level); a transition count is the
    product of the two counts, so no student's pairs are ever listed one by one.
    """
    enrol = empty_load(spark, folder).loads["inscriptions"].accepted()
    y = F.regexp_extract("annee_universitaire", r"^([0-9]{4})-([0-9]{4})$", 1)
    z = F.regexp_extract("annee_universitaire", r"^([0-9]{4})-([0-9]{4})$", 2)
    ok = (y != "") & (z.cast("int") == y.cast("int") + 1)
    per = enrol.where(ok).groupBy("code_etudiant", y.cast("int").alias("_y"), "niveau").agg(F.count(F.lit(1)).alias("_n"))
    a = per.select("code_etudiant", "_y", F.col("niveau").alias("from_niveau"), F.col("_n").alias("_na"))
    b = per.select("code_etudiant", (F.col("_y") - 1).alias("_y"), F.col("niveau").alias("to_niveau"), F.col("_n").alias("_nb"))
    return (
        a.join(b, ["code_etudiant", "_y"])
        .groupBy("from_niveau", "to_niveau")
        .agg(F.sum(F.col("_na") * F.col("_nb")).cast("bigint").alias("n"))
    )


def student_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per student code, the details that vary across their rows and the ones missing in
    the first row but given later.

    Each column's drift is ``min <> max`` of its non-NULL values and the first row comes
    from a ``min`` over the row order, so the whole job is one partial aggregation: no
    student's rows are ever collected.
    """
    staged = stage_enrolments(read_sheet(spark, folder, "enrolment_sheet"))
    values = {
        c: (F.col(c) if c in ("naissance_date", "cin_date") else clean_text(c)) for c in STUDENT_ATTRIBUTES
    }
    rows = staged.select(
        normalize_key("code_etudiant").alias("code_etudiant"),
        enrolment_order().alias("_order"),
        *[v.alias(c) for c, v in values.items()],
    ).where(F.col("code_etudiant").isNotNull())
    aggs = [F.count(F.lit(1)).alias("rows"), F.min(F.struct("_order", *STUDENT_ATTRIBUTES)).alias("_first")]
    for c in STUDENT_ATTRIBUTES:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    g = rows.groupBy("code_etudiant").agg(*aggs)
    names = sorted(STUDENT_ATTRIBUTES)
    drifting = F.array_compact(F.array(*[F.when(F.col(f"_min_{c}") < F.col(f"_max_{c}"), F.lit(c)) for c in names]))
    filled = F.array_compact(
        F.array(*[F.when(F.col(f"_first.{c}").isNull() & F.col(f"_max_{c}").isNotNull(), F.lit(c)) for c in names])
    )
    out = g.select("code_etudiant", F.col("rows").cast("bigint").alias("rows"), drifting.alias("drifting"), filled.alias("filled_later"))
    return out.where((F.size("drifting") > 0) | (F.size("filled_later") > 0))


def approx_distinct_students(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct student codes per academic year over the raw sheet, in one pass.

    The sketch has 2**17 registers, so that its relative standard error is 0.3%, and small
    years are all but exact.
    """
    sheet = read_table(spark, folder, "enrolment_sheet").select(
        normalize_key("annee_universitaire").alias("annee_universitaire"),
        normalize_key("code_etudiant").alias("code_etudiant"),
    )
    sketch = F.hll_sketch_agg("code_etudiant", 17)
    return sheet.groupBy("annee_universitaire").agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("n_students"))


def approx_top_tracks(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Tracks holding at least ``share`` of all enrolment rows, with their counts. Rows are
    counted before the shuffle, per track and in total, so this is as cheap as a sketch, and exact."""
    sheet = read_table(spark, folder, "enrolment_sheet")
    counts = sheet.groupBy(normalize_key("id_parcours_caractere").alias("id_parcours")).agg(F.count("*").alias("n_rows"))
    total = F.broadcast(sheet.agg(F.count("*").alias("_total")))
    return counts.crossJoin(total).where((F.col("n_rows") >= share * F.col("_total")) & F.col("id_parcours").isNotNull()).drop("_total")


# DuckDB SQL stating the expected results of the jobs above.

PARENT_CHAIN_SQL = _d.with_load(
    "SELECT code_inscription, id_parcours, id_mention, composante_code, domaine_code, id_institution, institution_nom FROM chain"
)
TRACK_LISTS_SQL = _d.with_load(
    """SELECT m.id_mention, COALESCE(list_sort(list_distinct(list(p.id_parcours) FILTER (WHERE p.id_parcours IS NOT NULL))), []) AS tracks,
  CAST(len(COALESCE(list_distinct(list(p.id_parcours) FILTER (WHERE p.id_parcours IS NOT NULL)), [])) AS INTEGER) AS n_tracks
FROM men_w m LEFT JOIN par_w p ON p.mention_id = m.id_mention GROUP BY m.id_mention"""
)
ENROLMENTS_BY_PROGRAMME_SQL = _d.with_load(
    """SELECT c.id_institution, c.composante_code, c.id_mention, e.annee_universitaire, e.niveau,
  CAST(count(*) AS BIGINT) AS n_enrolments, CAST(count(DISTINCT e.code_etudiant) AS BIGINT) AS n_students
FROM accepted_enr e JOIN chain c USING (code_inscription) GROUP BY ALL"""
)
STUDENTS_PER_INSTITUTION_YEAR_SQL = _d.with_load(
    """SELECT c.id_institution, e.annee_universitaire, CAST(count(DISTINCT e.code_etudiant) AS BIGINT) AS n_students,
  CAST(count(*) AS BIGINT) AS n_enrolments
FROM accepted_enr e JOIN chain c USING (code_inscription) GROUP BY ALL"""
)
STUDENT_HISTORY_SQL = _d.with_load(
    """SELECT s.code_etudiant,
  COALESCE(list(struct_pack(annee_universitaire := e.annee_universitaire, niveau := e.niveau, id_parcours := e.id_parcours,
       code_inscription := e.code_inscription) ORDER BY e.annee_universitaire, e.niveau, e.code_inscription)
       FILTER (WHERE e.code_inscription IS NOT NULL), []) AS enrolments,
  CAST(count(DISTINCT e.annee_universitaire) AS INTEGER) AS n_years
FROM stu_status s LEFT JOIN accepted_enr e ON e.code_etudiant = s.code_etudiant
WHERE s.status = 'accepted' GROUP BY s.code_etudiant"""
)
LEVEL_TRANSITIONS_SQL = _d.with_load(
    """, y AS (SELECT code_etudiant, niveau, CAST(substr(annee_universitaire, 1, 4) AS INTEGER) AS y FROM accepted_enr
  WHERE regexp_matches(annee_universitaire, '^[0-9]{4}-[0-9]{4}$')
    AND CAST(substr(annee_universitaire, 6, 4) AS INTEGER) = CAST(substr(annee_universitaire, 1, 4) AS INTEGER) + 1)
SELECT a.niveau AS from_niveau, b.niveau AS to_niveau, CAST(count(*) AS BIGINT) AS n
FROM y a JOIN y b ON a.code_etudiant = b.code_etudiant AND b.y = a.y + 1 GROUP BY ALL"""
)
_ATTRS = list(STUDENT_ATTRIBUTES)
_ATTR_VALUE = {c: (c if c in ("naissance_date", "cin_date") else c) for c in _ATTRS}
STUDENT_DRIFT_SQL = _d.with_load(
    """, g AS (SELECT code_etudiant, count(*) AS rows, """
    + ", ".join(f"count(DISTINCT {c}) AS d_{c}, count({c}) AS n_{c}" for c in _ATTRS)
    + """ FROM enr_b WHERE code_etudiant IS NOT NULL GROUP BY code_etudiant),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code_etudiant ORDER BY seq) AS rn FROM enr_b WHERE code_etudiant IS NOT NULL) WHERE rn = 1)
SELECT code_etudiant, CAST(rows AS BIGINT) AS rows, drifting, filled_later FROM (
  SELECT g.code_etudiant, g.rows,
    list_filter(["""
    + ", ".join(f"CASE WHEN g.d_{c} >= 2 THEN '{c}' END" for c in sorted(_ATTRS))
    + """], lambda x: x IS NOT NULL) AS drifting,
    list_filter(["""
    + ", ".join(f"CASE WHEN f.{c} IS NULL AND g.n_{c} > 0 THEN '{c}' END" for c in sorted(_ATTRS))
    + """], lambda x: x IS NOT NULL) AS filled_later
  FROM g JOIN f USING (code_etudiant)) WHERE len(drifting) > 0 OR len(filled_later) > 0"""
).replace(
    "\n, g AS (",
    f"\n, enr_b AS (SELECT code_etudiant, seq, {', '.join(c for c in _ATTRS if c != 'bacc_annee')}, {_d.clean('bacc_text')} AS bacc_annee "
    "FROM enr JOIN (SELECT src_file AS sf2, src_row AS sr2, received_at AS ra2, bacc_annee AS bacc_text, "
    "row_number() OVER (ORDER BY received_at, src_file, src_row) AS seq2 FROM enrolment_sheet) ON seq2 = seq)\n, g AS (",
)
PROGRAMME_RETENTION_SQL = """WITH r AS (SELECT DISTINCT t.mention_id, e.code_etudiant, CAST(substr(e.annee_universitaire, 1, 4) AS INTEGER) AS y
  FROM enrolment_store e JOIN track_store t USING (id_parcours)
  WHERE t.mention_id IS NOT NULL AND e.code_etudiant IS NOT NULL AND regexp_matches(e.annee_universitaire, '^[0-9]{4}-[0-9]{4}$')
    AND CAST(substr(e.annee_universitaire, 6, 4) AS INTEGER) = CAST(substr(e.annee_universitaire, 1, 4) AS INTEGER) + 1),
c AS (SELECT mention_id, code_etudiant, min(y) AS entry FROM r GROUP BY ALL),
g AS (SELECT mention_id, entry, count(*) AS n, unnest(range(0, (SELECT max(y) FROM r) - entry + 1)) AS since FROM c GROUP BY mention_id, entry)
SELECT g.mention_id, concat(g.entry, '-', g.entry + 1) AS cohort, CAST(g.since AS INTEGER) AS years_since, CAST(g.n AS BIGINT) AS n_students,
  CAST(count(r.y) AS BIGINT) AS retained, count(r.y) / g.n AS share
FROM g JOIN c ON c.mention_id = g.mention_id AND c.entry = g.entry
LEFT JOIN r ON r.mention_id = c.mention_id AND r.code_etudiant = c.code_etudiant AND r.y = g.entry + g.since GROUP BY g.mention_id, g.entry, g.since, g.n"""
