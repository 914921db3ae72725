"""DuckDB SQL restating the load rules, to test the Spark jobs against.

The snippets mirror ``matricula.functions``; ``LOAD_CTES`` restates the whole load into
empty tables as common table expressions over the staged sheets, registered as views
under their table names.
"""

from __future__ import annotations

from matricula.functions.text import MISSING_TOKENS, WHITESPACE

TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + ")"
WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)


def clean(x: str) -> str:
    """clean_text: token to NULL, then Unicode white space trimmed from both ends."""
    return f"(CASE WHEN {x} IN {TOKENS} THEN NULL ELSE trim({x}, {WS}) END)"


def key(x: str) -> str:
    """normalize_key: clean_text, with '' read as NULL."""
    return f"NULLIF({clean(x)}, '')"


def nulls(x: str) -> str:
    """normalize_nulls: token to NULL, nothing trimmed."""
    return f"(CASE WHEN {x} IN {TOKENS} THEN NULL ELSE {x} END)"


def int_value(x: str) -> str:
    """nullable_int: truncated toward zero when it fits 32 bits, else NULL."""
    c = clean(x)
    whole = f"TRY_CAST(regexp_extract({c}, '^[+-]?[0-9]+') AS HUGEINT)"
    return (
        f"(CASE WHEN regexp_matches({c}, '^[+-]?[0-9]+(\\.[0-9]*)?$') AND {whole} BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST({whole} AS INTEGER) END)"
    )


def int_error(x: str) -> str:
    """nullable_int error: NULL, 'other' (junk) or 'data' (overflow)."""
    c = clean(x)
    whole = f"TRY_CAST(regexp_extract({c}, '^[+-]?[0-9]+') AS HUGEINT)"
    return (
        f"(CASE WHEN {c} IS NULL OR {c} = '' THEN NULL "
        f"WHEN NOT regexp_matches({c}, '^[+-]?[0-9]+(\\.[0-9]*)?$') THEN 'other' "
        f"WHEN {whole} IS NULL OR {whole} NOT BETWEEN -2147483648 AND 2147483647 THEN 'data' END)"
    )


def parse_date(x: str) -> str:
    """parse_date_dayfirst over the four accepted layouts."""
    c = clean(x)
    return (
        "COALESCE("
        f"CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN TRY_CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END, "
        f"CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}$') THEN TRY_CAST(try_strptime({c}, '%d/%m/%Y %H:%M') AS DATE) END, "
        f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') THEN TRY_CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END, "
        f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') THEN TRY_CAST(try_strptime({c}, '%Y-%m-%d %H:%M:%S') AS DATE) END)"
    )


def _over(limits: dict[str, int]) -> str:
    return " OR ".join(f"length({c}) > {n}" for c, n in limits.items())


STUDENT_LIMITS = {
    "code_etudiant": 50, "numero_inscription": 50, "nom": 100, "prenoms": 150, "sexe": 20,
    "naissance_lieu": 100, "nationalite": 50, "bacc_serie": 50, "bacc_centre": 100, "adresse": 255,
    "telephone": 50, "mail": 100, "cin": 100, "cin_lieu": 100,
}
STUDENT_TEXT = [c for c in STUDENT_LIMITS if c != "code_etudiant"]

_LOAD_TEMPLATE = f"""
inst_rows AS (
  SELECT src_file, src_row, {key('institution_id')} AS id_institution, {clean('institution_nom')} AS nom,
         {clean('institution_type')} AS type_institution
  FROM institution_sheet),
inst_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_institution ORDER BY src_row) AS rn
                 FROM inst_rows WHERE id_institution IS NOT NULL) WHERE rn = 1),
inst_early AS (
  SELECT *, CASE WHEN length(id_institution) > 32 OR length(nom) > 255 OR length(type_institution) > 10 THEN 'data'
                 WHEN nom IS NULL OR type_institution IS NULL THEN 'other' END AS early FROM inst_first),
inst_status AS (
  SELECT *, COALESCE(early, CASE WHEN nom IS NOT NULL AND row_number() OVER (PARTITION BY nom, early IS NULL ORDER BY src_row) > 1
                                 AND early IS NULL THEN 'unique' END, 'accepted') AS status FROM inst_early),
group1 AS (SELECT count(*) FILTER (WHERE status <> 'accepted') = 0 AS ok FROM inst_status),
inst_ok AS (SELECT id_institution FROM inst_status WHERE status = 'accepted' AND (SELECT ok FROM group1)),
hier AS (
  SELECT src_file, src_row, {key('institution_id')} AS institution_id, {key('composante')} AS composante,
         label_composante, {key('domaine')} AS domaine, label_domaine, {key('id_mention')} AS id_mention,
         mention, label_mention, {key('id_parcours')} AS id_parcours, parcours, label_parcours, date_creation, date_fin
  FROM hierarchy_sheet),
fac AS (
  SELECT * FROM (SELECT src_file, src_row, composante AS code, {clean('label_composante')} AS label, institution_id AS id_institution,
                        row_number() OVER (PARTITION BY composante ORDER BY src_row) AS rn
                 FROM hier WHERE composante IS NOT NULL) WHERE rn = 1),
fac_status AS (
  SELECT *, CASE WHEN length(code) > 10 OR length(label) > 100 OR length(id_institution) > 32 THEN 'data'
                 WHEN id_institution IS NOT NULL AND id_institution NOT IN (SELECT id_institution FROM inst_ok) THEN 'fk'
                 ELSE 'accepted' END AS status FROM fac),
dom AS (
  SELECT * FROM (SELECT src_file, src_row, domaine AS code, {clean('label_domaine')} AS label,
                        row_number() OVER (PARTITION BY domaine ORDER BY src_row) AS rn
                 FROM hier WHERE domaine IS NOT NULL) WHERE rn = 1),
dom_status AS (
  SELECT *, CASE WHEN length(code) > 10 OR length(label) > 100 THEN 'data' ELSE 'accepted' END AS status FROM dom),
men AS (
  SELECT * FROM (SELECT src_file, src_row, id_mention, {clean('mention')} AS code_mention, {clean('label_mention')} AS label,
                        composante AS composante_code, domaine AS domaine_code,
                        row_number() OVER (PARTITION BY id_mention ORDER BY src_row) AS rn
                 FROM hier WHERE id_mention IS NOT NULL) WHERE rn = 1),
men_status AS (
  SELECT *, CASE WHEN length(id_mention) > 50 OR length(code_mention) > 20 OR length(label) > 100
                      OR length(composante_code) > 10 OR length(domaine_code) > 10 THEN 'data'
                 WHEN (composante_code IS NOT NULL AND composante_code NOT IN (SELECT code FROM fac_status WHERE status = 'accepted'))
                   OR (domaine_code IS NOT NULL AND domaine_code NOT IN (SELECT code FROM dom_status WHERE status = 'accepted')) THEN 'fk'
                 ELSE 'accepted' END AS status FROM men),
par AS (
  SELECT * FROM (SELECT src_file, src_row, id_parcours, {clean('parcours')} AS code_parcours, {clean('label_parcours')} AS label,
                        id_mention AS mention_id, {int_value('date_creation')} AS date_creation, {int_value('date_fin')} AS date_fin,
                        {int_error('date_creation')} AS e1, {int_error('date_fin')} AS e2,
                        row_number() OVER (PARTITION BY id_parcours ORDER BY src_row) AS rn
                 FROM hier WHERE id_parcours IS NOT NULL) WHERE rn = 1),
par_status AS (
  SELECT *, CASE WHEN mention_id IS NULL THEN 'skipped'
                 WHEN length(id_parcours) > 50 OR length(code_parcours) > 20 OR length(label) > 100 OR length(mention_id) > 50
                      OR e1 = 'data' OR e2 = 'data' THEN 'data'
                 WHEN e1 = 'other' OR e2 = 'other' THEN 'other'
                 WHEN mention_id NOT IN (SELECT id_mention FROM men_status WHERE status = 'accepted') THEN 'fk'
                 ELSE 'accepted' END AS status FROM par),
group2 AS (
  SELECT (SELECT ok FROM group1) AND
         (SELECT count(*) FROM fac_status WHERE status IN ('data','other','fk','unique')) +
         (SELECT count(*) FROM dom_status WHERE status IN ('data','other','fk','unique')) +
         (SELECT count(*) FROM men_status WHERE status IN ('data','other','fk','unique')) +
         (SELECT count(*) FROM par_status WHERE status IN ('data','other','fk','unique')) = 0 AS ok),
tracks AS (SELECT id_parcours FROM par_status WHERE status = 'accepted' AND (SELECT ok FROM group2)@@STORED_TRACKS@@),
enr AS (
  SELECT src_file, src_row, received_at, {key('code_inscription')} AS code_inscription, {key('code_etudiant')} AS code_etudiant,
         {key('annee_universitaire')} AS annee_universitaire, {key('id_parcours_caractere')} AS id_parcours,
         {key('niveau')} AS niveau, {clean('formation')} AS formation,
         {', '.join(clean(c) + ' AS ' + c for c in STUDENT_TEXT)},
         {parse_date('naissance_date')} AS naissance_date, {parse_date('cin_date')} AS cin_date,
         {int_value('bacc_annee')} AS bacc_annee, {int_error('bacc_annee')} AS bacc_error,
         row_number() OVER (ORDER BY received_at, src_file, src_row) AS seq
  FROM enrolment_sheet),
years AS (
  SELECT annee_universitaire AS annee, length(annee_universitaire) > 9 AS bad
  FROM enr WHERE annee_universitaire IS NOT NULL GROUP BY annee_universitaire),
stu_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code_etudiant ORDER BY seq) AS rn
                 FROM enr WHERE code_etudiant IS NOT NULL) WHERE rn = 1),
stu_status AS (
  SELECT *, CASE WHEN {_over(STUDENT_LIMITS)} OR bacc_error = 'data' THEN 'data'
                 WHEN bacc_error = 'other' THEN 'other' ELSE 'accepted' END AS status FROM stu_first),
stu_parents AS (SELECT code_etudiant FROM stu_status WHERE status = 'accepted'@@STORED_STUDENTS@@),
year_parents AS (SELECT annee FROM years WHERE NOT bad@@STORED_YEARS@@),
stored_enr AS (@@STORED_ENROLMENTS@@),
enr_early AS (
  SELECT *, CASE WHEN code_inscription IS NULL OR code_etudiant IS NULL OR annee_universitaire IS NULL
                      OR id_parcours IS NULL OR niveau IS NULL THEN 'skipped'
                 WHEN length(code_inscription) > 50 OR length(code_etudiant) > 50 OR length(annee_universitaire) > 9
                      OR length(id_parcours) > 50 OR length(niveau) > 20 OR length(formation) > 20 THEN 'data'
                 WHEN code_etudiant NOT IN (SELECT code_etudiant FROM stu_parents)
                      OR annee_universitaire NOT IN (SELECT annee FROM year_parents)
                      OR id_parcours NOT IN (SELECT id_parcours FROM tracks) THEN 'fk' END AS early
  FROM enr),
enr_st AS (
  SELECT e.*, (e.early IS NULL AND EXISTS (SELECT 1 FROM stored_enr s WHERE s.code_etudiant = e.code_etudiant
      AND s.annee_universitaire = e.annee_universitaire AND s.id_parcours = e.id_parcours AND s.niveau = e.niveau
      AND s.code_inscription <> e.code_inscription)) AS stored_held
  FROM enr_early e),
enr_last AS (
  SELECT *, CASE WHEN early IS NULL AND NOT stored_held THEN
              row_number() OVER (PARTITION BY code_inscription, (early IS NULL AND NOT stored_held) ORDER BY seq DESC) END AS from_last
  FROM enr_st),
enr_hold AS (
  SELECT *, CASE WHEN from_last = 1 THEN
              row_number() OVER (PARTITION BY code_etudiant, annee_universitaire, id_parcours, niveau, (from_last = 1) ORDER BY seq) END AS in_tuple
  FROM enr_last),
enr_status AS (
  SELECT *, COALESCE(early, CASE WHEN stored_held THEN 'unique' WHEN from_last > 1 THEN 'superseded'
                                 WHEN in_tuple > 1 THEN 'unique' ELSE 'accepted' END) AS status
  FROM enr_hold),
enr_flags AS (
  SELECT *,
    list_sort(list_filter([
      CASE WHEN code_etudiant NOT IN (SELECT code_etudiant FROM stu_parents) THEN 'code_etudiant' END,
      CASE WHEN annee_universitaire NOT IN (SELECT annee FROM year_parents) THEN 'annee_universitaire' END,
      CASE WHEN id_parcours NOT IN (SELECT id_parcours FROM tracks) THEN 'id_parcours' END], lambda x: x IS NOT NULL)) AS fk_cols,
    list_sort(list_filter([
      CASE WHEN length(code_inscription) > 50 THEN 'code_inscription' END, CASE WHEN length(code_etudiant) > 50 THEN 'code_etudiant' END,
      CASE WHEN length(annee_universitaire) > 9 THEN 'annee_universitaire' END, CASE WHEN length(id_parcours) > 50 THEN 'id_parcours' END,
      CASE WHEN length(niveau) > 20 THEN 'niveau' END, CASE WHEN length(formation) > 20 THEN 'formation' END], lambda x: x IS NOT NULL)) AS data_cols
  FROM enr_status WHERE status <> 'skipped'),
inst_w AS (SELECT * FROM inst_status WHERE status = 'accepted' AND (SELECT ok FROM group1)),
fac_w AS (SELECT * FROM fac_status WHERE status = 'accepted' AND (SELECT ok FROM group2)),
dom_w AS (SELECT * FROM dom_status WHERE status = 'accepted' AND (SELECT ok FROM group2)),
men_w AS (SELECT * FROM men_status WHERE status = 'accepted' AND (SELECT ok FROM group2)),
par_w AS (SELECT * FROM par_status WHERE status = 'accepted' AND (SELECT ok FROM group2)),
accepted_enr AS (SELECT * FROM enr_status WHERE status = 'accepted'),
chain AS (
  SELECT e.code_inscription, e.id_parcours, m.id_mention, m.composante_code, m.domaine_code, f.id_institution, i.nom AS institution_nom
  FROM accepted_enr e
  LEFT JOIN par_w p ON p.id_parcours = e.id_parcours
  LEFT JOIN men_w m ON m.id_mention = p.mention_id
  LEFT JOIN fac_w f ON f.code = m.composante_code
  LEFT JOIN inst_w i ON i.id_institution = f.id_institution)
"""


_EMPTY_STORE = (
    "SELECT CAST(NULL AS VARCHAR) AS code_inscription, CAST(NULL AS VARCHAR) AS code_etudiant, "
    "CAST(NULL AS VARCHAR) AS annee_universitaire, CAST(NULL AS VARCHAR) AS id_parcours, "
    "CAST(NULL AS VARCHAR) AS niveau, CAST(NULL AS VARCHAR) AS formation WHERE false"
)


def load_ctes(stored: bool = False) -> str:
    """The load as CTEs, into empty tables or over the stored tracks, students, years and
    enrolments (parents are stored plus accepted keys; stored tuples block other codes)."""
    subs = {
        "@@STORED_TRACKS@@": " UNION SELECT id_parcours FROM track_store" if stored else "",
        "@@STORED_STUDENTS@@": " UNION SELECT code_etudiant FROM student_store" if stored else "",
        "@@STORED_YEARS@@": " UNION SELECT annee FROM year_store" if stored else "",
        "@@STORED_ENROLMENTS@@": "SELECT * FROM enrolment_store" if stored else _EMPTY_STORE,
    }
    out = _LOAD_TEMPLATE
    for k, v in subs.items():
        out = out.replace(k, v)
    return out


LOAD_CTES = load_ctes(False)

_REPORT_SELECT = """, grid AS (
  SELECT * FROM (VALUES ('institutions'), ('composantes'), ('domaines'), ('mentions'), ('parcours'),
                        ('annees_universitaires'), ('etudiants'), ('inscriptions')) a(entity),
                (VALUES ('skipped'), ('duplicate'), ('data'), ('other'), ('fk'), ('unique'), ('superseded'), ('accepted')) b(status)),
g1 AS (SELECT ok FROM group1),
rep AS (
  SELECT 'institutions' AS entity, 'skipped' AS status, count(*) FILTER (WHERE id_institution IS NULL) AS n FROM inst_rows
  UNION ALL SELECT 'institutions', 'duplicate', count(id_institution) - count(DISTINCT id_institution) FROM inst_rows
  UNION ALL SELECT 'institutions', status, count(*) FROM inst_status GROUP BY status
  UNION ALL SELECT 'composantes', 'skipped', count(*) FILTER (WHERE composante IS NULL) FROM hier WHERE (SELECT ok FROM g1)
  UNION ALL SELECT 'composantes', 'duplicate', count(composante) - count(DISTINCT composante) FROM hier WHERE (SELECT ok FROM g1)
  UNION ALL SELECT 'composantes', status, count(*) FROM fac_status WHERE (SELECT ok FROM g1) GROUP BY status
  UNION ALL SELECT 'domaines', 'skipped', count(*) FILTER (WHERE domaine IS NULL) FROM hier WHERE (SELECT ok FROM g1)
  UNION ALL SELECT 'domaines', 'duplicate', count(domaine) - count(DISTINCT domaine) FROM hier WHERE (SELECT ok FROM g1)
  UNION ALL SELECT 'domaines', status, count(*) FROM dom_status WHERE (SELECT ok FROM g1) GROUP BY status
  UNION ALL SELECT 'mentions', 'skipped', count(*) FILTER (WHERE id_mention IS NULL) FROM hier WHERE (SELECT ok FROM g1)
  UNION ALL SELECT 'mentions', 'duplicate', count(id_mention) - count(DISTINCT id_mention) FROM hier WHERE (SELECT ok FROM g1)
  UNION ALL SELECT 'mentions', status, count(*) FROM men_status WHERE (SELECT ok FROM g1) GROUP BY status
  UNION ALL SELECT 'parcours', 'skipped', count(*) FILTER (WHERE id_parcours IS NULL) FROM hier WHERE (SELECT ok FROM g1)
  UNION ALL SELECT 'parcours', 'duplicate', count(id_parcours) - count(DISTINCT id_parcours) FROM hier WHERE (SELECT ok FROM g1)
  UNION ALL SELECT 'parcours', status, count(*) FROM par_status WHERE (SELECT ok FROM g1) GROUP BY status
  UNION ALL SELECT 'annees_universitaires', CASE WHEN bad THEN 'data' ELSE 'accepted' END, count(*) FROM years GROUP BY 2
  UNION ALL SELECT 'etudiants', 'skipped', count(*) FILTER (WHERE code_etudiant IS NULL) FROM enr
  UNION ALL SELECT 'etudiants', 'duplicate', count(code_etudiant) - count(DISTINCT code_etudiant) FROM enr
  UNION ALL SELECT 'etudiants', status, count(*) FROM stu_status GROUP BY status
  UNION ALL SELECT 'inscriptions', status, count(*) FROM enr_status GROUP BY status)
SELECT g.entity, g.status, CAST(COALESCE(sum(r.n), 0) AS BIGINT) AS n,
  CASE WHEN g.entity = 'institutions' THEN (SELECT ok FROM group1)
       WHEN g.entity IN ('composantes', 'domaines', 'mentions', 'parcours') THEN (SELECT ok FROM group2)
       ELSE true END AS written
FROM grid g LEFT JOIN rep r ON r.entity = g.entity AND r.status = g.status GROUP BY g.entity, g.status"""


def with_load(select: str, stored: bool = False) -> str:
    """A query over the restated load: ``WITH <load CTEs> <select>``."""
    return "WITH " + load_ctes(stored).strip() + "\n" + select


def load_report(stored: bool = False) -> str:
    """The 64-row load report (entity, status, n, written)."""
    return with_load(_REPORT_SELECT, stored)
