"""Table specs: the eight target tables of an academic registry, their keys, length
limits, foreign keys and unique tuples. The loads and checks are driven by these."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STATUSES: tuple[str, ...] = ("skipped", "duplicate", "data", "other", "fk", "unique", "superseded", "accepted")
REJECT_CLASSES: tuple[str, ...] = ("data", "other", "fk", "unique")


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType = field(default_factory=T.StringType)
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    pk: str
    columns: tuple[Column, ...]
    foreign_keys: tuple[tuple[str, str], ...] = ()  # (column, parent table)
    unique: tuple[str, ...] = ()
    kept: tuple[str, ...] = ("description",)  # columns a load never supplies

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def limits(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length}

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])


S, I, D = T.StringType(), T.IntegerType(), T.DateType()

INSTITUTIONS = TableSpec(
    "institutions",
    "id_institution",
    (Column("id_institution", S, 32), Column("nom", S, 255), Column("type_institution", S, 10), Column("description")),
    unique=("nom",),
)
COMPOSANTES = TableSpec(
    "composantes",
    "code",
    (Column("code", S, 10), Column("label", S, 100), Column("description"), Column("id_institution", S, 32)),
    foreign_keys=(("id_institution", "institutions"),),
)
DOMAINES = TableSpec("domaines", "code", (Column("code", S, 10), Column("label", S, 100), Column("description")))
MENTIONS = TableSpec(
    "mentions",
    "id_mention",
    (
        Column("id_mention", S, 50),
        Column("code_mention", S, 20),
        Column("label", S, 100),
        Column("description"),
        Column("composante_code", S, 10),
        Column("domaine_code", S, 10),
    ),
    foreign_keys=(("composante_code", "composantes"), ("domaine_code", "domaines")),
)
PARCOURS = TableSpec(
    "parcours",
    "id_parcours",
    (
        Column("id_parcours", S, 50),
        Column("code_parcours", S, 20),
        Column("label", S, 100),
        Column("description"),
        Column("mention_id", S, 50),
        Column("date_creation", I),
        Column("date_fin", I),
    ),
    foreign_keys=(("mention_id", "mentions"),),
)
ANNEES = TableSpec("annees_universitaires", "annee", (Column("annee", S, 9), Column("description")))
ETUDIANTS = TableSpec(
    "etudiants",
    "code_etudiant",
    (
        Column("code_etudiant", S, 50),
        Column("numero_inscription", S, 50),
        Column("nom", S, 100),
        Column("prenoms", S, 150),
        Column("sexe", S, 20),
        Column("naissance_date", D),
        Column("naissance_lieu", S, 100),
        Column("nationalite", S, 50),
        Column("bacc_annee", I),
        Column("bacc_serie", S, 50),
        Column("bacc_centre", S, 100),
        Column("adresse", S, 255),
        Column("telephone", S, 50),
        Column("mail", S, 100),
        Column("cin", S, 100),
        Column("cin_date", D),
        Column("cin_lieu", S, 100),
    ),
    kept=(),
)
INSCRIPTIONS = TableSpec(
    "inscriptions",
    "code_inscription",
    (
        Column("code_inscription", S, 50),
        Column("code_etudiant", S, 50),
        Column("annee_universitaire", S, 9),
        Column("id_parcours", S, 50),
        Column("niveau", S, 20),
        Column("formation", S, 20),
    ),
    foreign_keys=(
        ("code_etudiant", "etudiants"),
        ("annee_universitaire", "annees_universitaires"),
        ("id_parcours", "parcours"),
    ),
    unique=("code_etudiant", "annee_universitaire", "id_parcours", "niveau"),
    kept=(),
)

TABLES: dict[str, TableSpec] = {
    t.name: t for t in (INSTITUTIONS, COMPOSANTES, DOMAINES, MENTIONS, PARCOURS, ANNEES, ETUDIANTS, INSCRIPTIONS)
}
# Parents before children: the order in which tables are loaded and delivered.
LOAD_ORDER: tuple[str, ...] = tuple(TABLES)
HIERARCHY_GROUP_1: tuple[str, ...] = ("institutions",)
HIERARCHY_GROUP_2: tuple[str, ...] = ("composantes", "domaines", "mentions", "parcours")
ENROLMENT_STAGE: tuple[str, ...] = ("annees_universitaires", "etudiants", "inscriptions")

# The 22 cells of an enrolment workbook, in sheet order, and which must exist.
ENROLMENT_CELLS: tuple[str, ...] = (
    "code_inscription",
    "code_etudiant",
    "annee_universitaire",
    "id_parcours_caractere",
    "niveau",
    "formation",
    "numero_inscription",
    "nom",
    "prenoms",
    "sexe",
    "naissance_date",
    "naissance_lieu",
    "nationalite",
    "bacc_annee",
    "bacc_serie",
    "bacc_centre",
    "adresse",
    "telephone",
    "mail",
    "cin",
    "cin_date",
    "cin_lieu",
)
ENROLMENT_REQUIRED: tuple[str, ...] = (
    "code_inscription",
    "code_etudiant",
    "annee_universitaire",
    "id_parcours",
    "niveau",
    "nom",
    "prenoms",
    "sexe",
    "naissance_date",
    "bacc_annee",
    "cin_date",
)
ENROLMENT_OPTIONAL: tuple[str, ...] = (
    "formation",
    "numero_inscription",
    "naissance_lieu",
    "nationalite",
    "bacc_serie",
    "bacc_centre",
    "adresse",
    "telephone",
    "mail",
    "cin",
    "cin_lieu",
)
HIERARCHY_CELLS: tuple[str, ...] = (
    "institution_id",
    "composante",
    "label_composante",
    "domaine",
    "label_domaine",
    "id_mention",
    "mention",
    "label_mention",
    "id_parcours",
    "parcours",
    "label_parcours",
    "date_creation",
    "date_fin",
)
HIERARCHY_KEYS: tuple[str, ...] = ("institution_id", "composante", "domaine", "id_mention", "id_parcours")
INSTITUTION_CELLS: tuple[str, ...] = ("institution_id", "institution_nom", "institution_type")

# Student attributes besides the key, as stored in etudiants.
STUDENT_ATTRIBUTES: tuple[str, ...] = tuple(c.name for c in ETUDIANTS.columns[1:])
STUDENT_TEXT: tuple[str, ...] = tuple(
    c.name for c in ETUDIANTS.columns[1:] if isinstance(c.dtype, T.StringType)
)
# Enrolment keys as they appear after staging (the track cell is renamed id_parcours).
ENROLMENT_KEYS: tuple[str, ...] = ("code_inscription", "code_etudiant", "annee_universitaire", "id_parcours", "niveau")
