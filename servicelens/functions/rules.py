"""Business rules of the maintenance dashboard, stated as plain values.

Every constant here is a value that has to match the dashboard's
definitions exactly for its numbers to agree: the asset-class keyword
rules, the urgency vocabulary, the provider exclusion list and the display
order of urgency levels.  Functions take them as defaults so that callers
can pass wider rule sets.
"""

from __future__ import annotations

# Asset classes, first match wins.  Each rule is (all-of keyword groups, class);
# a keyword group matches when the upper-cased category label contains any
# of its spellings.
ASSET_CLASS_RULES: tuple[tuple[tuple[tuple[str, ...], ...], str], ...] = (
    ((("AGRICOLA", "AGRÍCOLA"), ("MAQUINARIA",)), "Maquinaria Agrícola"),
    ((("AGRICOLA", "AGRÍCOLA"), ("HERRAMIENTA",)), "Herramienta Agrícola"),
    ((("PESADA",),), "Maquinaria Pesada"),
    ((("INSTALACION", "INSTALACIÓN"),), "Instalaciones"),
)
# Class of a category that matches no rule (a null label included).
OTHER_CLASS = "Otros"
# The four classes the dashboard offers and selects by default; 'Otros' is not among them.
DEFAULT_CLASSES: tuple[str, ...] = (
    "Maquinaria Agrícola",
    "Maquinaria Pesada",
    "Herramienta Agrícola",
    "Instalaciones",
)

# Urgency vocabulary: stripped, upper-cased raw text -> level.  Anything else is UNRATED.
URGENCY_LEVELS: dict[str, str] = {
    "URGENTE": "Urgente",
    "ALTA": "Urgente",
    "MEDIO": "Media",
    "BAJO": "Baja",
}
UNRATED = "S/E"
URGENT = "Urgente"
# Display order of the urgency bars.
LEVEL_ORDER: tuple[str, ...] = ("Baja", "Media", "Urgente", "S/E")

# Canonical provider names that mean in-house work or no provider at all.  Matched
# exactly (case-sensitive) after canonicalisation, so 'Serv.Internos' is external.
EXCLUDED_PROVIDERS: tuple[str, ...] = (
    "S/E",
    "Nan",
    "None",
    "",
    "Serv. Internos",
    "Serv.internos",
    "0",
    "Servicio Interno",
)
# Text a null provider takes before the alias lookup (so the 'none' alias applies).
NULL_PROVIDER_TEXT = "none"

# Size of the dashboard's rankings.
TOP_K = 10
# Number of reports the failure diagnosis sends per model call.
BATCH_SIZE = 30
