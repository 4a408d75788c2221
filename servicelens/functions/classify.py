"""Rule-based classifiers as Column expressions: asset class, urgency level, provider name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from servicelens.functions import rules
from servicelens.functions.text import strip, title_case


def asset_class(category: Column, class_rules=rules.ASSET_CLASS_RULES, other: str = rules.OTHER_CLASS) -> Column:
    """First-match keyword classification of a category label.

    The label is upper-cased by Unicode rules; a null label reads as the text
    'NONE' and so falls through to ``other``.
    """
    text = F.upper(F.coalesce(category, F.lit("None")))
    expr = None
    for groups, cls in class_rules:
        cond = None
        for group in groups:
            any_of = None
            for word in group:
                hit = text.contains(word)
                any_of = hit if any_of is None else (any_of | hit)
            cond = any_of if cond is None else (cond & any_of)
        expr = F.when(cond, F.lit(cls)) if expr is None else expr.when(cond, F.lit(cls))
    return F.lit(other) if expr is None else expr.otherwise(F.lit(other))


def urgency_level(raw: Column, levels: Mapping[str, str] = rules.URGENCY_LEVELS, unrated: str = rules.UNRATED) -> Column:
    """Normalised urgency: strip, upper-case, look up; anything else (null, blank) is unrated."""
    key = F.upper(strip(raw))
    lookup = F.create_map(*[F.lit(x) for kv in levels.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, key), F.lit(unrated))


def provider_key(raw: Column, drop_commas: bool = True) -> Column:
    """Lookup key of a provider text: commas removed, stripped, lower-cased; null reads 'none'.

    With ``drop_commas=False`` commas are kept, so 'Taller, Lopez' and
    'Taller Lopez' stay different names.
    """
    text = F.regexp_replace(raw, ",", "") if drop_commas else raw
    return F.coalesce(F.lower(strip(text)), F.lit(rules.NULL_PROVIDER_TEXT))


def canonical_provider(key: Column, alias_canonical: Column) -> Column:
    """Canonical name: the alias table's name when the key is an alias, else the key title-cased."""
    return F.coalesce(alias_canonical, title_case(key))


def is_external(provider: Column, excluded: Sequence[str] = rules.EXCLUDED_PROVIDERS) -> Column:
    """Whether a canonical provider name is an outside business (exact, case-sensitive match)."""
    return ~provider.isin(list(excluded))
