"""Tariff profile classification of a meter configuration."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tariff profile code for each (customer type, time-of-use dials) pair. Matching is exact:
# case, accents, spaces and Unicode normalisation form all count.
TARIFF_PROFILES = {
    ("Résidentiel", "Base"): "RES1",
    ("Résidentiel", "HP/HC"): "RES2",
    ("Professionnel", "Base"): "PRO1",
    ("Professionnel", "HP/HC"): "PRO2",
    ("Entreprise", "Base"): "ENT1",
    ("Entreprise", "HP/HC"): "ENT2",
    ("Entreprise", "HPH/HPE/HCH/HCE"): "ENT4",
}
# The code of every other pair, nulls included.
UNCLASSIFIED = "ERR"


def tariff_profile(profile_type, dials) -> Column:
    kind = F.col(profile_type) if isinstance(profile_type, str) else profile_type
    dial = F.col(dials) if isinstance(dials, str) else dials
    expr = None
    for (k, d), code in TARIFF_PROFILES.items():
        cond = (kind == F.lit(k)) & (dial == F.lit(d))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(UNCLASSIFIED))
