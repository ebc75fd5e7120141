"""Circuit names and locations put right from a list that the caller supplies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.patches import patch_cells

CORRECTION_SCHEMA = "circuitId bigint, field string, value string"
CORRECTED_FIELDS = ("name", "location")

#: Circuits whose source names are wrong beyond broken encoding.
KNOWN_CORRECTIONS = [
    (4, "location", "Montmeló"),
    (18, "name", "Autódromo José Carlos Pace"),
    (20, "name", "Nürburgring"),
    (20, "location", "Nürburg"),
    (25, "name", "Autódromo Juan y Oscar Gálvez"),
    (27, "name", "Autódromo do Estoril"),
    (32, "name", "Autódromo Hermanos Rodríguez"),
    (36, "name", "Autódromo Internacional Nelson Piquet"),
    (49, "name", "Montjuïc"),
]


def check_corrections(corrections: DataFrame) -> None:
    """Raises `ValueError` for an unknown field, a missing value, or two values for one field."""
    allowed = F.coalesce(F.col("field").isin(*CORRECTED_FIELDS), F.lit(False))
    wrong = corrections.groupBy("circuitId", "field").agg(
        F.count_distinct("value").alias("n"), F.count_if(F.col("value").isNull()).alias("n_null")
    ).where(~allowed | (F.col("n") != 1) | (F.col("n_null") > 0)).first()
    if wrong:
        raise ValueError(f"correction of {wrong.field!r} for circuit {wrong.circuitId}: "
                         f"needs one value, and a field out of {', '.join(CORRECTED_FIELDS)}")


def correct_circuits(circuits: DataFrame, corrections: DataFrame) -> DataFrame:
    """Cleaned circuits with each corrected field holding the supplied value; all else stays."""
    check_corrections(corrections)
    wide = corrections.groupBy("circuitId").pivot("field", list(CORRECTED_FIELDS)).agg(F.max("value"))
    return patch_cells(circuits, "circuitId", wide)


def unmatched_corrections(circuits: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections whose circuit does not exist."""
    return corrections.distinct().join(circuits, "circuitId", "left_anti")
