"""Name normalization for matching that ignores case, accents and extra spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark has no Unicode normalization function, but bundles the ICU library for collation support.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def fold_name(name: Column) -> Column:
    """Normalize a name: decompose (NFD), strip nonspacing marks, lowercase, trim and collapse repeated spaces."""
    decomposed = F.java_method(
        F.lit(_ICU_NORMALIZER), F.lit("decompose"), name, F.lit(False)
    )
    has_non_ascii = F.octet_length(name) > F.length(name)
    unaccented = F.when(
        has_non_ascii, F.regexp_replace(decomposed, r"\p{Mn}", "")
    ).otherwise(name)
    return F.regexp_replace(F.trim(F.lower(unaccented)), "  +", " ")
