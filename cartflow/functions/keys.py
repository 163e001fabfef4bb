"""Key comparison rules.

Keys compare exactly by default: case, accents, spaces and odd date spellings make different keys.
A relational serving database often compares text keys case- and accent-insensitively and ignores
trailing spaces; ``collate_keys`` gives the same rule in Spark, so that grouping, joins and merges
fold such keys together exactly as that database would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Case- and accent-insensitive, trailing spaces ignored.
DATABASE_COLLATION = "UNICODE_CI_AI_RTRIM"


def collate_keys(df: DataFrame, columns: Sequence[str], collation: str = DATABASE_COLLATION) -> DataFrame:
    """``df`` with the given text columns compared under ``collation`` from here on."""
    for c in columns:
        df = df.withColumn(c, F.collate(F.col(c), collation))
    return df
