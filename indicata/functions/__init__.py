"""Column-level helpers built only from ``pyspark.sql.functions``."""

from indicata.functions.codes import code_decode, prefix_lookup, risk_band, target_gap, target_status
from indicata.functions.hashing import record_hash, row_digest
from indicata.functions.numeric import in_range, is_missing, mean_2dp, pct, round2, stddev_2dp

__all__ = [
    "code_decode",
    "in_range",
    "is_missing",
    "mean_2dp",
    "pct",
    "prefix_lookup",
    "record_hash",
    "risk_band",
    "round2",
    "row_digest",
    "stddev_2dp",
    "target_gap",
    "target_status",
]
