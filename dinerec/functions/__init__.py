"""Column expressions used by the operators."""

from dinerec.functions.ratings import hash_bucket, is_train, polarity, truncate_stars
from dinerec.functions.tags import STOP_TAGS, tag_set, tag_tokens
from dinerec.functions.vectors import (
    ZERO_TOLERANCE,
    sparse_dot,
    entries_norm,
    float_dot,
    pack_entries,
    snap_zero,
)

__all__ = [
    "STOP_TAGS",
    "ZERO_TOLERANCE",
    "sparse_dot",
    "entries_norm",
    "float_dot",
    "hash_bucket",
    "is_train",
    "pack_entries",
    "polarity",
    "snap_zero",
    "tag_set",
    "tag_tokens",
    "truncate_stars",
]
