"""Table operators: keyed writes, slowly changing dimensions, surrogate keys and constraints."""

from encore.operators.constraints import (
    ConstraintViolation,
    foreign_key_violations,
    not_null_violations,
    primary_key_violations,
    require_empty,
    width_violations,
)
from encore.operators.keyed import (
    anti_join_all,
    insert_if_absent,
    new_rows,
    one_row_per_key,
    update_where,
    upsert,
)
from encore.operators.scd2 import OPEN_END, scd2_merge
from encore.operators.surrogate import hashed_ids, next_id, ordered_ids

__all__ = [
    "ConstraintViolation",
    "OPEN_END",
    "anti_join_all",
    "foreign_key_violations",
    "hashed_ids",
    "insert_if_absent",
    "new_rows",
    "next_id",
    "not_null_violations",
    "one_row_per_key",
    "ordered_ids",
    "primary_key_violations",
    "require_empty",
    "scd2_merge",
    "update_where",
    "upsert",
    "width_violations",
]
