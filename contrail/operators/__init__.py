"""Generic DataFrame operators, independent of the airline tables."""

from contrail.operators.latest import latest, upsert
from contrail.operators.sequence import with_seq
from contrail.operators.frequency import most_frequent
from contrail.operators.cells import to_cells
from contrail.operators.joins import join_small, is_small
from contrail.operators.audit import (compare_counts, distinct_counts,
                                      duplicate_keys)

__all__ = ["latest", "upsert", "with_seq", "most_frequent", "to_cells",
           "join_small", "is_small", "compare_counts", "distinct_counts",
           "duplicate_keys"]
