"""End-to-end jobs over a directory of landing tables: ``job(spark, data_dir, ...) -> DataFrame``.

Jobs that write tables accept ``warehouse_dir`` or ``output_dir``. If it is omitted, they write to a new location
in the cluster's shared scratch directory and return the data read back from there.
"""

from datetime import date

from trackmill.sync.options import SyncOptions

# Default date of the latest poll. Eligibility and daily reports depend on it.
DEFAULT_AS_OF = date(2026, 3, 2)
DEFAULT_OPTIONS = SyncOptions(as_of=DEFAULT_AS_OF)
