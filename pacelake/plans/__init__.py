"""Jobs: functions that take a session and a source directory, then read, transform, optionally write, and return a result.

Jobs that write tables take `output_dir`, the root of the data lake. If it is omitted, they write to a new directory
under the session's `spark.checkpoint.dir`, falling back to its warehouse directory. Date-dependent jobs take `as_of`
and never read the system clock.
"""

from datetime import date

# Default reporting date, fixed so that results are reproducible.
DEFAULT_AS_OF = date(2025, 3, 14)
