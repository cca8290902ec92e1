"""transitlake: Spark jobs that turn raw bus-transit feeds into clean and aggregate tables.

Two raw inputs feed the library:

* the vehicle-position feed, landed as packed ``;``-joined records
  (``position_records``) or as raw API answers (``position_responses``);
* the yearly trip log, one text row per CSV line (``trip_log_raw``) plus the
  manifest of the period files it came from (``trip_periods``).

Everything is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function built
from Spark's own expressions, so Catalyst plans and optimises the work and the
same code runs on a laptop or a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
