"""tripkit: taxi trip loading, table layout, analytics and data checks on Spark.

Subpackages:

* :mod:`tripkit.sources` -- reading trip files, the zone lookup and JDBC tables;
* :mod:`tripkit.functions` -- column expressions for typing, time and exact sums;
* :mod:`tripkit.operators` -- reusable DataFrame operators (conforming, joins,
  checks, profiles, row ordinals, multiset comparison);
* :mod:`tripkit.plans` -- the jobs and queries built from them;
* :mod:`tripkit.streaming` -- landing monthly files as they arrive.
"""

__version__ = "0.1.0"
