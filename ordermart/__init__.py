"""Order analytics on Apache Spark: raw extracts to a star schema, KPI reports and quality checks.

Subpackages: ``functions`` (column expressions), ``operators`` (table builders
and joins), ``plans`` (reports, checks and warehouse jobs), ``sources``
(readers and stored tables) and ``streaming`` (continuous maintenance).
``queries`` holds ready-to-run jobs over a folder of raw tables.
"""

__version__ = "0.1.0"
