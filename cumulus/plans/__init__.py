"""End-to-end reports, each a function of (spark, data_dir) returning a DataFrame.

- ``daily``: daily tables and lookups on them.
- ``weekly``: weekly increments, death rates and chart points.
- ``mortality``: country totals, first-case dates and fatality rankings.
- ``seasons``: season totals, seasonal leaders and row numbering.
- ``latitude``: latitude bands and death rates per band.
- ``feeds``: long tables and daily roll-ups of the wide feeds, reconciliations.
- ``quality``: quarantine, repeats and column health of the raw reports.
- ``refresh``: rebuild every table in turn, resuming after a stop.
- ``duck``: DuckDB fragments of the SQL that states each report's result.
"""
