"""cinestat: clean and summarise large movie catalogue tables with PySpark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame operators),
``sources`` (CSV exports, snapshots, catalog tables, landed files), ``plans`` (pipelines
and jobs) and ``streaming`` (landing-file streams).
"""
