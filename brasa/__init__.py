"""brasa: Spark jobs that turn landed satellite fire detections into daily,
per-municipality fire tables, model features and fire-risk models.

The package is organised by kind of work:

* ``functions``  column expressions (parsing, distances, calendar, risk class)
* ``sources``    reading landed detections, export manifests and CSV exports
* ``operators``  DataFrame -> DataFrame steps (validation, repair, rollup, windows, records)
* ``plans``      whole jobs that read a folder of tables and compose the operators
* ``streaming``  the same jobs run file by file as exports land
* ``modeling``   temporal folds, Spark ML models and their metrics
"""

__version__ = "0.1.0"
