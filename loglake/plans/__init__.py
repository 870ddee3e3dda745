"""Named queries that each run one job or report on a captured dataset and return the result.

Every query takes ``(spark, data_dir)``, where ``data_dir`` holds the tables described in
``loglake.sources.capture``. Jobs write to a fresh scratch lake, so the input is never modified.
If a result can be expressed in SQL, ``sql/<query>.sql`` provides an independent reference query.
"""
