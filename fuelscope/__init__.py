"""fuelscope: retail fuel-price survey analytics on Apache Spark.

The package turns the public fuel-price survey files (semicolon-delimited CSV
files, ZIP archives and the portal pages that list them) into Spark
DataFrames and answers the survey questions with DataFrame plans:

* ``sources``   -- readers and writers: survey tables, text lines, landing
                   folder (CSV and ZIP), the current-table layout.
* ``functions`` -- column expressions: price parsing, dates, HTML titles,
                   slugs, money formatting.
* ``operators`` -- reusable DataFrame -> DataFrame steps: latest load per
                   file, price statistics, top-k and extremes, first-free
                   file naming.
* ``plans``     -- the questions, audits, catalog and report jobs, each as a
                   function of DataFrames plus a ``*_from_tables`` variant
                   that reads the tables from a folder.
* ``streaming`` -- Structured Streaming jobs that keep the current table and
                   its statistics up to date as loads arrive.
"""

__version__ = "0.1.0"
