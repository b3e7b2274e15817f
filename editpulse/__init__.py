"""Windowed analytics for wiki recent-changes feeds, built on Spark.

The library turns raw relay lines into typed edit records and answers questions
over tumbling, sliding, hourly and daily windows. Every analytic is a plain
``DataFrame -> DataFrame`` function made of Spark built-ins, so the same code runs
over a table or under Structured Streaming.

Sub-packages:

* ``functions`` - column expressions: line cleaning, field extraction, windows.
* ``sources``   - readers and writers for feed tables, log files and dumps.
* ``operators`` - the analytics themselves.
* ``streaming`` - streaming jobs: late-row routing, windowed results, archives.
* ``plans``     - ready-made queries over a folder of tables, one per report.
"""

__version__ = "0.1.0"
