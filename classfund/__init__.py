"""Analytics over classroom-crowdfunding data, as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - readers for stored tables, CSV files and raw export lines
* ``functions`` - column expressions (money, dates, ids, display text, validation)
* ``operators`` - lookups, roll-ups, rankings, profiling, cleaning, writes, models
* ``streaming`` - Structured Streaming versions of the request writes and totals
* ``plans``     - named jobs that read the tables under a root folder and
  return one result each
"""

__version__ = "0.1.0"
