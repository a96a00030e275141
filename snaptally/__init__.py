"""snaptally: Spark analytics over cumulative snapshot feeds.

A snapshot feed reports, again and again, the running totals of many
entities (here: precinct vote counts).  The package normalises such a feed,
answers latest-state and time-series questions over it, checks its quality,
and applies validated bulk corrections with a change log.  Every operator is
a plain ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans it and it runs unchanged from a laptop to a
cluster.

Where to look:

* :mod:`snaptally.operators` - the operators (normalisation, latest state,
  roll-ups, series, quality, corrections, replays, approximations,
  forecasts, point lookups);
* :mod:`snaptally.plans` - jobs of ``(spark, folder)`` that read the tables,
  run an operator and write what must be kept;
* :mod:`snaptally.streaming` - the same reports maintained from the feed
  read as a stream;
* ``python -m snaptally --list`` - every job, runnable from the command line.
"""

__version__ = "0.1.0"
