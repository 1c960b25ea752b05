"""swingtake: swing-or-take decision analytics on Spark.

The library measures how many runs a batter gains or loses by choosing to
swing at or take each pitch.  It cleans a pitch-by-pitch feed, estimates the
expected run value of each action in every location-count bucket, scores each
choice against the better action, ranks batters against the league, and trains
and explains a boosted-tree model of the decision cost.

Layout:

* ``functions``  column expressions (swing flag, state keys, grid cells, ...)
* ``sources``    table readers, date-range scans, feed parsing, exports
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the landing jobs
"""

__version__ = "0.1.0"
