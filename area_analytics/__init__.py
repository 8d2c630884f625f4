"""Area analytics: clean delimited export records and compare datasets area by area.

The package is organised the way the work flows:

* ``sources``   - reading raw export lines and CSV folders, and the writers (sinks).
* ``functions`` - column expressions: token picking, typing, recoding, rounding.
* ``operators`` - DataFrame building blocks: dedup, profiling, statistics, model steps.
* ``plans``     - the food-safety study built from those blocks, one function per report.
* ``streaming`` - the same reports maintained incrementally with Structured Streaming.
* ``study``     - one function per report of a Spark session and the input folder.
* ``blocks``    - each building block on its own over the whole input tables.
* ``jobs``      - batch and streaming jobs that write outputs, with a command line.

Every function returns a lazy ``Column`` or ``DataFrame``; only sinks, model fitting and
streaming runs trigger Spark jobs.
"""

__all__ = ["blocks", "functions", "jobs", "operators", "plans", "sources", "streaming", "study", "workspace"]
