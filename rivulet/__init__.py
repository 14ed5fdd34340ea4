"""rivulet: keyed event-stream and changelog analytics on Spark DataFrames.

The library is a set of plain DataFrame -> DataFrame functions (use them with
``df.transform``) plus ready-made jobs for retail, trading, sensor, member,
page-view, loan and ingestion workloads.  Spark does all planning, execution
and state storage; nothing is collected to the driver.

Packages:

* ``rivulet.sources``   -- reading logs and changelogs, decoding payloads
* ``rivulet.functions`` -- Column-level helpers (masking, money, time, text)
* ``rivulet.operators`` -- reusable operators (scans, windows, sessions, joins)
* ``rivulet.plans``     -- the domain jobs, one function per report
* ``rivulet.streaming`` -- Structured Streaming forms, sinks and state
"""

__version__ = "0.1.0"
