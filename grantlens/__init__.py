"""grantlens: Spark jobs that turn grant applications, payment claims, reviewed invoice
lines and company filings into model-ready risk tables.

The library is a set of ``DataFrame -> DataFrame`` operators (``grantlens.operators``),
column expressions (``grantlens.functions``), end-to-end plans (``grantlens.plans``),
streaming jobs (``grantlens.streaming``) and table readers and writers
(``grantlens.sources``). ``grantlens.jobs`` binds them to a folder of source tables.
"""

__version__ = "0.1.0"
