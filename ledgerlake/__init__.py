"""Payment and transaction analytics on Apache Spark.

The package turns raw payment and transaction messages into settled volume per
customer and event-time window, daily totals, running counts and trailing
seven-day totals. Every transformation is a ``DataFrame -> DataFrame`` function
that works the same on a batch table and on a streaming source, so the jobs in
:mod:`ledgerlake.plans` only wire sources and sinks around them.

Modules:

* :mod:`ledgerlake.schemas` -- the record layouts.
* :mod:`ledgerlake.functions` -- JSON decoding and encoding, time helpers, exact sums.
* :mod:`ledgerlake.operators` -- filters, windowed aggregates, trailing totals,
  lifecycle expansion, the synthetic generator and the late-row report.
* :mod:`ledgerlake.sources` -- table readers, Kafka options, topic replay, file tables.
* :mod:`ledgerlake.streaming` -- the incremental versions of the aggregates.
* :mod:`ledgerlake.plans` -- the job workflows (source- and sink-independent),
  the continuously running jobs, and the named batch and streaming queries.
"""

__version__ = "0.1.0"
