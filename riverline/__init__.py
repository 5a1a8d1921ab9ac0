"""riverline: clean, locate and deduplicate river-gauge feeds on Spark.

Two feeds arrive through a message log:

* a delimited feed of measurement lines plus station lines carrying alert
  thresholds and UTM coordinates, and
* a JSON feed of measurement batches plus JSON station records.

The package turns them into fresh, located, duplicate-free station readings,
in batch (``riverline.plans``) and with Structured Streaming
(``riverline.streaming``).  Every step is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans the work and the
same operators run over a batch replay or a live stream.
"""

from riverline.settings import FeedSettings

__all__ = ["FeedSettings"]
