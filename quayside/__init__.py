"""quayside: a PySpark engine for enriching streams and tables of JSON messages.

It reads records from topics (Kafka or Parquet-backed topic folders), keeps each
JSON payload whatever its schema, adds processing times, ids, lineage and size
metadata, turns everything that is not a JSON object into a structured error
record, optionally filters, and writes to a sink topic with checkpointed
recovery. Around that service it offers batch reports on topics, consumer
offsets, sink output and the actions producers publish.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with its few Python UDFs, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
