"""windtally: windowed sale statistics on Spark.

Sales arrive as JSON payloads on a topic or in uploaded JSON-lines files. Each sale is keyed by
its normalized year and make, counted per key in tumbling event-time windows, and labelled with
the raw spelling of the last sale to arrive. A store keeps the live windows under a retention
rule, discards late sales, and answers lookups for one key or for a whole table of requests.

The same column expressions serve batch jobs over landed tables and Structured Streaming jobs.

Modules:
    functions   column expressions: keys, payload decoding and encoding, windows
    sources     declared schemas, table readers, stream readers and replay of landed topics
    operators   DataFrame-to-DataFrame building blocks (decode, key, window, lateness, lookups)
    plans       the named batch jobs over a folder of tables
    streaming   the streaming statistics store and the named streaming jobs
"""

from windtally.settings import StatsSettings

__all__ = ["StatsSettings"]
