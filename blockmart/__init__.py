"""blockmart: NFT market analytics over landed EVM chain data, as Spark jobs.

Layers:

* ``functions`` - column expressions (hex and 256-bit integer codecs, UTC time, amounts);
* ``sources``   - table readers, landing-file readers and writers, partitioned sinks;
* ``operators`` - ``DataFrame -> DataFrame`` transformations: staging, event
  decoding, prices, trades, mints, market statistics, wallet labels, LAND marts;
* ``plans``     - jobs that wire the operators over a folder of landed tables;
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["config"]
