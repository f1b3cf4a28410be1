"""iplens: batch and streaming analytics on IP-addressed logs and text, on Spark.

Subpackages:

* ``functions`` - column expressions (splitting, IPv4, directory names);
* ``sources`` / ``sinks`` - readers and writers;
* ``operators`` - DataFrame-to-DataFrame building blocks;
* ``plans`` - the batch jobs;
* ``streaming`` - the same jobs kept current over arriving files.
"""

__version__ = "0.1.0"
