"""lathe: batch text, record, log and sort jobs expressed as Spark DataFrame plans.

The package is organised by layer:

* ``functions`` - column expressions (tokenizers, strict integer parsing, UTF-16 lengths,
  checksum rendering) that stay inside Spark's JVM code generation.
* ``sources`` - readers and writers for the formats the jobs exchange: text lines with
  their origin, whole files, typed key/value container files, raw fixed-length records,
  key<TAB>value text and JDBC tables.
* ``operators`` - DataFrame -> DataFrame operators: text statistics, record parsers,
  N-way joins, sorts and partitioners, sort validation, job-log analysis, generators and
  the user-function surface.
* ``plans`` - complete jobs bound to a folder of Parquet tables: read, compute, write the
  job's outputs and return the result rows.
* ``streaming`` - incremental versions of the counting jobs, as stateful aggregations.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
