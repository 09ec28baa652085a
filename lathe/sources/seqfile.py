"""Typed key/value container files (Hadoop SequenceFiles).

The header of each file names its key and value classes. Writing and reading go through
Spark's Hadoop format adapters, which convert between Python values and Writables
(str <-> Text, int <-> LongWritable/IntWritable, bytes <-> BytesWritable); that
conversion is row by row in Python, which is why Parquet is the format for everything
that does not need this interchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
INPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat"

# Writable class names for the Spark SQL types the containers hold.
WRITABLES = {
    "string": "org.apache.hadoop.io.Text",
    "bigint": "org.apache.hadoop.io.LongWritable",
    "int": "org.apache.hadoop.io.IntWritable",
    "binary": "org.apache.hadoop.io.BytesWritable",
    "double": "org.apache.hadoop.io.DoubleWritable",
}


def _writable(df: DataFrame, col: str) -> str:
    return WRITABLES[df.schema[col].dataType.simpleString()]


def write_sequence_file(
    df: DataFrame, path: str, key: str = "key", value: str = "value", codec: str | None = None
) -> None:
    """Write ``key, value`` as container files naming both types in their headers.

    ``codec='gzip'`` writes block-compressed files with the gzip codec. An existing
    folder is refused untouched.
    """
    from lathe.runtime import require_new_output

    require_new_output(df.sparkSession, path)
    conf = {}
    if codec:
        if codec != "gzip":
            raise ValueError("only the gzip codec is supported")
        conf = {
            "mapreduce.output.fileoutputformat.compress": "true",
            "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
            "mapreduce.output.fileoutputformat.compress.codec": "org.apache.hadoop.io.compress.GzipCodec",
        }
    kc, vc = _writable(df, key), _writable(df, value)
    pairs = df.select(key, value).rdd.map(lambda r: (r[0], r[1]))
    pairs.saveAsNewAPIHadoopFile(path, OUTPUT_FORMAT, keyClass=kc, valueClass=vc, conf=conf)


def read_sequence_file(spark: SparkSession, path: str, schema: str = "key string, value string") -> DataFrame:
    """Read container files back as a DataFrame with the given two-column schema."""
    from pyspark.sql.types import StructType

    st = StructType.fromDDL(schema)
    kc = WRITABLES[st.fields[0].dataType.simpleString()]
    vc = WRITABLES[st.fields[1].dataType.simpleString()]
    rdd = spark.sparkContext.newAPIHadoopFile(path, INPUT_FORMAT, kc, vc)
    if st.fields[1].dataType.simpleString() == "binary" or st.fields[0].dataType.simpleString() == "binary":
        rdd = rdd.map(lambda kv: tuple(bytes(x) if isinstance(x, bytearray) else x for x in kv))
    return spark.createDataFrame(rdd, st)
