"""Column layouts of the inputs and results."""

from pyspark.sql import types as T

CUSTOMER_FIELDS = ["custkey", "name", "address", "nationkey", "phone", "acctbal",
                   "mktsegment", "comment"]
ORDER_FIELDS = ["orderkey", "custkey", "orderstatus", "price", "orderdate",
                "orderpriority", "clerk", "shippriority", "comment"]
SAMPLE_FIELDS = ["sensor_id", "ts_ps", "x", "y", "z", "velocity", "acceleration",
                 "vx", "vy", "vz", "ax", "ay", "az"]

CUSTOMER = T.StructType([
    T.StructField("custkey", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("nationkey", T.IntegerType()),
    T.StructField("phone", T.StringType()),
    T.StructField("acctbal", T.DoubleType()),
    T.StructField("mktsegment", T.StringType()),
    T.StructField("comment", T.StringType()),
])

ORDER = T.StructType([
    T.StructField("orderkey", T.LongType()),
    T.StructField("custkey", T.LongType()),
    T.StructField("orderstatus", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("orderdate", T.DateType()),
    T.StructField("orderpriority", T.StringType()),
    T.StructField("clerk", T.StringType()),
    T.StructField("shippriority", T.IntegerType()),
    T.StructField("comment", T.StringType()),
])

EDGE = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
])

SAMPLE = T.StructType(
    [T.StructField("sensor_id", T.LongType()), T.StructField("ts_ps", T.LongType())]
    + [T.StructField(name, T.IntegerType()) for name in SAMPLE_FIELDS[2:]]
)

TRACKING = T.StructType(
    SAMPLE.fields + [T.StructField("match_id", T.LongType()),
                     T.StructField("seq", T.LongType())]
)

RAW_LINE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PATH_RESULT = T.StructType([
    T.StructField("source", T.LongType()),
    T.StructField("vertex", T.LongType()),
    T.StructField("path", T.ArrayType(T.LongType())),
    T.StructField("distance", T.LongType()),
])
