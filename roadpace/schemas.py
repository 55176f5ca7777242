"""Field names, constants and table schemas shared by the batch and streaming jobs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Topic for vehicle readings; also used as the measurement name of exported points.
TOPIC = "vehicles_topic"

# A vehicle is considered congested when its speed is strictly below this threshold.
CONGESTED_BELOW_KMH = 15

# A larger gap between event time and record time indicates a stale reading or clock skew.
CLOCK_TOLERANCE_SECONDS = 600

# The fields of a reading as trackers send them, and the float fields of a time-series point.
MEASURES = (
    "latitude",
    "longitude",
    "speed_kmh",
    "acceleration",
    "distance",
    "odometer",
    "pos",
)
READING_FIELDS = ("timestamp", "id", "type", *MEASURES)
POINT_FIELDS = (*READING_FIELDS, "prediction")

MESSAGE_KEY = ("topic_partition", "topic_offset")
LINE_KEY = ("file_id", "line_no")
POINT_KEY = ("vehicle", "point_time")


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


HISTORY = StructType(
    _fields(LongType(), "row_id") + _fields(StringType(), *READING_FIELDS)
)
CSV_LINES = StructType(_fields(LongType(), *LINE_KEY) + _fields(StringType(), "line"))
MESSAGES = StructType(
    _fields(LongType(), *MESSAGE_KEY)
    + _fields(TimestampType(), "timestamp")
    + _fields(BinaryType(), "value")
)
POINTS = StructType(
    _fields(StringType(), "vehicle")
    + _fields(TimestampType(), "point_time")
    + _fields(DoubleType(), *POINT_FIELDS)
)
POINT_WRITES = StructType(_fields(LongType(), "write_id") + POINTS.fields)
REPAIRS = StructType(_fields(LongType(), *MESSAGE_KEY) + _fields(BinaryType(), "value"))
ROAD_SEGMENTS = StructType(
    _fields(LongType(), "segment_id", "from_junction", "to_junction")
    + _fields(IntegerType(), "speed_limit_kmh")
    + _fields(
        ArrayType(StructType(_fields(DoubleType(), "latitude", "longitude"))),
        "geometry",
    )
)
