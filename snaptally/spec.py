"""Column names, schemas and the fixed parameters of the count.

The feed is a set of snapshot rows: each row holds one precinct's running
totals at one snapshot time.  All operators refer to columns through the
names below so the schema lives in one place.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

ENTITY = "precinct"
GROUP = "locality"
TIME = "ts"
TOTAL = "totalvotes"

# The two candidates: display name and column, in this order everywhere.
CANDIDATES = (("Biden", "biden"), ("Trump", "trump"))
COUNTERS = (TOTAL, "biden", "trump")

FEED_COLUMNS = (
    "id", "ts", "state", "locality", "precinct", "geo",
    "totalvotes", "biden", "trump", "filestamp",
)
FACT_COLUMNS = ("precinct", "ts", "id", "totalvotes", "biden", "trump", "filestamp")
DIM_COLUMNS = ("precinct", "geo", "locality", "state")

FEED_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("state", T.StringType()),
    T.StructField("locality", T.StringType()),
    T.StructField("precinct", T.StringType()),
    T.StructField("geo", T.StringType()),
    T.StructField("totalvotes", T.LongType()),
    T.StructField("biden", T.LongType()),
    T.StructField("trump", T.LongType()),
    T.StructField("filestamp", T.StringType()),
])

_FACT_FIELDS = {f.name: f for f in FEED_SCHEMA.fields}
FACT_SCHEMA = T.StructType([_FACT_FIELDS[c] for c in FACT_COLUMNS])
DIM_SCHEMA = T.StructType([_FACT_FIELDS[c] for c in DIM_COLUMNS])

# Request batches: request_id plus the columns each kind of correction needs.
_REQ_ID = T.StructField("request_id", T.LongType())
REQUEST_SCHEMAS = {
    "vote_moves": T.StructType([
        _REQ_ID,
        T.StructField("precinct", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("from_candidate", T.StringType()),
        T.StructField("vote_num", T.LongType()),
    ]),
    "fact_inserts": T.StructType([_REQ_ID] + list(FACT_SCHEMA.fields)),
    "fact_updates": T.StructType(
        [_REQ_ID,
         T.StructField("precinct_old", T.StringType()),
         T.StructField("ts_old", T.TimestampNTZType())]
        + list(FACT_SCHEMA.fields)),
    "fact_deletes": T.StructType([
        _REQ_ID,
        T.StructField("precinct", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]),
    "precinct_inserts": T.StructType([_REQ_ID] + list(DIM_SCHEMA.fields)),
    "precinct_updates": T.StructType(
        [_REQ_ID, T.StructField("precinct_old", T.StringType())]
        + list(DIM_SCHEMA.fields)),
    "precinct_deletes": T.StructType([
        _REQ_ID, T.StructField("precinct", T.StringType()),
    ]),
}

# The count's range: first and last instant a snapshot may carry.
COUNT_START = _dt.datetime(2020, 11, 3, 0, 0, 0)
COUNT_END = _dt.datetime(2020, 11, 11, 23, 59, 59)
# Default pivot of the monotonicity check, midnight after election day.
PIVOT = _dt.datetime(2020, 11, 5, 0, 0, 0)
# Default limits of dimension text columns (characters).
STATE_MAX_LEN = 2
LOCALITY_MAX_LEN = 255
# Name classes of the roll-ups: class label and the word a name must contain.
NAME_CLASSES = (("Township", "township"), ("Borough", "borough"), ("Ward", "ward"))
