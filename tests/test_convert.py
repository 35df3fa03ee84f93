"""Format conversion keeps every row exactly: nulls, empty strings, white space, Unicode, digits."""

import datetime as dt
import os
import tempfile

from quarry.sources.convert import round_trip
from quarry.sources.tables import SCHEMAS


def odd_receipts(spark):
    """Made-up receipt headers chosen to break lossy CSV and JSON handling."""
    rows = [
        (1, None, "  S01 ", dt.datetime(2025, 1, 1, 0, 0, 0, 1), "web", None, 0.1 + 0.2),
        (2, 7, "", dt.datetime(2026, 6, 30, 23, 59, 59, 999999), " App", "", -1.0e-300),
        (3, 8, 'quote " and, comma', dt.datetime(2025, 3, 1, 12), "störe", "карта", 123456789.12345679),
        (4, 9, "line\nbreak", dt.datetime(2025, 3, 1, 12), "STORE", "null", 5e-324),
        (5, None, "\\N", dt.datetime(2025, 3, 2), "", "NaN", 1.7976931348623157e308),
    ]
    return spark.createDataFrame(rows, SCHEMAS["receipts"])


def test_round_trip_is_exact(spark):
    df = odd_receipts(spark)
    folder = os.path.join(tempfile.mkdtemp(prefix="quarry-convert-"), "copies")
    out = round_trip(df, folder, SCHEMAS["receipts"])
    assert out.schema.simpleString() == df.schema.simpleString()
    assert sorted(out.collect()) == sorted(df.collect())
