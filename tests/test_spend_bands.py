"""Spend bands on four hand-made receipts per quartile, one of them without a known category."""

import datetime as dt

from quarry.plans.mining import spend_band_rules
from quarry.sources.tables import SCHEMAS


def test_bands_cover_all_quartiles_and_count_every_receipt(spark, tmp_path):
    when = dt.datetime(2025, 5, 1, 12)
    quartile = ["bread", "milk", "wine", "cheese"]
    products = [(i, f"product {i}", "b", c, 1.0, when) for i, c in enumerate(quartile)] + [(9, "unknown", "b", None, 1.0, when)]
    receipts = [(i, None, "s", when, "store", "card", float(i)) for i in range(16)]
    lines = [(i, 1, 9 if i == 0 else i // 4, 1, 1.0, 0.0, when, when, None) for i in range(16)]
    for name, rows in (("products", products), ("receipts", receipts), ("receipt_lines", lines)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {(tuple(r.antecedent), r.band): (r.freq, r.support, r.confidence) for r in spend_band_rules(spark, str(tmp_path)).collect()}
    assert found == {(("bread",), "spend:q1"): (3, 3 / 16, 1.0), (("milk",), "spend:q2"): (4, 0.25, 1.0),
                     (("wine",), "spend:q3"): (4, 0.25, 1.0), (("cheese",), "spend:q4"): (4, 0.25, 1.0)}
