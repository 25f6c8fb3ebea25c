"""Checks of the local price operators on small tables of made-up quotes."""

import datetime as dt

from mensis.operators.prices import with_typical_price
from mensis.sources.quotes import load_clean_quotes


def test_price_screen_looks_for_copies_of_quotes_once(spark, tmp_path):
    columns = (
        "quote_id long, area_id long, market string, commodity string, obs_date string, price_text string, "
        "source string, received_at timestamp"
    )
    # Invented prices: the last quote has a slipped decimal point, and the first one comes twice.
    prices = [(1, "10"), (1, "10"), (2, "12"), (3, "11"), (4, "115")]
    rows = [(i, 7, "m", "rice", "2020-03-01", price, "s", dt.datetime(2020, 3, 2)) for i, price in prices]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "price_quotes.parquet"))
    judged = with_typical_price(load_clean_quotes(spark, str(tmp_path)))
    found = {row["quote_id"]: (row["typical_price"], row["suspect"]) for row in judged.collect()}
    assert found == {1: (11.5, False), 2: (11.5, False), 3: (11.5, False), 4: (11.5, True)}
    assert "ReusedExchange" in judged._jdf.queryExecution().executedPlan().toString()
