"""Shared pieces of the reference SQL (DuckDB dialect)."""

FLOAT_COLUMNS = ["order_total", "quantity", "mrp", "margin_percentage", "avg_order_value",
                 "delivery_time_minutes", "delivery_duration", "delivery_delay", "distance_km",
                 "rating"]

# The landing table with NaN turned into NULL.
CLEAN_FEED = ("f AS (SELECT * REPLACE ("
              + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in FLOAT_COLUMNS)
              + ") FROM order_feed)")
