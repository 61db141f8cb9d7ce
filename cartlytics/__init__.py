"""cartlytics: order analytics and demand planning for quick-commerce orders on Spark.

Operators are plain functions from DataFrame to DataFrame. They clean the
landing feed, compute sales, customer and delivery reports, build daily demand
series and forecast features, fit and backtest MLlib models, and turn a
forecast into stock, staffing and revenue plans. Jobs in ``cartlytics.plans``
wire operators to the tables in a data folder.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
