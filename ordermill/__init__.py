"""Clean a shop's customers, orders and exchange rates on Spark, and report on customer value."""

__version__ = "0.1.0"
