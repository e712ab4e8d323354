"""quarterdeck: a Spark-native warehouse for listed companies' quarterly reports and share prices.

Raw company rows, report filings, daily price bars and intraday trades move through a bronze
(raw), silver (cleansed) and gold (dimensional) layer, are checked for quality on the way, and
feed analytics such as margins, growth, earnings per share and a valuation score.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst can push filters into the scans, prune columns and plan the shuffles.
"""

__version__ = "0.1.0"
