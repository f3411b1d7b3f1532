"""Statistical models of returns and risk.

Row-level processing is distributed with Spark. Problems solved on a single node scale with the
number of dates or factors, never with the number of tickers.
"""
