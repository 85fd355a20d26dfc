"""readlens: reader-engagement analytics on Spark.

Cleans exports of reader activity (opens, clicks, downloads of research
reports) for many client accounts at once, accounts for every row it drops,
and computes per-account KPIs, rankings, trends and audits as DataFrame
operators.
"""

__version__ = "0.1.0"
