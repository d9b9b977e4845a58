"""sellerlens: marketplace-seller analytics on Apache Spark.

Advertising, keyword, sales, order, product, purchasing and ledger tables
become bid recommendations, keyword opportunities, rank histories, daily
and weekly profit, unit economics, reorder plans, landed costs and account
balances.  Operators are plain ``DataFrame -> DataFrame`` functions built
from Spark's own expressions; ``sellerlens.queries`` wires them to tables.
"""

__version__ = "0.1.0"
