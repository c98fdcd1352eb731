"""ledgerkit: bank ledger analytics on Apache Spark.

Loads delimited extracts into typed detail tables, derives daily account
turnovers and running balances in account currency and roubles, rolls them up
into a monthly trial balance and exchanges that report as text files, keeping
an audit trail of every run.  Every computation is a Spark DataFrame plan.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
