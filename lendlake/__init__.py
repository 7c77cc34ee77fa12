"""Lending analytics on Spark.

Turns a double-entry loan ledger, key/value attribute stores and status logs into loan
observation tables, application tables, call queues and retention actions. Every job is a
DataFrame transformation over all entities at once, keyed by entity id.
"""

from datetime import date, datetime

# Default observation dates of the jobs. The ledger jobs observe up to the last day of 2023;
# the application, outreach and retention jobs run at midnight starting 2024.
LEDGER_AS_OF = date(2023, 12, 31)
APP_AS_OF = datetime(2024, 1, 1, 0, 0, 0)
