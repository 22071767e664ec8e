"""custlens: customer-behaviour analytics as composable Spark DataFrame jobs.

The package turns raw app events, payment trades, user profiles, document
collections and landed JSON-Lines files into the reports a growth or CRM team
runs: RFM value segments and scores, cohort and ordered funnels with conversion
rates, cube reports, data-quality reports, document collection I/O and
incrementally refreshed (streaming) versions of the main jobs.

Every operator is a function from DataFrame(s) to a DataFrame.  Nothing collects
to the driver; Spark plans and runs the work.
"""

__version__ = "0.1.0"
