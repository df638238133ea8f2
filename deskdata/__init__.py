"""deskdata: service-desk ticket analytics on Apache Spark.

The package turns landed help-desk API responses (ticket and user pages,
JSON snapshot exports) into validated warehouse tables, keeps them current
with full, incremental and streaming refreshes, and computes the operational
measures a support organisation reports on: volume, backlog and aging, SLA
compliance, response and resolution times, reopen rate, agent productivity
and channel mix.

Every operator is a plain function over DataFrames, so Catalyst plans it and
executors do the work; nothing collects data rows to the Spark driver.
"""

__version__ = "0.1.0"
