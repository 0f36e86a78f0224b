"""The shop warehouse: seven source tables, a data quality issue log, an order-line star schema and its reports."""
