"""Entry points: each takes a session and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs whose report is published to a result collection write it to the
session's result store (see ``common.store_for``) and return the stored
rows; stream jobs run their query over the tables until caught up and return
what it appended. ``python -m coinlens <job> <folder>`` runs one by name.
"""
