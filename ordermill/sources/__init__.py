"""Readers that convert landing files to raw order lines.

Python handles formats Spark can't read: archives (`archives`, `rar`) and workbooks (`workbook`).
The text is then split into blocks of records, which Spark parses in parallel (`delimited`).
`landing` orchestrates these steps, and `tables` reads a folder of Parquet tables.
"""
