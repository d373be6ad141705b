"""Named queries: every job and report exposed as a function taking a session and a data folder.

The data folder is read-only (see `ordermill.sources.tables`). Queries write their output to a new
run folder under the cluster's shared folder, and those that modify the warehouse work on a copy.
"""
