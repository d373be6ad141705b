"""DataFrame transformations. The jobs in `ordermill.plans` chain them and store the results.

Most are lazy. Those that iterate, or need the size of an intermediate result, eagerly materialize
that result to the cluster's shared directory.
"""
