"""DataFrame-to-DataFrame transformations.

Operators do not write their results to storage. Those that need to compute statistics on a table,
or read it twice, eagerly checkpoint it when called.
"""
