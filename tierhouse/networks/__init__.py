"""Graph jobs over edge tables with the columns ``src`` and ``dst``, and the reports built on them.

Iterations checkpoint their results to the shared scratch directory. This truncates the lineage, so losing an
executor only requires recomputing the work since the last checkpoint.
"""
