"""framekit: everyday table work on Spark DataFrames.

Column transforms take and return ``Column`` objects; table operators take and
return ``DataFrame`` objects, so both compose with ``select`` and
``DataFrame.transform``.  Jobs over the order, lab and staging tables live in
``framekit.plans``; streaming variants in ``framekit.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
