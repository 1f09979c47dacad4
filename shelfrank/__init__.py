"""Spark jobs for e-commerce ratings analytics and product recommendations.

* ``functions``: column expressions.
* ``sources``: table definitions, stores, raw text formats and message feeds.
* ``operators``: reusable DataFrame transformations.
* ``kernels``: array computations that some operators run inside Spark tasks.
* ``plans``: batch jobs and reports.
* ``streaming``: streaming jobs that consume live ratings.
"""

__version__ = "0.1.0"
