"""revlens: Spark-native analytics over local-business review data.

The library loads five raw tables (business, review, users, checkin, tip),
cleans them into typed tables, profiles their quality and answers a set of
reports about rankings, reviewer cohorts, categories and rating trends.
Every job is a lazy DataFrame function built from Spark built-ins, so the
same code runs on a laptop session or a large cluster.
"""

__all__ = ["__version__", "jobs"]

# Part of the default output folders of stored jobs: a rerun resumes only
# outputs written by the same version, never a stale layout or checkpoint.
__version__ = "0.1.1"
