"""amrlake: antimicrobial susceptibility analytics on Spark.

Raw laboratory records (one isolate tested against one antibiotic) are read as
text, normalized into a typed record table, joined to isolate metadata and
summarized as coverage counts, MIC statistics, rankings, trends, geographic
breakdowns and data-quality checks.  Every operator is a DataFrame-to-DataFrame
function so Catalyst can push filters to the scan, prune columns and plan the
shuffles; Python runs on executors only where a cursor chain has to be walked or
a remote service has to be called.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
