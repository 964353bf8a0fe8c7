"""cinelake: Spark jobs for a movie and TV-series catalog and its user activity.

The package is a set of DataFrame-to-DataFrame operators (``cinelake.operators``),
column expressions (``cinelake.functions``), readers and writers
(``cinelake.sources``), Structured Streaming jobs (``cinelake.streaming``) and
end-to-end jobs over a folder of input tables (``cinelake.plans``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
