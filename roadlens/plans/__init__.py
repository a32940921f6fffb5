"""Whole jobs over a folder of input tables; each job function takes (spark, base_dir).

The analysis time of the fatigue reports is ``ANALYSIS_AS_OF``, the end of the
loaded span (2025-03-31 00:00 local).
"""

ANALYSIS_AS_OF = 1743350400
