"""stratum: DataFrame operators and Spark ML jobs for applied data science on large tables.

Sub-packages:
    sources    -- table readers with explicit schemas, delimited, tagged-text and
                  labelled-file readers, wide-report series
    functions  -- column expressions (text cleaning, seeded hashing, calendar parts,
                  ratios, row totals, tiers)
    operators  -- DataFrame -> DataFrame building blocks (cleaning, joins, aggregates,
                  ordering, profiling, windows, forecasting, sampling, encoding,
                  nearest neighbours and pair scores, text, models and metrics)
    plans      -- end-to-end jobs over the project's tables, one function per job
    streaming  -- Structured Streaming jobs with watermarks and checkpointed state
"""

__version__ = "0.1.0"
