"""End-to-end jobs that read inputs, write results under ``output`` and return the main result.

Inputs are paths or DataFrames (see ``wordtide.sources.readers``). Diagnostic tables are written
to ``output/reports``. Every job is also available as a subcommand of ``python -m wordtide``.
"""
