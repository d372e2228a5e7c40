"""caremart: Spark jobs that turn raw US public healthcare files into typed tables and marts.

Layout:

- ``functions``: Column expressions shared by every job (text cleaning, identifiers,
  decimals and rounding, state codes, dates).
- ``sources``: readers for landed files and raw tables, the per-source conformers that
  type and clean them, and the Parquet sinks.
- ``operators``: data-quality rules and quarantine, provider history (SCD2), load-run
  audit queries, metric baselines and model tests.
- ``plans``: the intermediate models and marts, and the parameterised serving queries
  built on them.
- ``streaming``: incremental jobs over append-only journals.
- ``jobs``: one function per named job, taking ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
