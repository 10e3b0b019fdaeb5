"""formatbench: generate, store, query and compare order tables across file formats.

The package is organised by role:

* ``sources``   — readers and writers for Parquet, Avro, CSV and JSON Lines,
  the synthetic order generator and the parsers for landed export lines;
* ``functions`` — Column builders: seeded random draws and filter predicates;
* ``operators`` — DataFrame-to-DataFrame steps: conforming, totals, profiles,
  validation, rankings and storage accounting;
* ``plans``     — multi-step jobs that write and time datasets: format
  comparison, export, round trips and landing;
* ``streaming`` — Structured Streaming versions of the landing and totals jobs.

``formatbench.plans.jobs`` holds every ready-to-run job over a folder of input
tables; ``python -m formatbench <job> <folder>`` runs one from a shell.
"""

__version__ = "0.1.0"
