"""The jobs, as functions of raw or clean tables.

- ``cleaning``: raw rows to typed rows; deduplication.
- ``profiling``: shape, missing values, samples and numeric summaries.
- ``quality``: rule checks with quarantine, broken references, declared counts.
- ``businesses``, ``reviewers``, ``trends``, ``audience``: the standard reports.
- ``activity``: catalogue and activity reports, scorecards, samples.
- ``sketches``: approximate and one-pass summaries.
- ``friends``: friendship-graph reports.
- ``models``: rating prediction and open-status classifier.
- ``pairs``: businesses sharing many reviewers.
- ``export``: stored clean tables, CSV reports, the restartable full run.
- ``incremental``: keyed merges and incremental refreshes.
"""
