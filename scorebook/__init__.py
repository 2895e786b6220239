"""scorebook: a Spark-native warehouse for one-day match documents.

Staged JSON match files are loaded with file lineage into a raw layer, flattened
into curated match, player and delivery tables, and modelled as a star schema
(five dimensions and two facts) that is kept current incrementally.

Subpackages:

- ``sources``: the file stage, JSON scanning, lineage, rejects and table storage.
- ``functions``: column expressions (null tokens, text extraction, calendar parts).
- ``operators``: reusable DataFrame operators (flattening, key assignment, checks).
- ``plans``: the table builders and analytic queries, as DataFrame plans.
- ``streaming``: continuous ingest, per-consumer feeds and the incremental refresh.
- ``jobs``: one entry point per job, taking a session and a warehouse folder.
"""

__version__ = "0.1.0"
