"""schemashift: expand/contract schema migrations of relational tables on Spark.

The library turns the steps of an expand/contract migration into Spark jobs:
typed loading with quarantine, child-table extraction, dimension building and
entity linking, code-domain widening, column encryption, yearly range layouts,
compatibility views, batch and streaming change propagation, rollbacks, and
set-based data-quality checks.  Operators are plain ``DataFrame -> DataFrame``
functions; ``schemashift.plans`` binds them to a medical-records schema.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
