"""The medical-records migration: the operators configured for its tables,
the phases (expand, contract, rollbacks), compatibility views, checks and
reports, and the named jobs that run them from a folder of input tables."""
