"""Run planning: which partners and dates a run covers, and the report that
nests every section of a run."""
