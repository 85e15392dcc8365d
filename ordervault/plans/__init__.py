"""Jobs built from the operators: models, reports, catalog and lineage."""
