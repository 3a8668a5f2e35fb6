"""Jobs: each module holds DataFrame-level builders plus query functions that
take (spark, source_location) and read the tables they need."""
