"""General-purpose DataFrame operators missing from Spark, designed so that no hot key overloads a single task."""
