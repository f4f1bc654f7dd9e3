"""stagehand: incremental JSON ELT and question-to-SQL answering on Apache Spark.

The package keeps a business registry current from JSON files landing on an
object-store stage: files are loaded into a raw table with their provenance,
flattened into a typed curated table, kept current with change-detecting
upserts and change logs, and replicated to an analysis table. A second part
answers logged natural-language questions as Spark jobs: routing to a country
table, prompting with schema and recent results, extracting, running and
repairing the generated SQL.

Everything is DataFrame-in, DataFrame-out; jobs that persist state write
versioned Parquet folders.
"""

__version__ = "0.1.0"
