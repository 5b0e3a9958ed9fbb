"""clearway: customs-declaration analytics on Spark.

The package turns shipment manifests, a tariff table and stored lookup
responses into audit findings and clearance documents for every shipment and
importer at once.  Every public operator takes and returns DataFrames; nothing
is collected to the driver and nothing calls the network or reads the clock.

Layout:
    clearway.sources    typed readers and writers for the input and output tables
    clearway.functions  Column expressions (codes, numbers, text, HTML)
    clearway.operators  DataFrame -> DataFrame building blocks
    clearway.plans      end-to-end jobs that read a table folder
    clearway.streaming  incremental ingestion and audit with Structured Streaming
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
