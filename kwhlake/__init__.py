"""kwhlake: an energy-trading data lake on Apache Spark.

Raw CSV exports of trades, clients and providers are typed, cleaned and
deduplicated through processed and curated zones, kept as one current record
per business key, loaded into warehouse tables and answered with reports.
Everything is expressed with the DataFrame, SQL and Structured Streaming APIs
so that Catalyst plans it and the work scales out with the cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
