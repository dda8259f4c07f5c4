"""tickwise: market tick analytics on Spark.

Reads raw tick files and tick message feeds, cleans and validates them, builds
event-time price bars per symbol, runs fast and slow exponential moving
averages over the bars and emits Buy/Sell advice when they cross.  Price
histories and advice land in tables or in a document store.

Every job is a composition of DataFrame -> DataFrame functions, shared by the
batch and the Structured Streaming variants.
"""

__version__ = "0.1.0"
