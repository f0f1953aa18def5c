"""docpulse: event analytics for a document-collaboration app, built on Spark.

The library loads JSON event files (and the same events from a message topic),
keeps a raw audit table plus users, documents and events tables up to date, and
answers activity reports over them.  Every step is a DataFrame plan; nothing
passes through the Spark driver but small scalars.
"""

__version__ = "0.1.0"
