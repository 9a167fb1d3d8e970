"""quire: a Spark-native engine for web-collected book catalogues, quotations and partner bookstores.

Raw crawl records, stored pages, partner workbooks and geocoder answers are turned into the
cleaned ``livres``, ``citations`` and ``librairies`` tables, the nine numbered reports, privacy
operations (pseudonymisation, erasure, retention, subject export) and catalogue analytics. Every
operator is a function from DataFrames to DataFrames; I/O lives in ``sources`` and ``sinks``.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
