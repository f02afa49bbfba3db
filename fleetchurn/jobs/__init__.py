"""Published queries: one function per query, each taking ``(spark, source_dir)``.

``source_dir`` is a folder holding the raw extracts as Parquet
(``fleet_customers``, ``fuel_cards``, ``card_transactions``, ``fuel_sites``,
``countries``, ``fuel_products``).  Every function returns a DataFrame; jobs
whose purpose is to maintain a stored table also write it to the table store
(see ``fleetchurn.sources.store``) and return what they stored.
"""
