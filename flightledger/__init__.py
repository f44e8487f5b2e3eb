"""flightledger: incremental ad-delivery reporting on Spark.

Delivery facts are attributed to flights and creatives through date-bounded
placement mappings, ambiguous days are withheld or reported at flight level,
and the daily totals are merged into a report table with upserts and soft
deletes, in batch or from a stream of refresh requests.
"""

OWNED_PROVIDER = "doubleclick"
